-- Stored causes of first deliveries that are not exactly a weapon code, and whether normalising fixes them.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
stored AS (SELECT killed_by, count(*) AS events FROM events GROUP BY killed_by)
SELECT killed_by, lower(trim(killed_by, ' ')) AS normalised,
       CASE WHEN killed_by IS NOT NULL THEN lower(trim(killed_by, ' ')) IN (SELECT weapon_code FROM weapon_catalog) END AS fixable,
       events
FROM stored
WHERE killed_by IS NULL OR killed_by NOT IN (SELECT weapon_code FROM weapon_catalog)
