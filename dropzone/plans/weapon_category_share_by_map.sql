-- Share of first-delivery deaths per weapon category on each map.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
cat AS (
  SELECT e.map, coalesce(c.category, 'unknown') AS category
  FROM events e LEFT JOIN (SELECT DISTINCT weapon_code, category FROM weapon_catalog) c ON c.weapon_code = lower(trim(e.killed_by, ' '))
),
counts AS (SELECT map, category, count(*) AS deaths FROM cat GROUP BY ALL)
SELECT map, category, deaths, deaths / sum(deaths) OVER (PARTITION BY map) AS share FROM counts
