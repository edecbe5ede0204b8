-- Kills per weapon category and 45-degree sector of the killer-to-victim bearing.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
bearing AS (
  SELECT *, CASE WHEN a0 < 0 THEN a0 + 360.0 ELSE a0 END AS angle
  FROM (SELECT *, degrees(atan2(victim_position_y - killer_position_y, victim_position_x - killer_position_x)) AS a0 FROM events)
),
cat AS (
  SELECT coalesce(c.category, 'unknown') AS category, CAST(floor(angle / 45) AS INTEGER) AS sector
  FROM bearing b LEFT JOIN (SELECT DISTINCT weapon_code, category FROM weapon_catalog) c ON c.weapon_code = lower(trim(b.killed_by, ' '))
  WHERE angle IS NOT NULL
)
SELECT category, sector, count(*) AS kills FROM cat GROUP BY ALL
