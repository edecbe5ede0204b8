-- Per map and victim area: deaths and the weapon category causing most of them (ties alphabetical).
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
placed AS (
  SELECT e.*, CASE WHEN e.victim_position_x >= 0 AND e.victim_position_x < a.extent_cm AND e.victim_position_y >= 0 AND e.victim_position_y < a.extent_cm THEN CAST(floor(e.victim_position_y / (a.extent_cm / a.grid_size)) * a.grid_size + floor(e.victim_position_x / (a.extent_cm / a.grid_size)) + 1 AS INTEGER) END AS area_bin
  FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
),
cat AS (
  SELECT p.map, p.area_bin, coalesce(c.category, 'unknown') AS category
  FROM placed p LEFT JOIN (SELECT DISTINCT weapon_code, category FROM weapon_catalog) c ON c.weapon_code = lower(trim(p.killed_by, ' '))
  WHERE p.area_bin IS NOT NULL
),
counts AS (SELECT map, area_bin, category, count(*) AS n FROM cat GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY map, area_bin) AS deaths,
         row_number() OVER (PARTITION BY map, area_bin ORDER BY n DESC, category) AS r
  FROM counts
)
SELECT map, area_bin, CAST(deaths AS BIGINT) AS deaths, category AS top_category, n / deaths AS top_share
FROM ranked WHERE r = 1
