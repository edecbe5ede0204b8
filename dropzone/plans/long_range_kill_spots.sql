-- Killer areas with kills over 300 metres: their count and mean distance.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
far AS (
  SELECT e.map, sqrt((victim_position_x - killer_position_x) * (victim_position_x - killer_position_x) + (victim_position_y - killer_position_y) * (victim_position_y - killer_position_y)) / 100.0 AS d, CASE WHEN killer_position_x >= 0 AND killer_position_x < a.extent_cm AND killer_position_y >= 0 AND killer_position_y < a.extent_cm THEN CAST(floor(killer_position_y / (a.extent_cm / a.grid_size)) * a.grid_size + floor(killer_position_x / (a.extent_cm / a.grid_size)) + 1 AS INTEGER) END AS killer_area
  FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
)
SELECT map, killer_area, count(*) AS long_kills, avg(d) AS mean_distance_m
FROM far WHERE d > 300 AND killer_area IS NOT NULL
GROUP BY ALL
