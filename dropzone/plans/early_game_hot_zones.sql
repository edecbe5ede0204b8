-- Top five victim areas per map by deaths in the first three minutes.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
placed AS (
  SELECT e.*, CASE WHEN e.victim_position_x >= 0 AND e.victim_position_x < a.extent_cm AND e.victim_position_y >= 0 AND e.victim_position_y < a.extent_cm THEN CAST(floor(e.victim_position_y / (a.extent_cm / a.grid_size)) * a.grid_size + floor(e.victim_position_x / (a.extent_cm / a.grid_size)) + 1 AS INTEGER) END AS area_bin
  FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
),
counts AS (SELECT map, area_bin, count(*) AS early_deaths FROM placed WHERE time < 180 AND area_bin IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY map ORDER BY early_deaths DESC, area_bin) AS INTEGER) AS rank,
         early_deaths / sum(early_deaths) OVER (PARTITION BY map) AS share
  FROM counts
)
SELECT map, rank, area_bin, early_deaths, share FROM ranked WHERE rank <= 5
