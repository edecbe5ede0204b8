-- Per map: placeholder, coincident, killer-less and off-map positions among first deliveries.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
)
SELECT e.map, count(*) AS n_events,
       count(*) FILTER (WHERE killer_position_x = 0 AND killer_position_y = 0 AND victim_position_x = 0 AND victim_position_y = 0) AS n_placeholder,
       count(*) FILTER (WHERE killer_position_x = victim_position_x AND killer_position_y = victim_position_y
                        AND NOT (killer_position_x = 0 AND killer_position_y = 0)) AS n_coincident,
       count(*) FILTER (WHERE killer_position_x IS NULL OR killer_position_y IS NULL) AS n_no_killer_position,
       CASE WHEN max(a.extent_cm) IS NOT NULL THEN count(*) FILTER (
         WHERE victim_position_x < 0 OR victim_position_y < 0 OR victim_position_x >= a.extent_cm OR victim_position_y >= a.extent_cm) END
         AS n_victim_off_map
FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
GROUP BY e.map
