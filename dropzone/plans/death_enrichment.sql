-- First-delivery deaths with the kill angle, the victim's map area and the kill distance.
WITH events AS (
  SELECT * FROM kill_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
measured AS (
  SELECT e.*, a.extent_cm, a.grid_size, a.extent_cm / a.grid_size AS cell,
    victim_position_x - killer_position_x AS dx, victim_position_y - killer_position_y AS dy
  FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
)
SELECT event_id, killed_by, killer_name, killer_placement, killer_position_x, killer_position_y, map, match_id, time,
  victim_name, victim_placement, victim_position_x,
  CASE WHEN dx = 0 AND dy = 0 THEN 0 WHEN dy < 0 THEN degrees(atan2(dy, dx)) + 360 ELSE degrees(atan2(dy, dx)) END AS vantage_angle,
  victim_position_y,
  CASE WHEN victim_position_x >= 0 AND victim_position_x < extent_cm AND victim_position_y >= 0 AND victim_position_y < extent_cm
    THEN 'Bin ' || CAST(floor(victim_position_y / cell) * grid_size + floor(victim_position_x / cell) + 1 AS BIGINT) END AS area_bin,
  sqrt(dx * dx + dy * dy) AS kill_distance
FROM measured
