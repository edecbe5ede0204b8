-- One row per event from its earliest delivery, cause normalised, with delivery count and last arrival.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS deliveries,
         max(ingested_at) OVER (PARTITION BY event_id) AS last_ingested_at
  FROM kill_log
)
SELECT event_id, match_id, map, time, lower(trim(killed_by, ' ')) AS killed_by, killer_name, killer_placement,
       killer_position_x, killer_position_y, victim_name, victim_placement, victim_position_x, victim_position_y,
       event_time, ingested_at, deliveries, last_ingested_at
FROM ranked WHERE rn = 1
