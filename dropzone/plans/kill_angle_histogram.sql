-- First-delivery deaths per whole-degree bearing from killer to victim (half-up; 360 kept apart from 0).
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
bearing AS (
  SELECT *, CASE WHEN a0 < 0 THEN a0 + 360.0 ELSE a0 END AS angle
  FROM (SELECT *, degrees(atan2(victim_position_y - killer_position_y, victim_position_x - killer_position_x)) AS a0 FROM events)
)
SELECT CAST(floor(angle + 0.5) AS INTEGER) AS angle, count(*) AS death_count FROM bearing GROUP BY 1
