-- Kills per 10-metre distance step, with their share of all kills with a distance.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
d AS (SELECT sqrt((victim_position_x - killer_position_x) * (victim_position_x - killer_position_x) + (victim_position_y - killer_position_y) * (victim_position_y - killer_position_y)) / 100.0 AS d FROM events),
counts AS (SELECT CAST(floor(d / 10) * 10 AS INTEGER) AS distance_bucket, count(*) AS kills FROM d WHERE d IS NOT NULL GROUP BY 1)
SELECT distance_bucket, kills, kills / sum(kills) OVER () AS share FROM counts
