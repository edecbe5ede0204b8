-- Kills by killer and victim placement band of ten, with their share.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
b AS (
  SELECT CAST(floor((killer_placement - 1) / 10.0) AS INTEGER) AS killer_band,
         CAST(floor((victim_placement - 1) / 10.0) AS INTEGER) AS victim_band
  FROM events WHERE killer_placement IS NOT NULL AND victim_placement IS NOT NULL
),
counts AS (SELECT killer_band, victim_band, count(*) AS kills FROM b GROUP BY ALL)
SELECT killer_band, victim_band, kills, kills / sum(kills) OVER () AS share FROM counts
