-- Deaths, killers and matches by map, weapon category and phase, with every subtotal.
WITH events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS delivery FROM kill_log)
  WHERE delivery = 1
), codes AS (
  SELECT weapon_code, min(category) AS category FROM weapon_catalog GROUP BY weapon_code
), placed AS (
  SELECT map, coalesce(category, 'unknown') AS category, CAST(floor(time / 300) AS INTEGER) AS phase, killer_name, match_id
  FROM events LEFT JOIN codes ON weapon_code = lower(trim(killed_by, ' '))
)
SELECT grouping(map) = 0 AS by_map, grouping(category) = 0 AS by_category, grouping(phase) = 0 AS by_phase,
       map, category, phase, count(*) AS deaths, count(DISTINCT killer_name) AS killers, count(DISTINCT match_id) AS matches
FROM placed GROUP BY CUBE (map, category, phase)
