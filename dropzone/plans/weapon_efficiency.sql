-- Per normalised weapon over first deliveries with a killer: kills, share, killers, mean distance and placement gap.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
k AS (
  SELECT lower(trim(killed_by, ' ')) AS weapon, killer_name, sqrt((victim_position_x - killer_position_x) * (victim_position_x - killer_position_x) + (victim_position_y - killer_position_y) * (victim_position_y - killer_position_y)) / 100.0 AS d, victim_placement - killer_placement AS gap
  FROM events WHERE killer_name IS NOT NULL AND killed_by IS NOT NULL
),
per AS (
  SELECT weapon, count(*) AS kills, count(DISTINCT killer_name) AS n_killers, avg(d) AS mean_distance_m,
         avg(gap) AS mean_placement_gap
  FROM k GROUP BY weapon
)
SELECT weapon, coalesce(c.category, 'unknown') AS category, kills, kills / sum(kills) OVER () AS share, n_killers,
       mean_distance_m, mean_placement_gap
FROM per LEFT JOIN (SELECT DISTINCT weapon_code, category FROM weapon_catalog) c ON c.weapon_code = per.weapon
