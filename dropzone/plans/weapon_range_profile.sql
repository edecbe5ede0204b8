-- Per normalised weapon over first-delivery kills with positions: distances against the catalog's effective range.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
k AS (
  SELECT lower(trim(killed_by, ' ')) AS weapon, sqrt((victim_position_x - killer_position_x) * (victim_position_x - killer_position_x) + (victim_position_y - killer_position_y) * (victim_position_y - killer_position_y)) / 100.0 AS d
  FROM events WHERE killer_name IS NOT NULL AND killed_by IS NOT NULL
),
c AS (SELECT weapon_code, any_value(category) AS category, max(effective_range_cm) / 100.0 AS range_m FROM weapon_catalog GROUP BY weapon_code)
SELECT k.weapon, coalesce(any_value(c.category), 'unknown') AS category, max(c.range_m) AS effective_range_m,
       count(*) AS kills, avg(d) AS mean_distance_m, max(d) AS max_distance_m,
       CASE WHEN max(c.range_m) IS NOT NULL THEN count(*) FILTER (WHERE d > c.range_m) / count(*) END AS beyond_range_share
FROM k LEFT JOIN c ON c.weapon_code = k.weapon
WHERE d IS NOT NULL
GROUP BY k.weapon
