-- Eight lines of eight victim-area death counts for every catalogued map.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
placed AS (
  SELECT e.*, CASE WHEN e.victim_position_x >= 0 AND e.victim_position_x < a.extent_cm AND e.victim_position_y >= 0 AND e.victim_position_y < a.extent_cm THEN CAST(floor(e.victim_position_y / (a.extent_cm / a.grid_size)) * a.grid_size + floor(e.victim_position_x / (a.extent_cm / a.grid_size)) + 1 AS INTEGER) END AS area_bin
  FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
),
counts AS (SELECT map, area_bin, count(*) AS n FROM placed WHERE area_bin IS NOT NULL GROUP BY ALL),
lines AS (SELECT map_name, CAST(range AS INTEGER) AS grid_row FROM arena_maps, range(8))
SELECT l.map_name, l.grid_row,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 0 THEN c.n END), 0)::BIGINT AS c0,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 1 THEN c.n END), 0)::BIGINT AS c1,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 2 THEN c.n END), 0)::BIGINT AS c2,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 3 THEN c.n END), 0)::BIGINT AS c3,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 4 THEN c.n END), 0)::BIGINT AS c4,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 5 THEN c.n END), 0)::BIGINT AS c5,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 6 THEN c.n END), 0)::BIGINT AS c6,
       coalesce(sum(CASE WHEN (c.area_bin - 1) % 8 = 7 THEN c.n END), 0)::BIGINT AS c7
FROM lines l LEFT JOIN counts c ON c.map = l.map_name AND (c.area_bin - 1) // 8 = l.grid_row
GROUP BY l.map_name, l.grid_row
