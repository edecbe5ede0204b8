-- Mean silhouette (squared Euclidean) of ten-minute survival bands over (damage, survival time) points.
WITH pts AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(trim(player_dmg, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dmg, ' ') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(trim(player_survive_time, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_survive_time, ' ') AS DOUBLE) END AS y FROM match_player_stats
  ) WHERE x >= 0 AND y >= 0
),
banded AS (SELECT row_number() OVER () AS rid, x, y, floor(y / 600) AS g FROM pts),
groups AS (SELECT g, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x + y * y) AS sq FROM banded GROUP BY g),
d AS (
  SELECT b.rid, b.g AS own, gr.g, gr.n,
         (b.x * b.x + b.y * b.y) + gr.sq / gr.n - 2 * (b.x * gr.sx + b.y * gr.sy) / gr.n AS dist
  FROM banded b, groups gr
),
per_point AS (
  SELECT rid, max(CASE WHEN g = own THEN n END) AS n_own,
         max(CASE WHEN g = own THEN dist * n / (n - 1) END) FILTER (WHERE n > 1) AS a,
         min(dist) FILTER (WHERE g <> own) AS b
  FROM d GROUP BY rid
),
s AS (
  SELECT CASE WHEN n_own = 1 THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END AS s FROM per_point
)
SELECT (SELECT count(*) FROM banded) AS n_rows, CAST((SELECT count(*) FROM groups) AS INTEGER) AS n_groups,
       CASE WHEN (SELECT count(*) FROM groups) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette
