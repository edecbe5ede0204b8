-- Rows per 0.01 step of the walk-per-ride ratio (half-up on the shortest decimal text), NA when missing.
WITH d AS (SELECT CASE WHEN regexp_full_match(trim(player_dist_ride, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_ride, ' ') AS DOUBLE) END AS ride, CASE WHEN regexp_full_match(trim(player_dist_walk, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_walk, ' ') AS DOUBLE) END AS walk FROM match_player_stats),
r AS (SELECT CASE WHEN ride > 0 AND walk > 0 AND ride < 'Infinity'::DOUBLE AND walk < 'Infinity'::DOUBLE THEN walk / ride END AS x FROM d)
SELECT CASE WHEN x IS NULL THEN 'NA' ELSE CAST(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) END AS vsf_bucket,
       count(*) AS player_count
FROM r
GROUP BY 1
