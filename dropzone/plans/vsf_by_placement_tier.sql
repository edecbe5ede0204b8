-- Walk-per-ride ratio and riding share per exact tertile tier of team placement.
WITH frame AS (
  SELECT CASE WHEN lower(trim(match_mode, ' ')) <> '' THEN lower(trim(match_mode, ' ')) END AS match_mode, CASE WHEN regexp_full_match(trim(party_size, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(party_size, ' ') AS DOUBLE) END AS party_size, CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END AS team_placement,
         CASE WHEN regexp_full_match(trim(player_dist_ride, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_ride, ' ') AS DOUBLE) END AS ride, CASE WHEN regexp_full_match(trim(player_dist_walk, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_walk, ' ') AS DOUBLE) END AS walk
  FROM match_player_stats
),
rated AS (SELECT *, CASE WHEN ride > 0 AND walk > 0 AND ride < 'Infinity'::DOUBLE AND walk < 'Infinity'::DOUBLE THEN walk / ride END AS ratio FROM frame),
kept AS (SELECT * FROM rated WHERE team_placement >= 0),
dist AS (SELECT team_placement AS v, count(*) AS cnt FROM kept GROUP BY 1),
cum AS (SELECT v, sum(cnt) OVER (ORDER BY v) AS c, sum(cnt) OVER () AS n FROM dist),
cuts AS (SELECT min(v) FILTER (WHERE c >= n / 3.0) AS c1, min(v) FILTER (WHERE c >= 2 * n / 3.0) AS c2 FROM cum),
tiered AS (
  SELECT CASE WHEN team_placement < c1 THEN 0 WHEN team_placement < c2 THEN 1 ELSE 2 END AS tier, ride, ratio
  FROM kept, cuts
)
SELECT CAST(tier AS INTEGER) AS tier, count(*) AS n_rows, count(*) FILTER (WHERE ride > 0) AS rode,
       avg(ratio) AS mean_ratio, count(*) FILTER (WHERE ride > 0) / count(*) AS rode_share
FROM tiered
GROUP BY tier
