-- Walk-per-ride ratio and riding share per match mode and party size.
WITH frame AS (
  SELECT CASE WHEN lower(trim(match_mode, ' ')) <> '' THEN lower(trim(match_mode, ' ')) END AS match_mode, CASE WHEN regexp_full_match(trim(party_size, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(party_size, ' ') AS DOUBLE) END AS party_size, CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END AS team_placement,
         CASE WHEN regexp_full_match(trim(player_dist_ride, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_ride, ' ') AS DOUBLE) END AS ride, CASE WHEN regexp_full_match(trim(player_dist_walk, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_walk, ' ') AS DOUBLE) END AS walk
  FROM match_player_stats
),
rated AS (SELECT *, CASE WHEN ride > 0 AND walk > 0 AND ride < 'Infinity'::DOUBLE AND walk < 'Infinity'::DOUBLE THEN walk / ride END AS ratio FROM frame)
SELECT match_mode, party_size, count(*) AS n_rows, count(*) FILTER (WHERE ride > 0) AS rode,
       count(ratio) AS ratio_rows, avg(ratio) AS mean_ratio,
       count(*) FILTER (WHERE ride > 0) / count(*) AS rode_share
FROM rated
GROUP BY ALL
