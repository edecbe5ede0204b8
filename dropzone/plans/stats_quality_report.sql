-- Per shard and numeric column: how many raw texts are null, empty, NA, bad, negative or ok, and padded numbers.
WITH long AS (
  SELECT source_file, 'game_size' AS column_name, game_size AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'party_size' AS column_name, party_size AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_assists' AS column_name, player_assists AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_dbno' AS column_name, player_dbno AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_dist_ride' AS column_name, player_dist_ride AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_dist_walk' AS column_name, player_dist_walk AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_dmg' AS column_name, player_dmg AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_kills' AS column_name, player_kills AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'player_survive_time' AS column_name, player_survive_time AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'team_id' AS column_name, team_id AS text FROM match_player_stats
  UNION ALL
  SELECT source_file, 'team_placement' AS column_name, team_placement AS text FROM match_player_stats
),
classed AS (
  SELECT source_file, column_name, text, CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(text, ' ') AS DOUBLE) END AS v FROM long
)
SELECT source_file, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE text IS NULL) AS n_null,
       count(*) FILTER (WHERE text IS NOT NULL AND trim(text, ' ') = '') AS n_empty,
       count(*) FILTER (WHERE trim(text, ' ') = 'NA') AS n_na,
       count(*) FILTER (WHERE text IS NOT NULL AND trim(text, ' ') NOT IN ('', 'NA') AND v IS NULL) AS n_bad,
       count(*) FILTER (WHERE v < 0) AS n_negative,
       count(*) FILTER (WHERE v >= 0) AS n_ok,
       count(*) FILTER (WHERE v IS NOT NULL AND text <> trim(text, ' ')) AS n_padded
FROM classed
GROUP BY source_file, column_name
