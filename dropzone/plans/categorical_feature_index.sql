-- Features with at most four distinct values among usable rows, values numbered in ascending order.
WITH typed AS (
  SELECT source_file, date, match_id, match_mode, player_name,
    CASE WHEN regexp_full_match(trim(game_size, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(game_size, ' ') AS DOUBLE) END AS game_size,
    CASE WHEN regexp_full_match(trim(party_size, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(party_size, ' ') AS DOUBLE) END AS party_size,
    CASE WHEN regexp_full_match(trim(player_assists, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_assists, ' ') AS DOUBLE) END AS player_assists,
    CASE WHEN regexp_full_match(trim(player_dbno, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dbno, ' ') AS DOUBLE) END AS player_dbno,
    CASE WHEN regexp_full_match(trim(player_dist_ride, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_ride, ' ') AS DOUBLE) END AS player_dist_ride,
    CASE WHEN regexp_full_match(trim(player_dist_walk, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_walk, ' ') AS DOUBLE) END AS player_dist_walk,
    CASE WHEN regexp_full_match(trim(player_dmg, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dmg, ' ') AS DOUBLE) END AS player_dmg,
    CASE WHEN regexp_full_match(trim(player_kills, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_kills, ' ') AS DOUBLE) END AS player_kills,
    CASE WHEN regexp_full_match(trim(player_survive_time, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_survive_time, ' ') AS DOUBLE) END AS player_survive_time,
    CASE WHEN regexp_full_match(trim(team_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_id, ' ') AS DOUBLE) END AS team_id,
    CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END AS team_placement
  FROM match_player_stats
),
kept AS (SELECT * FROM typed WHERE party_size >= 0 AND player_assists >= 0 AND player_dbno >= 0 AND player_dist_ride >= 0 AND player_dist_walk >= 0 AND player_dmg >= 0 AND player_kills >= 0 AND player_survive_time >= 0 AND team_placement >= 0),
long AS (
  SELECT 'party_size' AS feature, party_size AS value FROM kept
  UNION ALL
  SELECT 'player_assists' AS feature, player_assists AS value FROM kept
  UNION ALL
  SELECT 'player_dbno' AS feature, player_dbno AS value FROM kept
  UNION ALL
  SELECT 'player_dist_ride' AS feature, player_dist_ride AS value FROM kept
  UNION ALL
  SELECT 'player_dist_walk' AS feature, player_dist_walk AS value FROM kept
  UNION ALL
  SELECT 'player_dmg' AS feature, player_dmg AS value FROM kept
  UNION ALL
  SELECT 'player_kills' AS feature, player_kills AS value FROM kept
  UNION ALL
  SELECT 'player_survive_time' AS feature, player_survive_time AS value FROM kept
  UNION ALL
  SELECT 'team_placement' AS feature, team_placement AS value FROM kept
),
counts AS (SELECT feature, value, count(*) AS n_rows FROM long GROUP BY ALL),
small AS (SELECT * FROM counts WHERE feature IN (SELECT feature FROM counts GROUP BY feature HAVING count(*) <= 4))
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS category, n_rows
FROM small
