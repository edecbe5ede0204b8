-- Per match: teams with several placements and placements held by several teams.
WITH typed AS (
  SELECT date, match_id, match_mode, player_name,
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
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM match_player_stats)
),
kept AS (SELECT * FROM typed WHERE team_id >= 0 AND team_placement >= 0),
teams AS (
  SELECT match_id, count(*) AS n_teams, count(*) FILTER (WHERE k > 1) AS mixed_teams,
         max(mx) AS max_placement, sum(r) AS n_rows
  FROM (SELECT match_id, team_id, count(DISTINCT team_placement) AS k, max(team_placement) AS mx, count(*) AS r
        FROM kept GROUP BY ALL)
  GROUP BY match_id
),
places AS (
  SELECT match_id, count(*) FILTER (WHERE t > 1) AS shared_placements
  FROM (SELECT match_id, team_placement, count(DISTINCT team_id) AS t FROM kept GROUP BY ALL)
  GROUP BY match_id
)
SELECT t.match_id, n_teams, mixed_teams, shared_placements, max_placement, n_rows
FROM teams t JOIN places p USING (match_id)
