-- Per match and parsed team id over distinct stats rows: members, placement, kills, damage, incomplete rows.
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
)
SELECT match_id, team_id, count(*) AS members,
       min(team_placement) FILTER (WHERE team_placement >= 0) AS placement,
       sum(player_kills) FILTER (WHERE player_kills >= 0) AS kills,
       sum(player_dmg) FILTER (WHERE player_dmg >= 0) AS damage,
       count(*) FILTER (WHERE NOT (coalesce(player_kills >= 0, false) AND coalesce(player_dmg >= 0, false)
                                   AND coalesce(team_placement >= 0, false))) AS n_incomplete
FROM typed
WHERE match_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY match_id, team_id
