-- Rows still alive at each minute per match mode and party size, over distinct stats rows.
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
kept AS (
  SELECT CASE WHEN lower(trim(match_mode, ' ')) <> '' THEN lower(trim(match_mode, ' ')) END AS match_mode, party_size, player_survive_time AS t FROM typed
  WHERE player_survive_time >= 0 AND CASE WHEN lower(trim(match_mode, ' ')) <> '' THEN lower(trim(match_mode, ' ')) END IS NOT NULL
),
groups AS (SELECT match_mode, party_size, count(*) AS n, max(t) AS mx FROM kept GROUP BY ALL),
minutes AS (
  SELECT match_mode, party_size, n, CAST(unnest(generate_series(0, CAST(floor(mx / 60) AS BIGINT))) AS INTEGER) AS minute
  FROM groups
)
SELECT m.match_mode, m.party_size, m.minute, count(*) AS alive, count(*) / any_value(m.n) AS alive_share
FROM minutes m JOIN kept k
  ON k.match_mode = m.match_mode AND k.party_size IS NOT DISTINCT FROM m.party_size AND k.t >= 60 * m.minute
GROUP BY m.match_mode, m.party_size, m.minute
