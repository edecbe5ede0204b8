-- Distinct named stats rows with the kills and the first death the feed records for that match and name.
WITH players AS (
  SELECT *, count(*) OVER (PARTITION BY match_id, player_name) - 1 AS namesakes
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM match_player_stats) WHERE player_name IS NOT NULL
),
kills AS (SELECT match_id, killer_name AS player_name, count(DISTINCT event_id) AS n FROM kill_log GROUP BY ALL),
deaths AS (SELECT match_id, victim_name AS player_name, count(DISTINCT event_id) AS n FROM kill_log GROUP BY ALL),
first_death AS (
  SELECT match_id, victim_name AS player_name, time, lower(trim(killed_by, ' ')) AS cause, killer_name AS killer
  FROM kill_log
  QUALIFY row_number() OVER (PARTITION BY match_id, victim_name ORDER BY time, cause NULLS LAST, killer NULLS LAST) = 1
)
SELECT p.match_id, p.player_name,
  CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END AS team_placement,
  CASE WHEN regexp_full_match(trim(player_kills, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_kills, ' ') AS DOUBLE) END AS player_kills,
  CASE WHEN regexp_full_match(trim(player_survive_time, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_survive_time, ' ') AS DOUBLE) END AS player_survive_time,
  p.match_id IN (SELECT match_id FROM kill_log) AS match_in_feed,
  coalesce(kills.n, 0) AS feed_kills, coalesce(deaths.n, 0) AS feed_deaths,
  first_death.time AS death_time, first_death.cause AS cause_of_death, first_death.killer AS killer_name, namesakes
FROM players p
LEFT JOIN kills USING (match_id, player_name)
LEFT JOIN deaths USING (match_id, player_name)
LEFT JOIN first_death USING (match_id, player_name)
