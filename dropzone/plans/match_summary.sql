-- One row per feed match over first deliveries, with its most frequent map and distinct stats rows.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
per AS (
  SELECT match_id, count(*) AS deaths, count(*) FILTER (WHERE victim_name = 'ai_bot') AS bot_deaths,
         count(*) FILTER (WHERE killer_name IS NULL) AS env_deaths, count(DISTINCT killer_name) AS killers,
         min(time) AS first_death_s, max(time) AS last_death_s
  FROM events GROUP BY match_id
),
maps AS (
  SELECT match_id, map, row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, map) AS r
  FROM events WHERE map IS NOT NULL GROUP BY match_id, map
),
stats AS (
  SELECT match_id, count(*) AS stats_players
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM match_player_stats) GROUP BY match_id
)
SELECT p.match_id, m.map, deaths, bot_deaths, env_deaths, killers, first_death_s, last_death_s,
       coalesce(s.stats_players, 0) AS stats_players
FROM per p LEFT JOIN maps m ON m.match_id = p.match_id AND m.r = 1
LEFT JOIN stats s ON s.match_id = p.match_id
