-- Per named non-bot player: kills, bot kills, deaths, matches and kill-death ratio over first deliveries.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
roles AS (
  SELECT killer_name AS player_name, true AS is_kill, victim_name = 'ai_bot' AS bot, match_id FROM events
  UNION ALL
  SELECT victim_name, false, false, match_id FROM events
),
per AS (
  SELECT player_name, count(*) FILTER (WHERE is_kill) AS kills, count(*) FILTER (WHERE is_kill AND bot) AS bot_kills,
         count(*) FILTER (WHERE NOT is_kill) AS deaths, count(DISTINCT match_id) AS matches
  FROM roles WHERE player_name IS NOT NULL AND player_name <> 'ai_bot' GROUP BY player_name
)
SELECT *, CASE WHEN deaths > 0 THEN kills / deaths END AS kd FROM per
