-- The hundred killers with most first-delivery kills, ties by name.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
per AS (
  SELECT killer_name, count(*) AS kills, count(DISTINCT match_id) AS matches,
         count(*) FILTER (WHERE victim_name = 'ai_bot') AS bot_kills
  FROM events WHERE killer_name IS NOT NULL GROUP BY killer_name
),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY kills DESC, killer_name) AS INTEGER) AS rank, * FROM per)
SELECT rank, killer_name, kills, matches, bot_kills FROM ranked WHERE rank <= 100
