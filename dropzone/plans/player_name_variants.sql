-- Name keys (trimmed, lower-cased) stored in two or more spellings, with all their occurrences.
WITH names AS (
  SELECT player_name AS name FROM match_player_stats
  UNION ALL SELECT killer_name FROM kill_log
  UNION ALL SELECT victim_name FROM kill_log
),
kept AS (SELECT name, lower(trim(name, ' ')) AS name_key FROM names WHERE name IS NOT NULL AND name <> 'ai_bot')
SELECT name_key, list_sort(list(DISTINCT name)) AS variants, count(*) AS rows
FROM kept GROUP BY name_key HAVING count(DISTINCT name) >= 2
