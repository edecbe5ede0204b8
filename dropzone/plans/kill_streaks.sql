-- Longest run of kills at most 60 s apart per killer and match, and when the earliest such run began.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
k AS (SELECT match_id, killer_name, time FROM events WHERE killer_name IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 60 THEN 1 ELSE 0 END AS new_run
  FROM k WINDOW w AS (PARTITION BY match_id, killer_name ORDER BY time)
),
numbered AS (
  SELECT *, sum(new_run) OVER (PARTITION BY match_id, killer_name ORDER BY time ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
),
runs AS (SELECT match_id, killer_name, run, count(*) AS len, min(time) AS start FROM numbered GROUP BY ALL),
best AS (SELECT *, max(len) OVER (PARTITION BY match_id, killer_name) AS longest FROM runs)
SELECT match_id, killer_name, CAST(sum(len) AS BIGINT) AS kills, max(longest) AS longest_streak,
       min(start) FILTER (WHERE len = longest) AS streak_start_s
FROM best GROUP BY match_id, killer_name
