-- Per map and five-minute phase: deaths, deaths with no killer, their share and most frequent cause.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
d AS (
  SELECT map, CAST(floor(time / 300) AS INTEGER) AS phase, killer_name IS NULL AS env,
         lower(trim(killed_by, ' ')) AS cause
  FROM events
),
totals AS (SELECT map, phase, count(*) AS deaths, count(*) FILTER (WHERE env) AS env_deaths FROM d GROUP BY ALL),
causes AS (
  SELECT map, phase, cause, row_number() OVER (PARTITION BY map, phase ORDER BY count(*) DESC, cause) AS r
  FROM d WHERE env AND cause IS NOT NULL GROUP BY map, phase, cause
)
SELECT t.map, t.phase, deaths, env_deaths, env_deaths / deaths AS env_share, c.cause AS top_env_cause
FROM totals t LEFT JOIN causes c
  ON c.map IS NOT DISTINCT FROM t.map AND c.phase = t.phase AND c.r = 1
