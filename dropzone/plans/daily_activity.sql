-- Per UTC day: matches and distinct rows in the stats, matches, deaths and killers in the feed.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
stats AS (
  SELECT CAST(timezone('UTC', try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AS DATE) AS day, match_id
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM match_player_stats)
),
s AS (SELECT day, count(DISTINCT match_id) AS stats_matches, count(*) AS stats_rows FROM stats WHERE day IS NOT NULL GROUP BY day),
f AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT match_id) AS feed_matches, count(*) AS deaths,
         count(DISTINCT killer_name) AS killers
  FROM events GROUP BY 1
)
SELECT coalesce(s.day, f.day) AS day, coalesce(stats_matches, 0) AS stats_matches, coalesce(stats_rows, 0) AS stats_rows,
       coalesce(feed_matches, 0) AS feed_matches, coalesce(deaths, 0) AS deaths, coalesce(killers, 0) AS killers
FROM s FULL JOIN f ON s.day = f.day
