-- Per match in both tables: kills reported in distinct stats rows against kills in first deliveries.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
st AS (
  SELECT match_id, CASE WHEN regexp_full_match(trim(player_kills, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_kills, ' ') AS DOUBLE) END AS k FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM match_player_stats)
),
s AS (
  SELECT match_id, count(*) AS stats_players, sum(k) FILTER (WHERE k >= 0) AS stats_kills,
         count(*) FILTER (WHERE k IS NULL OR k < 0) AS n_missing_kills
  FROM st GROUP BY match_id
),
f AS (SELECT match_id, count(*) AS log_deaths, count(killer_name) AS log_kills FROM events GROUP BY match_id)
SELECT match_id, stats_players, stats_kills, n_missing_kills, log_deaths, log_kills, stats_kills - log_kills AS difference
FROM s JOIN f USING (match_id)
