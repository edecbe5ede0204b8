-- Match ids found in only one of the stats and the feed, with their rows there.
WITH s AS (SELECT match_id, count(*) AS n FROM match_player_stats GROUP BY match_id),
f AS (SELECT match_id, count(*) AS n FROM kill_log GROUP BY match_id)
SELECT match_id, 'stats_only' AS side, n AS n_rows FROM s WHERE match_id NOT IN (SELECT match_id FROM f)
UNION ALL
SELECT match_id, 'kill_log_only', n FROM f WHERE match_id NOT IN (SELECT match_id FROM s)
