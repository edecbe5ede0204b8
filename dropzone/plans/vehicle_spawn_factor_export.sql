-- Every stats row with parsed ride and walk distances and their walk-per-ride ratio.
WITH d AS (SELECT CASE WHEN regexp_full_match(trim(player_dist_ride, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_ride, ' ') AS DOUBLE) END AS ride, CASE WHEN regexp_full_match(trim(player_dist_walk, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_walk, ' ') AS DOUBLE) END AS walk FROM match_player_stats)
SELECT ride AS player_dist_ride, walk AS player_dist_walk, CASE WHEN ride > 0 AND walk > 0 AND ride < 'Infinity'::DOUBLE AND walk < 'Infinity'::DOUBLE THEN walk / ride END AS vehicle_spawn_factor FROM d
