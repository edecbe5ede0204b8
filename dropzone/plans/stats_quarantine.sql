-- Stats rows failing validation (ids missing, a style measure missing or negative), with the failing columns.
WITH flagged AS (
  SELECT *, list_filter([
      CASE WHEN match_id IS NULL THEN 'match_id' END,
      CASE WHEN player_name IS NULL THEN 'player_name' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(party_size, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(party_size, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'party_size' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_assists, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_assists, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_assists' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_dbno, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dbno, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_dbno' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_dist_ride, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_ride, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_dist_ride' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_dist_walk, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dist_walk, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_dist_walk' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_dmg, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dmg, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_dmg' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_kills, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_kills, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_kills' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(player_survive_time, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_survive_time, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'player_survive_time' END,
      CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END) >= 0, false) THEN NULL ELSE 'team_placement' END
    ], lambda x: x IS NOT NULL) AS failing_columns
  FROM match_player_stats
)
SELECT * FROM flagged WHERE len(failing_columns) > 0
