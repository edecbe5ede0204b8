-- Spearman correlation of each measure with the placement, per party size, over distinct stats rows.
WITH long AS (
  SELECT party_size, team_placement, measure, text
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM match_player_stats)
  UNPIVOT (text FOR measure IN (player_assists, player_dbno, player_dist_ride, player_dist_walk, player_dmg, player_kills, player_survive_time))
),
typed AS (
  SELECT measure,
    CASE WHEN regexp_full_match(trim(party_size, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(party_size, ' ') AS DOUBLE) END AS party,
    CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END AS place,
    CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(text, ' ') AS DOUBLE) END AS value
  FROM long
),
ranked AS (
  SELECT party, measure,
    rank() OVER (PARTITION BY party, measure ORDER BY value) + (count(*) OVER (PARTITION BY party, measure, value) - 1) / 2.0 AS value_rank,
    rank() OVER (PARTITION BY party, measure ORDER BY place) + (count(*) OVER (PARTITION BY party, measure, place) - 1) / 2.0 AS place_rank
  FROM typed WHERE party >= 0 AND place >= 0 AND value >= 0
)
SELECT party AS party_size, measure, count(*) AS n_rows,
  CASE WHEN min(value_rank) < max(value_rank) AND min(place_rank) < max(place_rank) THEN corr(value_rank, place_rank) END AS rank_correlation
FROM ranked GROUP BY party, measure
