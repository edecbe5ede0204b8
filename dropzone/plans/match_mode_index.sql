-- Category indexes of normalised match modes and party sizes, most frequent first, ties by text.
WITH long AS (
  SELECT 'match_mode' AS column_name, lower(trim(match_mode, ' ')) AS value FROM match_player_stats
  UNION ALL
  SELECT 'party_size', lower(trim(party_size, ' ')) FROM match_player_stats
),
counts AS (SELECT column_name, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL AND value <> '' GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS idx, n_rows
FROM counts
