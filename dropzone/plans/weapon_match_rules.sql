-- Rules between match and cause (support 0.1, confidence 0.3) over one basket per feed row.
WITH baskets AS (
  SELECT 'match_id=' || match_id AS i1, 'killed_by=' || killed_by AS i2 FROM kill_log
),
min_count AS (SELECT ceil(0.1 * count(*)) AS k FROM baskets),
singles AS (
  SELECT item, count(*) AS freq FROM (SELECT i1 AS item FROM baskets UNION ALL SELECT i2 FROM baskets)
  WHERE item IS NOT NULL GROUP BY item
),
pairs AS (SELECT i1, i2, count(*) AS freq FROM baskets WHERE i1 IS NOT NULL AND i2 IS NOT NULL GROUP BY ALL),
frequent_pairs AS (SELECT * FROM pairs WHERE freq >= (SELECT k FROM min_count)),
rules AS (
  SELECT [p.i1] AS antecedent, p.i2 AS consequent, p.freq / s.freq AS confidence
  FROM frequent_pairs p JOIN singles s ON s.item = p.i1
  UNION ALL
  SELECT [p.i2], p.i1, p.freq / s.freq FROM frequent_pairs p JOIN singles s ON s.item = p.i2
)
SELECT * FROM rules WHERE confidence >= 0.3
