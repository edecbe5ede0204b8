-- Frequent itemsets (support 0.1) over one match/cause basket per feed row.
WITH baskets AS (
  SELECT 'match_id=' || match_id AS i1, 'killed_by=' || killed_by AS i2 FROM kill_log
),
min_count AS (SELECT ceil(0.1 * count(*)) AS k FROM baskets),
singles AS (
  SELECT item, count(*) AS freq FROM (SELECT i1 AS item FROM baskets UNION ALL SELECT i2 FROM baskets)
  WHERE item IS NOT NULL GROUP BY item
),
pairs AS (SELECT i1, i2, count(*) AS freq FROM baskets WHERE i1 IS NOT NULL AND i2 IS NOT NULL GROUP BY ALL)
SELECT [item] AS items, freq FROM singles WHERE freq >= (SELECT k FROM min_count)
UNION ALL
SELECT list_sort([i1, i2]), freq FROM pairs WHERE freq >= (SELECT k FROM min_count)
