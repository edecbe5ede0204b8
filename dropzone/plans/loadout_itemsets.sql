-- Sets of normalised causes used by one killer in one match, in at least 1% of those baskets.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
baskets AS (
  SELECT list_sort(list(DISTINCT lower(trim(killed_by, ' ')))) AS items
  FROM events
  WHERE killer_name IS NOT NULL AND killed_by IS NOT NULL
  GROUP BY match_id, killer_name
),
n AS (SELECT count(*) AS n, ceil(0.01 * count(*)) AS need FROM baskets),
masks AS (SELECT items, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS mask FROM baskets),
subsets AS (SELECT list_filter(items, lambda x, i: (mask >> (i - 1)) % 2 = 1) AS items FROM masks),
frequent AS (
  SELECT items, count(*) AS freq FROM subsets GROUP BY items HAVING count(*) >= (SELECT need FROM n)
)
SELECT items, freq FROM frequent
