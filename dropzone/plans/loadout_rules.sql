-- Rules A => c between causes one killer uses in one match: support 1%, confidence at least 0.3, with lift.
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
),
pairs AS (
  SELECT f.items, f.freq, unnest(f.items) AS consequent FROM frequent f WHERE len(f.items) >= 2
),
rules AS (
  SELECT list_filter(p.items, lambda x: x <> p.consequent) AS antecedent, p.consequent, p.freq FROM pairs p
)
SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (c.freq / (SELECT n FROM n)) AS lift
FROM rules r
JOIN frequent a ON a.items = r.antecedent
JOIN frequent c ON c.items = [r.consequent]
WHERE r.freq / a.freq >= 0.3
