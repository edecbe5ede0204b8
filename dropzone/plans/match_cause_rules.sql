WITH causes AS (
  SELECT DISTINCT match_id, lower(trim(killed_by)) AS cause FROM kill_log WHERE killed_by IS NOT NULL
), total AS (SELECT count(DISTINCT match_id) AS n FROM causes
), single AS (SELECT cause, count(*) AS n FROM causes GROUP BY cause
), pairs AS (
  SELECT a.cause AS a, c.cause AS c, count(*) AS freq
  FROM causes a JOIN causes c ON a.match_id = c.match_id AND a.cause <> c.cause GROUP BY ALL
)
SELECT [p.a] AS antecedent, p.c AS consequent, p.freq, p.freq / sa.n AS confidence,
       (p.freq / sa.n) / (sc.n / total.n) AS lift
FROM pairs p JOIN single sa ON sa.cause = p.a JOIN single sc ON sc.cause = p.c, total
WHERE p.freq * 10 >= total.n AND p.freq / sa.n >= 0.3
