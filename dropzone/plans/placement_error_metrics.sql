-- Accuracy and error measures of the exact naive Bayes tier predictions, sound and swapped argument order.
WITH kept AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(trim(player_dmg, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_dmg, ' ') AS DOUBLE) END AS dmg, CASE WHEN regexp_full_match(trim(player_survive_time, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(player_survive_time, ' ') AS DOUBLE) END AS surv, CASE WHEN regexp_full_match(trim(team_placement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(team_placement, ' ') AS DOUBLE) END AS team_placement
    FROM match_player_stats
  ) WHERE dmg >= 0 AND surv >= 0 AND team_placement >= 0
),
dist AS (SELECT team_placement AS v, count(*) AS cnt FROM kept GROUP BY 1),
cum AS (SELECT v, sum(cnt) OVER (ORDER BY v) AS c, sum(cnt) OVER () AS n FROM dist),
cuts AS (SELECT min(v) FILTER (WHERE c >= n / 3.0) AS c1, min(v) FILTER (WHERE c >= 2 * n / 3.0) AS c2 FROM cum),
lab AS (
  SELECT row_number() OVER () AS rid, dmg, surv, team_placement,
         CASE WHEN team_placement < c1 THEN 0 WHEN team_placement < c2 THEN 1 ELSE 2 END AS tier
  FROM kept, cuts
),
stats AS (SELECT tier, count(*) AS n, sum(dmg) AS s1, sum(surv) AS s2, sum(team_placement) AS s3 FROM lab GROUP BY tier),
params AS (
  SELECT tier AS ptier, ln((n + 1) / ((SELECT sum(n) FROM stats) + 3)) AS prior,
         ln((s1 + 1) / (s1 + s2 + s3 + 3)) AS t1, ln((s2 + 1) / (s1 + s2 + s3 + 3)) AS t2,
         ln((s3 + 1) / (s1 + s2 + s3 + 3)) AS t3
  FROM stats
),
scores AS (
  SELECT l.rid, l.tier, p.ptier,
         row_number() OVER (PARTITION BY l.rid ORDER BY p.prior + l.dmg * p.t1 + l.surv * p.t2 + l.team_placement * p.t3 DESC, p.ptier) AS r
  FROM lab l, params p
),
predicted AS (SELECT tier, ptier AS predicted_tier FROM scores WHERE r = 1),
m AS (
  SELECT count(*) AS n, avg(CASE WHEN tier = predicted_tier THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg((tier - predicted_tier) * (tier - predicted_tier)) AS mse, avg(abs(tier - predicted_tier)) AS mae,
         var_pop(tier) AS vy, var_pop(predicted_tier) AS vp, avg(tier) AS my, avg(predicted_tier) AS mp
  FROM predicted
),
ev AS (
  SELECT avg((p.predicted_tier - m.my) * (p.predicted_tier - m.my)) AS ev,
         avg((p.tier - m.mp) * (p.tier - m.mp)) AS ev_swapped
  FROM predicted p, m
)
SELECT n AS n_rows, accuracy, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN vy > 0 THEN 1 - mse / vy END AS r2, ev AS explained_variance,
       CASE WHEN vp > 0 THEN 1 - mse / vp END AS r2_swapped, ev_swapped AS explained_variance_swapped
FROM m, ev
