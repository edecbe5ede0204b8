-- Weekly cohorts of new players and how many of them play in each later week.
WITH weeks AS (
  SELECT DISTINCT player_name, CAST(date_trunc('week', strptime(date, '%Y-%m-%dT%H:%M:%S+0000')) AS DATE) AS week
  FROM match_player_stats
  WHERE player_name IS NOT NULL AND regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000')
), cohorts AS (
  SELECT player_name, min(week) AS cohort_week FROM weeks GROUP BY player_name
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
), active AS (
  SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS active
  FROM weeks JOIN cohorts USING (player_name) GROUP BY 1, 2
), grid AS (
  SELECT cohort_week, cohort_size, unnest(range(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1)) AS weeks_later FROM sizes
)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_week, weeks_later)
