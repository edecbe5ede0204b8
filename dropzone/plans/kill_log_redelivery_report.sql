-- Per UTC event day: rows, events, redelivered events, exact copies and events whose deliveries differ.
WITH identical AS (SELECT *, count(*) AS copies FROM kill_log GROUP BY ALL),
per_event AS (SELECT event_id, sum(copies) AS deliveries, count(*) AS variants FROM identical GROUP BY event_id),
per_day AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_id, sum(copies) AS r, sum(copies - 1) AS exact
  FROM identical GROUP BY ALL
)
SELECT event_date, CAST(sum(r) AS BIGINT) AS n_rows, count(*) AS n_events,
       count(*) FILTER (WHERE deliveries > 1) AS n_redelivered, CAST(sum(exact) AS BIGINT) AS n_exact_copies,
       count(*) FILTER (WHERE variants > 1) AS n_changed_copies
FROM per_day JOIN per_event USING (event_id)
GROUP BY event_date
