-- Per UTC event day over first deliveries: events, late (over an hour) and very late (over a day), largest lag.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
lags AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS lag FROM events)
SELECT event_date, count(*) AS n_events, count(*) FILTER (WHERE lag > 3600) AS late_events,
       count(*) FILTER (WHERE lag > 86400) AS very_late_events, CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY event_date
