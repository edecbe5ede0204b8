-- Share of deaths per area 1-64: export labels against first-delivery victim positions.
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM death_export
  WHERE line_no <> 1
),
labels AS (SELECT CASE WHEN len(raw) > 13 THEN CASE WHEN length(raw[14]) >= 2 AND starts_with(raw[14], '"') AND ends_with(raw[14], '"') THEN replace(substring(raw[14], 2, length(raw[14]) - 2), '""', '"') ELSE raw[14] END END AS label FROM lines),
exp AS (
  SELECT CAST(substring(label, 5) AS INTEGER) AS area_bin, count(*) AS export_deaths
  FROM labels WHERE regexp_full_match(label, 'Bin [1-9][0-9]*') AND CAST(substring(label, 5) AS INTEGER) BETWEEN 1 AND 64
  GROUP BY 1
),
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM kill_log
  ) WHERE rn = 1
),
placed AS (
  SELECT e.*, CASE WHEN e.victim_position_x >= 0 AND e.victim_position_x < a.extent_cm AND e.victim_position_y >= 0 AND e.victim_position_y < a.extent_cm THEN CAST(floor(e.victim_position_y / (a.extent_cm / a.grid_size)) * a.grid_size + floor(e.victim_position_x / (a.extent_cm / a.grid_size)) + 1 AS INTEGER) END AS area_bin
  FROM events e LEFT JOIN arena_maps a ON a.map_name = e.map
),
feed AS (SELECT area_bin, count(*) AS feed_deaths FROM placed WHERE area_bin IS NOT NULL GROUP BY 1),
areas AS (SELECT CAST(range AS INTEGER) AS area_bin FROM range(1, 65)),
joined AS (
  SELECT a.area_bin, coalesce(export_deaths, 0) AS export_deaths, coalesce(feed_deaths, 0) AS feed_deaths
  FROM areas a LEFT JOIN exp USING (area_bin) LEFT JOIN feed USING (area_bin)
),
shares AS (
  SELECT area_bin, export_deaths, feed_deaths,
         CASE WHEN sum(export_deaths) OVER () > 0 THEN export_deaths / sum(export_deaths) OVER () END AS export_share,
         CASE WHEN sum(feed_deaths) OVER () > 0 THEN feed_deaths / sum(feed_deaths) OVER () END AS feed_share
  FROM joined
)
SELECT area_bin, CAST(export_deaths AS BIGINT) AS export_deaths, CAST(feed_deaths AS BIGINT) AS feed_deaths,
       export_share, feed_share, export_share - feed_share AS share_gap
FROM shares
