-- Deaths per map (field 5) and weapon category of field 0 in the export, with the share of the map.
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM death_export
  WHERE line_no <> 1
),
rows AS (SELECT CASE WHEN len(raw) > 0 THEN CASE WHEN length(raw[1]) >= 2 AND starts_with(raw[1], '"') AND ends_with(raw[1], '"') THEN replace(substring(raw[1], 2, length(raw[1]) - 2), '""', '"') ELSE raw[1] END END AS killed_by, CASE WHEN len(raw) > 5 THEN CASE WHEN length(raw[6]) >= 2 AND starts_with(raw[6], '"') AND ends_with(raw[6], '"') THEN replace(substring(raw[6], 2, length(raw[6]) - 2), '""', '"') ELSE raw[6] END END AS map FROM lines),
cat AS (
  SELECT r.map, coalesce(w.category, 'unknown') AS category
  FROM rows r LEFT JOIN (SELECT DISTINCT weapon_code, category FROM weapon_catalog) w
    ON lower(trim(r.killed_by, ' ')) = w.weapon_code
),
counts AS (SELECT map, category, count(*) AS deaths FROM cat GROUP BY ALL)
SELECT map, category, deaths, deaths / sum(deaths) OVER (PARTITION BY map) AS share FROM counts
