-- Deaths per whole-degree angle of field 11, rounded half-up on the written decimal; NA otherwise.
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM death_export
  WHERE line_no <> 1
),
angles AS (SELECT trim(CASE WHEN len(raw) > 11 THEN CASE WHEN length(raw[12]) >= 2 AND starts_with(raw[12], '"') AND ends_with(raw[12], '"') THEN replace(substring(raw[12], 2, length(raw[12]) - 2), '""', '"') ELSE raw[12] END END, ' ') AS t FROM lines)
SELECT CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DECIMAL(38,0)) IS NOT NULL
            THEN CAST(TRY_CAST(t AS DECIMAL(38,0)) AS VARCHAR) ELSE 'NA' END AS angle,
       count(*) AS death_count
FROM angles
GROUP BY 1
