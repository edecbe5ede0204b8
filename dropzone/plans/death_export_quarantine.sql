-- Export data lines that are not complete 15-field records, with the reason.
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM death_export
  WHERE line_no <> 1
),
judged AS (
  SELECT file_name, line_no, line, CAST(len(raw) AS INTEGER) AS n_fields,
         CASE WHEN line = '' THEN 'empty' WHEN len(raw) < 15 THEN 'short' WHEN len(raw) > 15 THEN 'long' END AS reason
  FROM lines
)
SELECT * FROM judged WHERE reason IS NOT NULL
