-- The 64 area counts of the export as an 8x8 grid, bins 1-8 on line 0.
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM death_export
  WHERE line_no <> 1
),
labels AS (SELECT CASE WHEN len(raw) > 13 THEN CASE WHEN length(raw[14]) >= 2 AND starts_with(raw[14], '"') AND ends_with(raw[14], '"') THEN replace(substring(raw[14], 2, length(raw[14]) - 2), '""', '"') ELSE raw[14] END END AS label FROM lines),
bins AS (
  SELECT CAST(substring(label, 5) AS INTEGER) AS k, count(*) AS death_count
  FROM labels WHERE regexp_full_match(label, 'Bin [1-9][0-9]*') GROUP BY 1
),
rows AS (SELECT CAST(range AS INTEGER) AS grid_row FROM range(8))
SELECT r.grid_row,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 0 THEN death_count END), 0)::BIGINT AS c0,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 1 THEN death_count END), 0)::BIGINT AS c1,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 2 THEN death_count END), 0)::BIGINT AS c2,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 3 THEN death_count END), 0)::BIGINT AS c3,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 4 THEN death_count END), 0)::BIGINT AS c4,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 5 THEN death_count END), 0)::BIGINT AS c5,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 6 THEN death_count END), 0)::BIGINT AS c6,
       coalesce(sum(CASE WHEN (k - 1) % 8 = 7 THEN death_count END), 0)::BIGINT AS c7
FROM rows r LEFT JOIN bins b ON b.k BETWEEN 1 AND 64 AND (b.k - 1) // 8 = r.grid_row
GROUP BY r.grid_row
ORDER BY r.grid_row DESC
