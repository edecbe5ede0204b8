-- Every export data line as typed columns by field position.
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM death_export
  WHERE line_no <> 1
),
f AS (
  SELECT file_name, line_no, CAST(len(raw) AS INTEGER) AS n_fields,
         nullif(CASE WHEN len(raw) > 0 THEN CASE WHEN length(raw[1]) >= 2 AND starts_with(raw[1], '"') AND ends_with(raw[1], '"') THEN replace(substring(raw[1], 2, length(raw[1]) - 2), '""', '"') ELSE raw[1] END END, '') AS f0,
         nullif(CASE WHEN len(raw) > 1 THEN CASE WHEN length(raw[2]) >= 2 AND starts_with(raw[2], '"') AND ends_with(raw[2], '"') THEN replace(substring(raw[2], 2, length(raw[2]) - 2), '""', '"') ELSE raw[2] END END, '') AS f1,
         nullif(CASE WHEN len(raw) > 2 THEN CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substring(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END END, '') AS f2,
         nullif(CASE WHEN len(raw) > 3 THEN CASE WHEN length(raw[4]) >= 2 AND starts_with(raw[4], '"') AND ends_with(raw[4], '"') THEN replace(substring(raw[4], 2, length(raw[4]) - 2), '""', '"') ELSE raw[4] END END, '') AS f3,
         nullif(CASE WHEN len(raw) > 4 THEN CASE WHEN length(raw[5]) >= 2 AND starts_with(raw[5], '"') AND ends_with(raw[5], '"') THEN replace(substring(raw[5], 2, length(raw[5]) - 2), '""', '"') ELSE raw[5] END END, '') AS f4,
         nullif(CASE WHEN len(raw) > 5 THEN CASE WHEN length(raw[6]) >= 2 AND starts_with(raw[6], '"') AND ends_with(raw[6], '"') THEN replace(substring(raw[6], 2, length(raw[6]) - 2), '""', '"') ELSE raw[6] END END, '') AS f5,
         nullif(CASE WHEN len(raw) > 6 THEN CASE WHEN length(raw[7]) >= 2 AND starts_with(raw[7], '"') AND ends_with(raw[7], '"') THEN replace(substring(raw[7], 2, length(raw[7]) - 2), '""', '"') ELSE raw[7] END END, '') AS f6,
         nullif(CASE WHEN len(raw) > 7 THEN CASE WHEN length(raw[8]) >= 2 AND starts_with(raw[8], '"') AND ends_with(raw[8], '"') THEN replace(substring(raw[8], 2, length(raw[8]) - 2), '""', '"') ELSE raw[8] END END, '') AS f7,
         nullif(CASE WHEN len(raw) > 8 THEN CASE WHEN length(raw[9]) >= 2 AND starts_with(raw[9], '"') AND ends_with(raw[9], '"') THEN replace(substring(raw[9], 2, length(raw[9]) - 2), '""', '"') ELSE raw[9] END END, '') AS f8,
         nullif(CASE WHEN len(raw) > 9 THEN CASE WHEN length(raw[10]) >= 2 AND starts_with(raw[10], '"') AND ends_with(raw[10], '"') THEN replace(substring(raw[10], 2, length(raw[10]) - 2), '""', '"') ELSE raw[10] END END, '') AS f9,
         nullif(CASE WHEN len(raw) > 10 THEN CASE WHEN length(raw[11]) >= 2 AND starts_with(raw[11], '"') AND ends_with(raw[11], '"') THEN replace(substring(raw[11], 2, length(raw[11]) - 2), '""', '"') ELSE raw[11] END END, '') AS f10,
         nullif(CASE WHEN len(raw) > 11 THEN CASE WHEN length(raw[12]) >= 2 AND starts_with(raw[12], '"') AND ends_with(raw[12], '"') THEN replace(substring(raw[12], 2, length(raw[12]) - 2), '""', '"') ELSE raw[12] END END, '') AS f11,
         nullif(CASE WHEN len(raw) > 12 THEN CASE WHEN length(raw[13]) >= 2 AND starts_with(raw[13], '"') AND ends_with(raw[13], '"') THEN replace(substring(raw[13], 2, length(raw[13]) - 2), '""', '"') ELSE raw[13] END END, '') AS f12,
         nullif(CASE WHEN len(raw) > 13 THEN CASE WHEN length(raw[14]) >= 2 AND starts_with(raw[14], '"') AND ends_with(raw[14], '"') THEN replace(substring(raw[14], 2, length(raw[14]) - 2), '""', '"') ELSE raw[14] END END, '') AS f13,
         nullif(CASE WHEN len(raw) > 14 THEN CASE WHEN length(raw[15]) >= 2 AND starts_with(raw[15], '"') AND ends_with(raw[15], '"') THEN replace(substring(raw[15], 2, length(raw[15]) - 2), '""', '"') ELSE raw[15] END END, '') AS f14
  FROM lines
)
SELECT file_name, line_no, n_fields,
       f0 AS killed_by,
       f1 AS killer_name,
       CASE WHEN regexp_full_match(trim(f2, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f2, ' ') AS INTEGER) END AS killer_placement,
       CASE WHEN regexp_full_match(trim(f3, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f3, ' ') AS DOUBLE) END AS killer_position_x,
       CASE WHEN regexp_full_match(trim(f4, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f4, ' ') AS DOUBLE) END AS killer_position_y,
       f5 AS map,
       f6 AS match_id,
       CASE WHEN regexp_full_match(trim(f7, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f7, ' ') AS DOUBLE) END AS time,
       f8 AS victim_name,
       CASE WHEN regexp_full_match(trim(f9, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f9, ' ') AS INTEGER) END AS victim_placement,
       CASE WHEN regexp_full_match(trim(f10, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f10, ' ') AS DOUBLE) END AS victim_position_x,
       CASE WHEN regexp_full_match(trim(f11, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f11, ' ') AS DOUBLE) END AS vantage_angle,
       CASE WHEN regexp_full_match(trim(f12, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f12, ' ') AS DOUBLE) END AS victim_position_y,
       CASE WHEN regexp_full_match(f13, 'Bin [1-9][0-9]*') THEN TRY_CAST(substring(f13, 5) AS INTEGER) END AS area_bin,
       CASE WHEN regexp_full_match(trim(f14, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f14, ' ') AS DOUBLE) END AS kill_distance
FROM f
