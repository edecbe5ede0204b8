WITH kills AS (
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, lower(trim(killed_by)) AS weapon,
         count(DISTINCT event_id) AS kills
  FROM kill_log WHERE killer_name IS NOT NULL AND killed_by IS NOT NULL GROUP BY ALL
), weeks AS (SELECT week_start, sum(kills) AS total FROM kills GROUP BY ALL
), shares AS (
  SELECT w.week_start, n.weapon, coalesce(k.kills, 0) AS kills, coalesce(k.kills, 0) / w.total AS share
  FROM weeks w CROSS JOIN (SELECT DISTINCT weapon FROM kills) n
  LEFT JOIN kills k ON k.week_start = w.week_start AND k.weapon = n.weapon
)
SELECT s.week_start, s.weapon, CAST(s.kills AS BIGINT) AS kills, s.share, s.share - b.share AS share_change
FROM shares s LEFT JOIN shares b ON b.weapon = s.weapon AND b.week_start = s.week_start - 7
