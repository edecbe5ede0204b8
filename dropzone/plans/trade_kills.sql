-- Kills that avenge a teammate within ten seconds, and own deaths avenged.
WITH events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS delivery FROM kill_log)
  WHERE delivery = 1 AND killer_name IS NOT NULL
), trades AS (
  SELECT r.event_id AS kill_id, r.killer_name AS avenger, d.event_id AS death_id, d.victim_name AS fallen
  FROM events r JOIN events d ON r.match_id = d.match_id AND r.victim_name = d.killer_name
    AND r.killer_placement = d.victim_placement AND r.killer_name <> d.victim_name
    AND r.time >= d.time AND r.time - d.time <= 10
), told AS (
  SELECT killer_name AS player_name, 1 AS kills, 0 AS trade_kills, 0 AS deaths, 0 AS avenged_deaths FROM events
  UNION ALL SELECT victim_name, 0, 0, 1, 0 FROM events
  UNION ALL SELECT avenger, 0, 1, 0, 0 FROM (SELECT DISTINCT kill_id, avenger FROM trades)
  UNION ALL SELECT fallen, 0, 0, 0, 1 FROM (SELECT DISTINCT death_id, fallen FROM trades)
)
SELECT player_name, CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(trade_kills) AS BIGINT) AS trade_kills,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(avenged_deaths) AS BIGINT) AS avenged_deaths
FROM told WHERE player_name <> 'ai_bot' GROUP BY player_name
