WITH l AS (
  SELECT sport, season, snapshot_ts, game_id, count(*) AS listings FROM game_schedule GROUP BY sport, season, snapshot_ts, game_id HAVING count(*) > 1
),
d AS (SELECT DISTINCT * FROM game_schedule),
v AS (SELECT sport, season, snapshot_ts, game_id, count(*) AS versions FROM d GROUP BY sport, season, snapshot_ts, game_id)
SELECT l.sport, l.season, l.snapshot_ts, l.game_id, l.listings, v.versions
FROM l JOIN v ON l.sport = v.sport AND l.season = v.season AND l.snapshot_ts = v.snapshot_ts AND l.game_id = v.game_id
