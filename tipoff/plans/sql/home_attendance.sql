WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
)
SELECT sport, season, home_id, count(*) AS home_games, count(attendance) AS reported,
  avg(attendance) AS avg_attendance, max(attendance) AS max_attendance
FROM cur WHERE status_type_completed AND NOT coalesce(neutral_site, FALSE)
GROUP BY sport, season, home_id
