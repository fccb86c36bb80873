WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
)
SELECT sport, season, count(*) AS games, avg(home_score) AS avg_home_score, avg(away_score) AS avg_away_score,
  avg(home_score + away_score) AS avg_total, avg(abs(home_score - away_score)) AS avg_margin,
  count(*) FILTER (WHERE status_type_detail = 'Final/OT') AS overtime_games
FROM cur WHERE status_type_completed AND home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY sport, season
