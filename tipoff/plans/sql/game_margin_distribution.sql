WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
),
m AS (
  SELECT sport, season, CAST(floor(abs(home_score - away_score) / 5) * 5 AS INTEGER) AS margin_from FROM cur
  WHERE status_type_completed AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT sport, season, margin_from, margin_from + 4 AS margin_to, count(*) AS games FROM m GROUP BY sport, season, margin_from
