WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
),
c AS (
  SELECT sport, season, count(*) AS games, count(*) FILTER (WHERE home_winner) AS home_wins
  FROM cur WHERE status_type_completed AND NOT coalesce(neutral_site, FALSE) GROUP BY sport, season
)
SELECT *, CASE WHEN games = 0 THEN 0.0 ELSE round_even(home_wins / games, 3) END AS home_win_pct FROM c
