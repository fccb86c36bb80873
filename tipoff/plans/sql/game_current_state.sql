WITH x AS (SELECT sport, game_id, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, game_id)
SELECT s.sport, s.game_id, max(s.season) AS season, s.snapshot_ts, CAST(count(*) AS INTEGER) AS listings,
  max(s.game_date) AS game_date, max(s.status_type_name) AS status_type_name,
  max(s.status_type_completed) AS status_type_completed, max(s.home_score) AS home_score,
  max(s.away_score) AS away_score, max(s.home_winner) AS home_winner, max(s.away_winner) AS away_winner
FROM game_schedule s JOIN x ON s.sport = x.sport AND s.game_id = x.game_id AND s.snapshot_ts = x.m
GROUP BY s.sport, s.game_id, s.snapshot_ts
