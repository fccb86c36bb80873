WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
),
sides AS (
  SELECT sport, season, game_id, game_date, home_id AS team_id, away_id AS opponent_id, TRUE AS is_home,
         home_winner AS won, home_conference_id AS conference_id, home_score AS team_score, away_score AS opponent_score
  FROM cur WHERE status_type_completed
  UNION ALL
  SELECT sport, season, game_id, game_date, away_id, home_id, FALSE, away_winner, away_conference_id, away_score, home_score
  FROM cur WHERE status_type_completed
),
c AS (
  SELECT sport, season, team_id, count(*) AS close_games, count(*) FILTER (WHERE won) AS close_wins
  FROM sides WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL AND abs(team_score - opponent_score) <= 5
  GROUP BY sport, season, team_id
)
SELECT *, close_games - close_wins AS close_losses,
  CAST(close_wins AS VARCHAR) || '-' || CAST(close_games - close_wins AS VARCHAR) AS close_display,
  CASE WHEN close_games = 0 THEN 0.0 ELSE round_even(close_wins / close_games, 3) END AS close_win_pct
FROM c
