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
t AS (
  SELECT sport, season, team_id, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
    CAST(sum(team_score) AS BIGINT) AS points_for, CAST(sum(opponent_score) AS BIGINT) AS points_against
  FROM sides WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL GROUP BY sport, season, team_id
)
SELECT *, wins / games AS win_ratio,
  CASE WHEN points_for = 0 THEN 0.0 ELSE 1.0 / (1.0 + pow(points_against / points_for, 13.91)) END AS expected_win_ratio,
  wins / games - CASE WHEN points_for = 0 THEN 0.0 ELSE 1.0 / (1.0 + pow(points_against / points_for, 13.91)) END AS luck
FROM t
