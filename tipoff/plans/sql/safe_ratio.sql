WITH g AS (
  SELECT sport, season, snapshot_ts, game_id, home_id, away_id, home_winner, away_winner, home_conference_id, away_conference_id
  FROM game_schedule WHERE status_type_completed
),
tg AS (
  SELECT sport, season, snapshot_ts, game_id, home_id AS team_id, away_id AS opponent_id, TRUE AS is_home, home_winner AS won,
         home_conference_id AS conference_id, away_conference_id AS opponent_conference_id FROM g
  UNION ALL
  SELECT sport, season, snapshot_ts, game_id, away_id, home_id, FALSE, away_winner, away_conference_id, home_conference_id FROM g
),
tot AS (
  SELECT sport, season, snapshot_ts, team_id, conference_id,
    count(*) FILTER (WHERE won) AS wins,
    count(*) FILTER (WHERE won AND is_home) AS home_wins,
    count(*) FILTER (WHERE won AND NOT is_home) AS road_wins,
    count(*) FILTER (WHERE won AND conference_id = opponent_conference_id) AS conf_wins,
    count(*) FILTER (WHERE is_home) AS home_games,
    count(*) FILTER (WHERE NOT is_home) AS road_games,
    count(*) FILTER (WHERE conference_id = opponent_conference_id) AS conf_games,
    count(*) AS total_games
  FROM tg GROUP BY sport, season, snapshot_ts, team_id, conference_id
)
SELECT sport, season, snapshot_ts, team_id, conference_id,
  CASE WHEN total_games = 0 THEN 0.0 ELSE wins / total_games END AS win_ratio,
  CASE WHEN conf_games = 0 THEN 0.0 ELSE conf_wins / conf_games END AS conf_win_ratio
FROM tot
