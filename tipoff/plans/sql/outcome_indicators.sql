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
f AS (SELECT *, conference_id = opponent_conference_id AS is_conf_game FROM tg)
SELECT sport, season, snapshot_ts, game_id, team_id, opponent_id, is_home, won, conference_id, opponent_conference_id, is_conf_game,
  CAST(won AS TINYINT) AS wins, CAST(won AND is_home AS TINYINT) AS home_wins,
  CAST(won AND NOT is_home AS TINYINT) AS road_wins, CAST(won AND is_conf_game AS TINYINT) AS conf_wins,
  CAST(is_home AS TINYINT) AS home_games, CAST(NOT is_home AS TINYINT) AS road_games,
  CAST(is_conf_game AS TINYINT) AS conf_games
FROM f
