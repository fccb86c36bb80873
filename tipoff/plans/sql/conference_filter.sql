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
),
rec AS (
  SELECT sport, season, snapshot_ts, team_id, conference_id, wins, home_wins, road_wins, conf_wins, home_games, road_games, conf_games, total_games,
    total_games - wins AS losses, home_games - home_wins AS home_losses,
    road_games - road_wins AS road_losses, conf_games - conf_wins AS conf_losses,
    CAST(wins AS VARCHAR) || '-' || CAST(total_games - wins AS VARCHAR) AS overall_display,
    CAST(home_wins AS VARCHAR) || '-' || CAST(home_games - home_wins AS VARCHAR) AS home_display,
    CAST(road_wins AS VARCHAR) || '-' || CAST(road_games - road_wins AS VARCHAR) AS road_display,
    CAST(conf_wins AS VARCHAR) || '-' || CAST(conf_games - conf_wins AS VARCHAR) AS conf_display,
    CASE WHEN total_games = 0 THEN 0.0 ELSE round_even(wins / total_games, 3) END AS win_pct,
    CASE WHEN conf_games = 0 THEN 0.0 ELSE round_even(conf_wins / conf_games, 3) END AS conf_win_pct
  FROM tot
)
SELECT sport, season, snapshot_ts, team_id, conference_id, wins, home_wins, road_wins, conf_wins, home_games, road_games, conf_games, total_games, losses, home_losses, road_losses, conf_losses, overall_display, home_display, road_display, conf_display, win_pct, conf_win_pct FROM rec
WHERE conference_id = 10
