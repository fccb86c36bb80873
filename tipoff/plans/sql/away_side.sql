SELECT sport, season, snapshot_ts, game_id, away_id AS team_id, home_id AS opponent_id, FALSE AS is_home,
       away_winner AS won, away_conference_id AS conference_id, home_conference_id AS opponent_conference_id
FROM game_schedule WHERE status_type_completed
