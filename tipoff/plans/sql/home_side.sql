SELECT sport, season, snapshot_ts, game_id, home_id AS team_id, away_id AS opponent_id, TRUE AS is_home,
       home_winner AS won, home_conference_id AS conference_id, away_conference_id AS opponent_conference_id
FROM game_schedule WHERE status_type_completed
