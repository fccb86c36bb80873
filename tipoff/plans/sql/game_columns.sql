SELECT sport, season, snapshot_ts, game_id, home_id, away_id, home_winner, away_winner, home_conference_id, away_conference_id
FROM game_schedule WHERE status_type_completed
