SELECT * FROM game_schedule WHERE status_type_completed
