SELECT * FROM game_schedule
