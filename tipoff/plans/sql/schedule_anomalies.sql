SELECT sport, season, snapshot_ts, game_id, 'completed_null' AS reason FROM game_schedule WHERE status_type_completed IS NULL
UNION ALL
SELECT sport, season, snapshot_ts, game_id, 'no_winner' FROM game_schedule
WHERE status_type_completed AND NOT coalesce(home_winner, FALSE) AND NOT coalesce(away_winner, FALSE)
UNION ALL
SELECT sport, season, snapshot_ts, game_id, 'two_winners' FROM game_schedule WHERE status_type_completed AND home_winner AND away_winner
UNION ALL
SELECT sport, season, snapshot_ts, game_id, 'winner_vs_score' FROM game_schedule
WHERE status_type_completed AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
  AND ((home_winner AND home_score < away_score) OR (away_winner AND away_score < home_score))
