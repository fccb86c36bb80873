SELECT sport, season, snapshot_ts, status_type_name, count(*) AS rows, count(DISTINCT game_id) AS games,
  count(*) FILTER (WHERE status_type_completed) AS completed
FROM game_schedule GROUP BY sport, season, snapshot_ts, status_type_name
