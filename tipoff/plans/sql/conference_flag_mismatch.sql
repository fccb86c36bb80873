SELECT sport, season, snapshot_ts, game_id, conference_competition,
  coalesce(home_conference_id = away_conference_id, FALSE) AS by_ids, home_conference_id, away_conference_id
FROM game_schedule
WHERE conference_competition IS NOT NULL
  AND conference_competition <> coalesce(home_conference_id = away_conference_id, FALSE)
