WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
),
sides AS (
  SELECT sport, season, home_id AS team_id, home_conference_id AS c FROM cur
  UNION ALL SELECT sport, season, away_id, away_conference_id FROM cur
),
ids AS (
  SELECT sport, season, team_id,
    coalesce(list_sort(list_distinct(list(c) FILTER (WHERE c IS NOT NULL))), []::BIGINT[]) AS conference_ids
  FROM sides GROUP BY sport, season, team_id
),
j AS (
  SELECT i.sport, i.season, i.team_id, i.conference_ids, coalesce(p.conference_ids, []::BIGINT[]) AS previous_ids
  FROM ids i LEFT JOIN ids p ON p.sport = i.sport AND p.season = i.season - 1 AND p.team_id = i.team_id
)
SELECT * FROM j
WHERE len(conference_ids) > 1
   OR (len(conference_ids) > 0 AND len(previous_ids) > 0 AND conference_ids <> previous_ids)
