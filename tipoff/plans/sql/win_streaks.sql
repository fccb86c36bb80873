WITH cur AS (
  SELECT s.* FROM game_schedule s
  JOIN (SELECT sport, season, max(snapshot_ts) AS m FROM game_schedule GROUP BY sport, season) x
    ON s.sport = x.sport AND s.season = x.season AND s.snapshot_ts = x.m
),
sides AS (
  SELECT sport, season, game_id, game_date, home_id AS team_id, away_id AS opponent_id, TRUE AS is_home,
         home_winner AS won, home_conference_id AS conference_id, home_score AS team_score, away_score AS opponent_score
  FROM cur WHERE status_type_completed
  UNION ALL
  SELECT sport, season, game_id, game_date, away_id, home_id, FALSE, away_winner, away_conference_id, away_score, home_score
  FROM cur WHERE status_type_completed
),
o AS (
  SELECT sport, season, team_id, game_date, coalesce(won, FALSE) AS w,
    row_number() OVER (PARTITION BY sport, season, team_id ORDER BY game_date DESC, game_id DESC) AS rn
  FROM sides
),
f AS (SELECT sport, season, team_id, w AS first_w, game_date AS last_game_date FROM o WHERE rn = 1),
b AS (
  SELECT o.sport, o.season, o.team_id, min(o.rn) FILTER (WHERE o.w <> f.first_w) AS brk, count(*) AS n
  FROM o JOIN f ON o.sport = f.sport AND o.season = f.season AND o.team_id = f.team_id
  GROUP BY o.sport, o.season, o.team_id
)
SELECT f.sport, f.season, f.team_id, CASE WHEN f.first_w THEN 'W' ELSE 'L' END AS streak_kind,
  CAST(coalesce(b.brk - 1, b.n) AS INTEGER) AS streak_length, f.last_game_date
FROM f JOIN b ON f.sport = b.sport AND f.season = b.season AND f.team_id = b.team_id
