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
t AS (SELECT sport, season, team_id, count(*) AS games, count(*) FILTER (WHERE won) AS wins FROM sides GROUP BY sport, season, team_id),
p AS (
  SELECT sport, season, team_id, opponent_id, count(*) AS pg, count(*) FILTER (WHERE won) AS pw
  FROM sides GROUP BY sport, season, team_id, opponent_id
),
o AS (
  SELECT s.sport, s.season, s.team_id,
    avg(CASE WHEN ot.games - vs.pg = 0 THEN 0.0 ELSE (ot.wins - vs.pw) / (ot.games - vs.pg) END) AS owp
  FROM sides s
  JOIN t ot ON ot.sport = s.sport AND ot.season = s.season AND ot.team_id = s.opponent_id
  JOIN p vs ON vs.sport = s.sport AND vs.season = s.season AND vs.team_id = s.opponent_id AND vs.opponent_id = s.team_id
  GROUP BY s.sport, s.season, s.team_id
),
oo AS (
  SELECT s.sport, s.season, s.team_id, avg(o.owp) AS oowp
  FROM sides s JOIN o ON o.sport = s.sport AND o.season = s.season AND o.team_id = s.opponent_id
  GROUP BY s.sport, s.season, s.team_id
),
r AS (
  SELECT t.sport, t.season, t.team_id, t.games, t.wins, t.wins / t.games AS wp, o.owp, oo.oowp,
    0.25 * (t.wins / t.games) + 0.5 * o.owp + 0.25 * oo.oowp AS rpi
  FROM t JOIN o USING (sport, season, team_id) JOIN oo USING (sport, season, team_id)
)
SELECT *, CAST(row_number() OVER (PARTITION BY sport, season ORDER BY round(rpi, 9) DESC, team_id) AS INTEGER) AS rank FROM r
