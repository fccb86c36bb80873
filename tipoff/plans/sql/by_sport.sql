WITH d AS (
  SELECT * FROM scoreboard_feed
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at, source_path) = 1
),
c AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
         WHEN NOT (coalesce(json_type(body, '$.events'), 'NULL') IN ('ARRAY', 'NULL')
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].id'), lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions'), lambda x: json_type(x) IN ('ARRAY', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].competitors'), lambda x: json_type(x) IN ('ARRAY', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].competitors[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].competitors[*].homeAway'), lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].competitors[*].score'), lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].competitors[*].team'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].competitors[*].team.id'), lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].status'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].status.period'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].status.type'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].status.type.shortDetail'), lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), TRUE)
           AND coalesce(list_bool_and(list_transform(json_extract(body, '$.events[*].competitions[*].status.type.description'), lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), TRUE)) THEN 'wrong_type'
    END AS reason
  FROM d
),
ok AS (SELECT * FROM c WHERE reason IS NULL),
ev AS (
  SELECT ok.doc_id, ok.sport, ok.group_id, ok.fetched_at, e_pos,
         json_extract(ok.body, '$.events[' || e_pos || ']') AS e
  FROM ok CROSS JOIN LATERAL (
    SELECT unnest(range(CASE WHEN json_type(ok.body, '$.events') = 'ARRAY'
                             THEN CAST(json_array_length(ok.body, '$.events') AS BIGINT) ELSE 0 END)) AS e_pos)
),
co AS (
  SELECT ev.*, c_pos, json_extract(ev.e, '$.competitions[' || c_pos || ']') AS comp
  FROM ev CROSS JOIN LATERAL (
    SELECT unnest(range(CASE WHEN json_type(ev.e, '$.competitions') = 'ARRAY'
                             THEN CAST(json_array_length(ev.e, '$.competitions') AS BIGINT) ELSE 0 END)) AS c_pos)
),
sides AS (
  SELECT co.*,
    list_filter(coalesce(json_extract(comp, '$.competitors[*]'), []),
                lambda x: json_extract_string(x, '$.homeAway') = 'home')[-1] AS h,
    list_filter(coalesce(json_extract(comp, '$.competitors[*]'), []),
                lambda x: json_extract_string(x, '$.homeAway') = 'away')[-1] AS a
  FROM co
),
rows AS (
  SELECT doc_id, sport, group_id, fetched_at, CAST(e_pos AS INTEGER) AS event_pos,
    CAST(c_pos AS INTEGER) AS competition_pos,
    json_extract_string(e, '$.id') AS game_id,
    json_extract_string(h, '$.team.id') AS home_team_id,
    json_extract_string(a, '$.team.id') AS away_team_id,
    json_extract_string(h, '$.score') AS home_score,
    json_extract_string(a, '$.score') AS away_score,
    CAST(json_extract_string(comp, '$.status.period') AS BIGINT) AS period,
    CASE WHEN json_exists(comp, '$.status.type.shortDetail') THEN json_extract_string(comp, '$.status.type.shortDetail')
         WHEN json_exists(comp, '$.status.type.description') THEN json_extract_string(comp, '$.status.type.description')
         ELSE '' END AS status
  FROM sides
),
win AS (
  SELECT sport, group_id, doc_id, fetched_at, landed_at FROM ok WHERE group_id = 10
  QUALIFY row_number() OVER (PARTITION BY sport ORDER BY fetched_at DESC, doc_id DESC) = 1
),
board AS (SELECT r.sport, count(*) AS n FROM rows r JOIN win w ON r.doc_id = w.doc_id GROUP BY r.sport),
rec AS (SELECT sport, count(*) AS n FROM (WITH x AS (SELECT sport, max(snapshot_ts) AS m FROM game_schedule WHERE season = 2027 GROUP BY sport),
cur AS (SELECT s.* FROM game_schedule s JOIN x ON s.sport = x.sport AND s.snapshot_ts = x.m WHERE s.season = 2027),
g AS (
  SELECT sport, game_id, home_id, away_id, home_winner, away_winner, home_conference_id, away_conference_id
  FROM cur WHERE status_type_completed
),
tg AS (
  SELECT sport, game_id, home_id AS team_id, away_id AS opponent_id, TRUE AS is_home, home_winner AS won,
         home_conference_id AS conference_id, away_conference_id AS opponent_conference_id FROM g
  UNION ALL
  SELECT sport, game_id, away_id, home_id, FALSE, away_winner, away_conference_id, home_conference_id FROM g
),
tot AS (
  SELECT sport, team_id, conference_id,
    count(*) FILTER (WHERE won) AS wins,
    count(*) FILTER (WHERE won AND is_home) AS home_wins,
    count(*) FILTER (WHERE won AND NOT is_home) AS road_wins,
    count(*) FILTER (WHERE won AND conference_id = opponent_conference_id) AS conf_wins,
    count(*) FILTER (WHERE is_home) AS home_games,
    count(*) FILTER (WHERE NOT is_home) AS road_games,
    count(*) FILTER (WHERE conference_id = opponent_conference_id) AS conf_games,
    count(*) AS total_games
  FROM tg GROUP BY sport, team_id, conference_id
),
rec AS (
  SELECT sport, team_id, conference_id, wins, home_wins, road_wins, conf_wins, home_games, road_games, conf_games, total_games,
    total_games - wins AS losses, home_games - home_wins AS home_losses,
    road_games - road_wins AS road_losses, conf_games - conf_wins AS conf_losses,
    CAST(wins AS VARCHAR) || '-' || CAST(total_games - wins AS VARCHAR) AS overall_display,
    CAST(home_wins AS VARCHAR) || '-' || CAST(home_games - home_wins AS VARCHAR) AS home_display,
    CAST(road_wins AS VARCHAR) || '-' || CAST(road_games - road_wins AS VARCHAR) AS road_display,
    CAST(conf_wins AS VARCHAR) || '-' || CAST(conf_games - conf_wins AS VARCHAR) AS conf_display,
    CASE WHEN total_games = 0 THEN 0.0 ELSE round_even(wins / total_games, 3) END AS win_pct,
    CASE WHEN conf_games = 0 THEN 0.0 ELSE round_even(conf_wins / conf_games, 3) END AS conf_win_pct
  FROM tot
)
SELECT sport, team_id, conference_id, wins, home_wins, road_wins, conf_wins, home_games, road_games, conf_games, total_games, losses, home_losses, road_losses, conf_losses, overall_display, home_display, road_display, conf_display, win_pct, conf_win_pct,
  CAST(row_number() OVER (PARTITION BY sport ORDER BY conf_win_pct DESC, win_pct DESC, team_id) AS INTEGER) AS position
FROM rec WHERE conference_id = 10) GROUP BY sport),
sports AS (SELECT * FROM (VALUES ('wbb'), ('mbb')) t(sport))
SELECT sports.sport, 'records' AS kind, coalesce(rec.n, 0) AS row_count FROM sports LEFT JOIN rec USING (sport)
UNION ALL
SELECT sports.sport, 'scoreboard', coalesce(board.n, 0) FROM sports LEFT JOIN board USING (sport)
