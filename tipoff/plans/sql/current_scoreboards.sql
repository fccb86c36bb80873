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
  SELECT sport, group_id, doc_id, fetched_at, landed_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY sport, group_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT r.sport, r.group_id, r.doc_id, r.event_pos, r.competition_pos, r.game_id, r.home_team_id, r.away_team_id, r.home_score, r.away_score, r.period, r.status
FROM rows r JOIN win w ON r.doc_id = w.doc_id
