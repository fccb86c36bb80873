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
late AS (
  SELECT dd.doc_id, dd.sport, dd.group_id, dd.fetched_at, dd.landed_at,
    max(ee.doc_id ORDER BY ee.fetched_at DESC, ee.doc_id DESC) AS superseded_by
  FROM ok dd JOIN ok ee
    ON ee.sport = dd.sport AND ee.group_id IS NOT DISTINCT FROM dd.group_id
   AND (ee.fetched_at > dd.fetched_at OR (ee.fetched_at = dd.fetched_at AND ee.doc_id > dd.doc_id))
   AND ee.landed_at < dd.landed_at
  GROUP BY dd.doc_id, dd.sport, dd.group_id, dd.fetched_at, dd.landed_at
),
r AS (SELECT sport, count(*) AS rows FROM scoreboard_feed GROUP BY sport),
s AS (
  SELECT sport, count(*) AS documents, count(*) FILTER (WHERE reason IS NULL) AS decodable,
    count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
    count(*) FILTER (WHERE CASE WHEN reason IS NOT NULL THEN FALSE
                                WHEN json_type(body, '$.events') = 'ARRAY' THEN json_array_length(body, '$.events') = 0
                                ELSE TRUE END) AS empty_boards
  FROM c GROUP BY sport
),
l AS (SELECT sport, count(*) AS late FROM late GROUP BY sport)
SELECT r.sport, r.rows, s.documents, s.decodable, s.malformed, s.empty_boards, r.rows - s.documents AS redelivered,
  coalesce(l.late, 0) AS late
FROM r JOIN s USING (sport) LEFT JOIN l USING (sport)
