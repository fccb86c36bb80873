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
)
SELECT sport, date_trunc('hour', fetched_at) AS window_start, count(*) AS documents,
  count(*) FILTER (WHERE reason IS NULL) AS decodable
FROM c GROUP BY sport, date_trunc('hour', fetched_at)
