WITH t AS (
  SELECT DISTINCT sport, season, snapshot_ts, game_id,
    concat_ws('|', coalesce(CAST(game_date AS VARCHAR), '~'), coalesce(status_type_name, '~'),
      coalesce(CAST(status_type_completed AS VARCHAR), '~'), coalesce(CAST(home_score AS VARCHAR), '~'),
      coalesce(CAST(away_score AS VARCHAR), '~'), coalesce(CAST(home_winner AS VARCHAR), '~'),
      coalesce(CAST(away_winner AS VARCHAR), '~')) AS tup
  FROM game_schedule
),
st AS (SELECT sport, season, snapshot_ts, game_id, string_agg(tup, '#' ORDER BY tup) AS sig FROM t GROUP BY sport, season, snapshot_ts, game_id),
snaps AS (SELECT DISTINCT sport, season, snapshot_ts FROM game_schedule),
pairs AS (
  SELECT *, lag(snapshot_ts) OVER (PARTITION BY sport, season ORDER BY snapshot_ts) AS previous_snapshot_ts FROM snaps
),
p AS (SELECT * FROM pairs WHERE previous_snapshot_ts IS NOT NULL),
now AS (SELECT p.*, st.game_id, st.sig FROM p JOIN st USING (sport, season, snapshot_ts)),
bef AS (
  SELECT p.*, st.game_id, st.sig AS prev_sig FROM p
  JOIN st ON st.sport = p.sport AND st.season = p.season AND st.snapshot_ts = p.previous_snapshot_ts
),
b AS (
  SELECT coalesce(now.sport, bef.sport) AS sport, coalesce(now.season, bef.season) AS season,
    coalesce(now.snapshot_ts, bef.snapshot_ts) AS snapshot_ts,
    coalesce(now.previous_snapshot_ts, bef.previous_snapshot_ts) AS previous_snapshot_ts,
    coalesce(now.game_id, bef.game_id) AS game_id,
    CASE WHEN bef.game_id IS NULL THEN 'new' WHEN now.game_id IS NULL THEN 'gone'
         WHEN now.sig <> bef.prev_sig THEN 'changed' END AS change_kind
  FROM now FULL OUTER JOIN bef
    ON now.sport = bef.sport AND now.season = bef.season AND now.snapshot_ts = bef.snapshot_ts AND now.game_id = bef.game_id
)
SELECT * FROM b WHERE change_kind IS NOT NULL
