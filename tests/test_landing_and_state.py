"""Landing schedule files and merging snapshots into the current game table.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from tipoff.sources import landing
from tipoff.sources.schedule import SCHEDULE_COLUMNS
from tipoff.streaming.schedule_streams import LANDED_SCHEDULE_SCHEMA


def _rows(spark, day, games):
    cols = LANDED_SCHEDULE_SCHEMA.fieldNames()
    out = []
    for gid, status, hs in games:
        r = {c: None for c in cols}
        r.update(game_id=gid, sport="mbb", season=2027, snapshot_ts=dt.datetime(2027, 1, day),
                 game_date=dt.datetime(2026, 12, gid), home_id=1, away_id=2, status_type_name=status,
                 status_type_completed=status == "STATUS_FINAL", home_score=hs, away_score=50)
        out.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(out, LANDED_SCHEDULE_SCHEMA)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_rejects_incomplete_files_and_replaces_snapshots(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    good = _rows(spark, 2, [(1, "STATUS_SCHEDULED", None), (1, "STATUS_SCHEDULED", None)])
    newer = _rows(spark, 9, [(1, "STATUS_FINAL", 70)])
    bad = newer.drop("away_winner")
    report = landing.land_frames([("a", good), ("b", bad)], root)
    assert report.accepted == ["a"] and list(report.rejected) == ["b"]
    landing.land_frames([("a", good), ("c", newer)], root)
    landing.land_frames([("a", good)], root)
    stored = landing.read_landed(spark, root)
    assert stored.columns == list(SCHEDULE_COLUMNS)
    assert _table(stored) == _table(good.unionByName(newer).select(*SCHEDULE_COLUMNS))


def test_read_current_prunes_to_newest_snapshots(spark):
    from tipoff.operators.snapshots import latest_schedule_snapshot

    root = tempfile.mkdtemp(prefix="landed-")
    rows = _rows(spark, 2, [(1, "STATUS_SCHEDULED", None)]).unionByName(
        _rows(spark, 9, [(1, "STATUS_FINAL", 70), (2, "STATUS_FINAL", 71)]))
    landing.land_frames([("a", rows)], root)
    current = landing.read_current(spark, root)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(current._jdf.queryExecution(), "formatted")
    assert "PartitionFilters" in plan and "snapshot_id" in plan
    want = latest_schedule_snapshot(rows.select(*SCHEDULE_COLUMNS))
    assert _table(current) == _table(want)
