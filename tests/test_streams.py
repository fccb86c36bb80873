"""Stream jobs on small landed files: restarts, late documents, redeliveries.

All documents and schedule rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from tipoff.streaming import schedule_streams as ss

T0 = dt.datetime(2026, 12, 1, 18, 0, 0)


def _doc(events):
    return json.dumps({"events": [{"id": g, "competitions": [{
        "competitors": [{"homeAway": "home", "score": str(h), "team": {"id": "1"}},
                        {"homeAway": "away", "score": str(a), "team": {"id": "2"}}],
        "status": {"period": 2, "type": {"shortDetail": "Final"}}}]} for g, h, a in events]})


def _row(doc_id, sport, group, fetched_min, landed_min, body):
    return (doc_id, sport, group, T0 + dt.timedelta(minutes=fetched_min), T0 + dt.timedelta(minutes=landed_min),
            f"landing/{doc_id}.json", 200, body)


def test_standings_stream_newest_snapshot_wins(spark):
    ws = tempfile.mkdtemp(prefix="tipoff-stream-")
    landing = f"{ws}/landing"
    cols = ss.LANDED_SCHEDULE_SCHEMA.fieldNames()

    def rows(snapshot_day, games, done=True):
        out = []
        for gid, home, away, hw in games:
            r = {c: None for c in cols}
            r.update(game_id=gid, sport="wbb", season=2027, snapshot_ts=dt.datetime(2027, 1, snapshot_day),
                     game_date=dt.datetime(2026, 12, 1), home_id=home, away_id=away, home_winner=hw,
                     away_winner=None if hw is None else not hw, home_conference_id=10, away_conference_id=10,
                     status_type_completed=done, status_type_name="STATUS_FINAL")
            out.append(tuple(r[c] for c in cols))
        return spark.createDataFrame(out, ss.LANDED_SCHEDULE_SCHEMA)

    # A season that has not begun has no standings yet.
    rows(1, [(1, 1, 2, None)], done=False).write.parquet(f"{landing}/before")
    ss.refresh_standings(ss.read_schedule_stream(spark, f"{landing}/*"), f"{ws}/out", f"{ws}/ck")
    assert ss.read_standings(spark, f"{ws}/out").count() == 0
    rows(2, [(1, 1, 2, True)]).write.parquet(f"{landing}/a")
    ss.refresh_standings(ss.read_schedule_stream(spark, f"{landing}/*"), f"{ws}/out", f"{ws}/ck")
    rows(9, [(1, 1, 2, False), (2, 2, 1, True)]).write.parquet(f"{landing}/b")
    ss.refresh_standings(ss.read_schedule_stream(spark, f"{landing}/*"), f"{ws}/out", f"{ws}/ck")
    rows(5, [(1, 1, 2, True), (3, 1, 2, True)]).write.parquet(f"{landing}/c")
    ss.refresh_standings(ss.read_schedule_stream(spark, f"{landing}/*"), f"{ws}/out", f"{ws}/ck")
    got = {(r.team_id, r.wins, r.losses, r.position, r.snapshot_ts.day)
           for r in ss.read_standings(spark, f"{ws}/out").collect()}
    assert got == {(2, 2, 0, 1, 9), (1, 0, 2, 2, 9)}
