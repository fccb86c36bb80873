"""Feed reports against the plain-Python statement of the feed rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests import feed_rules as ref
from tests.compare import _norm
from tests.conftest import data_root
from tipoff.plans import feed_reports as fr

FOLDERS = ["sf0.01", "odd"]


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _expected(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    tables = os.path.join(data_root(), request.param)
    raw = ref.load_feed(tables)
    return tables, raw, ref.documents(raw)


def _board_rows(docs, extra=("doc_id", "sport")):
    out = []
    for d in docs.values():
        if d["reason"] is None:
            for row in ref.board(d["doc"]):
                out.append({**{k: d[k] for k in extra}, **row})
    return out


def test_scan_feed(spark, folder):
    tables, _, docs = folder
    got = fr.scan_feed(spark, tables)
    want = [{"doc_id": d["doc_id"], "sport": d["sport"], "group_id": d["group_id"],
             "fetched_at": d["fetched_at"], "decodable": d["reason"] is None,
             "event_count": None if d["reason"] else len(d["doc"].get("events") or [])}
            for d in docs.values()]
    assert _rows(got) == _expected(want, got.columns)


def test_scoreboard(spark, folder):
    tables, _, docs = folder
    got = fr.scoreboard_report(spark, tables)
    assert _rows(got) == _expected(_board_rows(docs), got.columns)


def test_scoreboard_columns(spark, folder):
    tables, _, docs = folder
    got = fr.scoreboard_columns_report(spark, tables)
    assert _rows(got) == _expected(_board_rows(docs), got.columns)


def test_unnest_pivot_status(spark, folder):
    tables, _, docs = folder
    rows = _board_rows(docs)
    for report in (fr.unnest_competitions_report, fr.pivot_competitors_report, fr.status_text_report):
        got = report(spark, tables)
        assert _rows(got) == _expected(rows, got.columns), report.__name__


def test_nested_fields(spark, folder):
    tables, _, docs = folder
    want = []
    for d in docs.values():
        if d["reason"]:
            continue
        for ei, e in enumerate(d["doc"].get("events") or []):
            e = e or {}
            for ci, c in enumerate(e.get("competitions") or []):
                c = c or {}
                period = (c.get("status") or {}).get("period")
                for pi, p in enumerate(c.get("competitors") or []):
                    p = p or {}
                    want.append({"doc_id": d["doc_id"], "event_pos": ei, "competition_pos": ci,
                                 "competitor_pos": pi, "home_away": ref._text(p.get("homeAway")),
                                 "team_id": ref._text((p.get("team") or {}).get("id")),
                                 "score": ref._text(p.get("score")), "period": period})
    got = fr.nested_fields_report(spark, tables)
    assert _rows(got) == _expected(want, got.columns)


def test_latest_snapshot_and_current_boards(spark, folder):
    tables, _, docs = folder
    best = ref.latest_per_scope(docs)
    got = fr.latest_snapshot_report(spark, tables)
    want = [{"sport": s, "group_id": g, "doc_id": d["doc_id"], "fetched_at": d["fetched_at"],
             "landed_at": d["landed_at"]} for (s, g), d in best.items()]
    assert _rows(got) == _expected(want, got.columns)
    boards = fr.current_scoreboards(spark, tables)
    want_rows = _board_rows({d["doc_id"]: d for d in best.values()}, ("doc_id", "sport", "group_id"))
    assert _rows(boards) == _expected(want_rows, boards.columns)


def test_game_latest_feed_status(spark, folder):
    tables, _, docs = folder
    best = {}
    for d in docs.values():
        if d["reason"]:
            continue
        for r in ref.board(d["doc"]):
            if r["game_id"] is None:
                continue
            key = (d["fetched_at"], d["doc_id"], r["event_pos"], r["competition_pos"])
            k = (d["sport"], r["game_id"])
            if k not in best or key > best[k][0]:
                best[k] = (key, {**r, "sport": d["sport"], "doc_id": d["doc_id"], "fetched_at": d["fetched_at"]})
    got = fr.game_latest_feed_status(spark, tables)
    assert _rows(got) == _expected([v for _, v in best.values()], got.columns)


def test_late_documents_and_summary(spark, folder):
    tables, raw, docs = folder
    late = ref.late(docs)
    got = fr.late_feed_documents(spark, tables)
    want = [{**docs[d], "superseded_by": e} for d, e in late.items()]
    assert _rows(got) == _expected(want, got.columns)
    summary = {r["sport"]: r.asDict() for r in fr.feed_validation_summary(spark, tables).collect()}
    for sport in {r["sport"] for r in raw}:
        mine = [d for d in docs.values() if d["sport"] == sport]
        expect = {
            "rows": sum(1 for r in raw if r["sport"] == sport),
            "documents": len(mine),
            "decodable": sum(1 for d in mine if d["reason"] is None),
            "malformed": sum(1 for d in mine if d["reason"] is not None),
            "empty_boards": sum(1 for d in mine if d["reason"] is None and not (d["doc"].get("events") or [])),
            "late": sum(1 for d in late if docs[d]["sport"] == sport),
        }
        expect["redelivered"] = expect["rows"] - expect["documents"]
        assert {k: summary[sport][k] for k in expect} == expect


def test_scoreboard_changes(spark, folder):
    tables, _, docs = folder
    scopes = {}
    for d in docs.values():
        if d["reason"] is None:
            scopes.setdefault((d["sport"], d["group_id"]), []).append(d)
    want = []
    for (sport, group), ds in scopes.items():
        ds.sort(key=lambda d: (d["fetched_at"], d["doc_id"]))
        def states(d):
            out = {}
            for r in ref.board(d["doc"]):
                if r["game_id"] is not None:
                    out[r["game_id"]] = (r["home_score"], r["away_score"], r["period"], r["status"])
            return out
        for prev, cur in zip(ds, ds[1:]):
            a, b = states(prev), states(cur)
            for g in set(a) | set(b):
                kind = "new" if g not in a else "gone" if g not in b else "changed" if a[g] != b[g] else None
                if kind:
                    want.append({"sport": sport, "group_id": group, "doc_id": cur["doc_id"],
                                 "previous_doc_id": prev["doc_id"], "game_id": g, "change_kind": kind})
    got = fr.scoreboard_changes(spark, tables)
    assert _rows(got) == _expected(want, got.columns)


def test_arrival_lag_ranks(spark, folder):
    import math
    tables, _, docs = folder
    got = {r["sport"]: r for r in fr.feed_arrival_lag(spark, tables).collect()}
    for sport in {d["sport"] for d in docs.values()}:
        lags = sorted((d["landed_at"] - d["fetched_at"]).total_seconds() for d in docs.values()
                      if d["sport"] == sport)
        n = len(lags)
        r = got[sport]
        assert r["documents"] == n and math.isclose(r["max_lag"], lags[-1])
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lags) if math.isclose(v, r[col])]
            assert any(abs(k - target) <= slack for k in ranks), (sport, col)


def test_changes_within_a_null_group_scope(spark, tmp_path):
    """Two consecutive all-group documents sharing a game report a change, not new and gone."""
    import datetime as dt
    import json as js

    import pandas as pd

    def body(score):  # made up for the test
        return js.dumps({"events": [{"id": "g1", "competitions": [{"competitors": [
            {"homeAway": "home", "score": score, "team": {"id": "1"}}]}]}]})
    t0 = pd.Timestamp("2026-12-01 18:00", tz="UTC")
    rows = pd.DataFrame({
        "doc_id": [1, 2], "sport": ["wbb", "wbb"], "group_id": pd.array([None, None], dtype="Int64"),
        "fetched_at": [t0, t0 + dt.timedelta(hours=30)], "landed_at": [t0, t0 + dt.timedelta(hours=30)],
        "source_path": ["a", "b"], "http_status": pd.array([200, 200], dtype="Int32"),
        "body": [body("10"), body("12")]})
    rows.to_parquet(tmp_path / "scoreboard_feed.parquet", coerce_timestamps="us")
    got = [tuple(r) for r in fr.scoreboard_changes(spark, str(tmp_path)).collect()]
    assert got == [("wbb", None, 2, 1, "g1", "changed")]
