"""Served documents, approximate estimates and plan shapes."""

from __future__ import annotations

import json
import math
import os

import pytest

from tests.compare import _norm, duckdb_rows
from tests.conftest import data_root
from tipoff.plans import season_reports as sr
from tipoff.plans import standings_reports as st


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _parsed(df):
    return {(r.sport, r.kind): [{k: _norm(v) for k, v in d.items()} for d in json.loads(r.document)]
            for r in df.collect()}


def _within_rank(values, got, q):
    n = len(values)
    slack = max(1, math.ceil(0.01 * n))
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(k - target) <= slack for k in ranks)


def test_approx_score_quantiles(spark, tables):
    sql = """WITH x AS (SELECT s.* FROM game_schedule s JOIN (SELECT sport, season, max(snapshot_ts) m
             FROM game_schedule GROUP BY ALL) y ON s.sport = y.sport AND s.season = y.season AND s.snapshot_ts = y.m)
             SELECT sport, season, list_sort(list(home_score + away_score)) AS v FROM x
             WHERE status_type_completed AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY ALL"""
    exact = {(r.sport, r.season): list(r.v) for r in duckdb_rows(tables, sql).itertuples()}
    got = sr.approx_score_quantiles(spark, tables).collect()
    assert {(r.sport, r.season) for r in got} == set(exact)
    for r in got:
        values = exact[(r.sport, r.season)]
        assert r.games == len(values)
        assert _within_rank(values, r.p50, 0.5) and _within_rank(values, r.p90, 0.9)


def test_approx_distinct_games(spark, tables):
    sql = "SELECT sport, season, snapshot_ts, count(*) AS rows, count(DISTINCT game_id) AS games FROM game_schedule GROUP BY ALL"
    exact = {(r.sport, r.season, _norm(r.snapshot_ts)): (r.rows, r.games) for r in duckdb_rows(tables, sql).itertuples()}
    got = sr.approx_distinct_games(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, games = exact[(r.sport, r.season, _norm(r.snapshot_ts))]
        assert r.rows == rows and abs(r.games - games) <= 0.05 * games


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_standings_plan_pushes_filters_and_runs_no_python(spark):
    plan = _plan(st.standings_report(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(status_type_completed)" in plan
    assert "EqualTo(home_conference_id,10)" in plan and "EqualTo(away_conference_id,10)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flattening_has_no_shuffle(spark):
    from tipoff.operators import scoreboard as sb
    from tipoff.sources.feed import decode_feed
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.01", "scoreboard_feed.parquet"))
    plan = _plan(sb.flatten_documents(decode_feed(raw)))
    assert "Exchange" not in plan and "Python" not in plan
