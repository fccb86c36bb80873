"""A stored table's tasks hold no more rows when the schedule is larger."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tipoff import session
from tipoff.sources import history, landing, record_changes
from tipoff.sources.schedule import SCHEDULE_COLUMNS

GAMES, TASK_ROWS = 2000, 50


@pytest.fixture
def games(spark, monkeypatch):
    """One large snapshot of made-up games, read by a single task."""
    monkeypatch.setattr(session, "TASK_ROWS", TASK_ROWS)
    given = {"snapshot_ts": "timestamp'2027-01-10'", "game_id": "id", "sport": "'wbb'", "season": "2027",
             "home_id": "id % 40", "away_id": "id % 40 + 40", "home_winner": "true", "away_winner": "false",
             "home_conference_id": "1", "away_conference_id": "2", "status_type_completed": "true"}
    return spark.range(0, GAMES, 1, 1).selectExpr(
        *[f"cast({given.get(name, 'null')} as {kind}) as {name}" for name, kind in SCHEDULE_COLUMNS.items()])


def rows_by_file(spark, path):
    """How many rows each task has written."""
    return [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]


def test_history(spark, games, tmp_path):
    history.take_in(spark, str(tmp_path), games)
    found = rows_by_file(spark, f"{tmp_path}/versions")
    assert sum(found) == GAMES and max(found) < 3 * TASK_ROWS


def test_record_changes(spark, games, tmp_path):
    record_changes.take_in(spark, str(tmp_path), games)
    found = rows_by_file(spark, f"{tmp_path}/sides/v=000001")
    assert sum(found) == 2 * GAMES and max(found) < 2 * 3 * TASK_ROWS


def test_landing(spark, games, tmp_path):
    landing.land_frames([("games", games)], str(tmp_path))
    found = rows_by_file(spark, str(tmp_path))
    assert sum(found) == GAMES and max(found) < 3 * TASK_ROWS
