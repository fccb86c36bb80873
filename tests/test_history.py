"""Every snapshot can be rebuilt from the history, in whatever order the snapshots were taken in."""

from __future__ import annotations

from collections import Counter

from tests.conftest import data_root
from tipoff.plans.standings_reports import schedule
from tipoff.sources import history as hs
from tipoff.sources.schedule import SCHEDULE_COLUMNS

DAYS = ["2026-11-01", "2026-11-08", "2026-11-15", "2026-11-22", "2026-11-29"]


def made_up(spark, listed: dict[str, str]):
    """One row per letter and day; a repeated letter is a repeated row, and ``n`` has nulls."""
    rows = [(day, ord(letter), None if letter == "n" else "web ") for day, letters in listed.items() for letter in letters]
    given = {"snapshot_ts": "cast(day as timestamp)", "game_id": "id", "broadcast": "note", "sport": "'wbb'", "season": "2027"}
    return spark.createDataFrame(rows, "day string, id long, note string").selectExpr(
        *[f"cast({given.get(name, 'null')} as {kind}) as {name}" for name, kind in SCHEDULE_COLUMNS.items()])


def intervals(spark, root):
    return sorted((chr(r.game_id), r.copies, str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in hs.read_history(spark, root).collect())


def test_runs_break_and_resume(spark, tmp_path):
    listed = dict(zip(DAYS, ["abn", "aabn", "aan", "aabn", "bn"]))
    want = sorted([("a", 1, DAYS[0], DAYS[1]), ("a", 2, DAYS[1], DAYS[4]), ("b", 1, DAYS[0], DAYS[2]),
                   ("b", 1, DAYS[3], "None"), ("n", 1, DAYS[0], "None")])
    orders = {"in order": [DAYS[:2], *[[d] for d in DAYS[2:]]], "late": [[DAYS[4]], [DAYS[0], DAYS[2]], [DAYS[3]], [DAYS[1]]]}
    for name, order in orders.items():
        root = str(tmp_path / name.replace(" ", "-"))
        for days in order:
            hs.take_in(spark, root, made_up(spark, {d: listed[d] for d in days}))
        before = intervals(spark, root)
        hs.take_in(spark, root, made_up(spark, {DAYS[1]: "x", DAYS[4]: "bn"}))  # known already
        assert intervals(spark, root) == before
        assert intervals(spark, root) == want, name


def test_every_snapshot_is_rebuilt(spark, tmp_path):
    rows = schedule(spark, f"{data_root()}/odd")
    months = "snapshot_ts < '2026-12-15'"
    for part in (rows.where(months), rows):
        hs.take_in(spark, str(tmp_path), part)
    history = hs.read_history(spark, str(tmp_path))
    assert history.count() < rows.count()
    snapshots = rows.selectExpr("sport", "season", "snapshot_ts as at").distinct()
    rebuilt = history.join(snapshots, ["sport", "season"]).where("valid_from <= at and (valid_to is null or valid_to > at)")
    got = Counter()
    for row in rebuilt.select("at", *hs.VERSION, "copies").collect():
        got[tuple(row)[:-1]] += row.copies
    assert got == Counter(map(tuple, rows.select("snapshot_ts", *hs.VERSION).collect()))
    mine = "sport = 'wbb' and season = 2027"
    at = rows.where(mine).selectExpr("string(max(snapshot_ts))").first()[0]
    want = Counter(map(tuple, rows.where(f"{mine} and snapshot_ts = '{at}'").select(*hs.VERSION).collect()))
    assert Counter(map(tuple, hs.snapshot_at(history.where(mine), at).collect())) == want and want
