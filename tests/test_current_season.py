"""Clean schedule, forecasts, team pages and record changes against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.conftest import data_root
from tipoff.operators.cleaning import CLEAN_COLUMNS, cleaned_schedule
from tipoff.plans.season_reports import team_game_log
from tipoff.plans.standings_reports import current_schedule, schedule, season_records, standings_all_conferences
from tipoff.session import read_table
from tipoff.sources import record_changes

TO_PLAY = ("STATUS_SCHEDULED", "STATUS_IN_PROGRESS")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def current(spark, tables):
    return current_schedule(spark, tables)


def test_clean_schedule(spark, tables, current):
    names = {r.team_id: r.display_name for r in read_table(spark, tables, "teams").collect()}
    listed, rows = defaultdict(Counter), current.select(*CLEAN_COLUMNS).collect()
    for r in rows:
        for side in ("home", "away"):
            listed[r.sport, r.season, r[f"{side}_id"]][r[f"{side}_conference_id"]] += 1
    usual = {team: min(n, key=lambda c: (-n[c], c is None, c or 0)) for team, n in listed.items()}
    merged = defaultdict(set)
    for r in rows:
        new = r.asDict()
        if new["status_type_completed"] is None:
            new["status_type_completed"] = r.status_type_name == "STATUS_FINAL"
        if new["status_type_completed"] and None not in (r.home_score, r.away_score) and r.home_score != r.away_score:
            new["home_winner"], new["away_winner"] = r.home_score > r.away_score, r.away_score > r.home_score
        for side in ("home", "away"):
            new[f"{side}_conference_id"] = usual[r.sport, r.season, r[f"{side}_id"]]
            new[f"{side}_display_name"] = names.get(r[f"{side}_id"], r[f"{side}_display_name"])
        merged[tuple(new.values())] |= {name for name in new if new[name] != r[name]}
    games = Counter((k[0], k[1], k[3]) for k in merged)
    want = {(*k, tuple(sorted(v)), games[k[0], k[1], k[3]] > 1) for k, v in merged.items()}
    teams = read_table(spark, tables, "teams")
    for source in (current, current.unionByName(current)):
        got = [(*r[:-2], tuple(r.repairs), r.conflict) for r in cleaned_schedule(source, teams).collect()]
        assert len(got) == len(want) and set(got) == want
    assert any(r[-2] for r in want)


def test_record_changes(spark, tables, tmp_path):
    root, games = str(tmp_path / "changes"), schedule(spark, tables)
    for part in (games.where("snapshot_ts < '2027-01-10'"), games, games):
        record_changes.take_in(spark, root, part)
    got = {(r.sport, r.season, r.snapshot_ts, r.team_id, r.conference_id): r for r in record_changes.read_changes(spark, root).collect()}
    sides, snapshots = defaultdict(Counter), defaultdict(set)
    for r in games.collect():
        snapshots[r.sport, r.season].add(r.snapshot_ts)
        if r.status_type_completed:
            home = (r.home_id, r.home_conference_id, r.away_id, r.away_conference_id, r.home_winner, r.game_id, True)
            away = (r.away_id, r.away_conference_id, r.home_id, r.home_conference_id, r.away_winner, r.game_id, False)
            sides[r.sport, r.season, r.snapshot_ts].update([home, away])
    added, removed = Counter(), Counter()
    for season, instants in snapshots.items():
        for before, now in pairwise([None, *sorted(instants)]):
            old, new = sides[*season, before], sides[*season, now]
            for change, into in ((new - old, added), (old - new, removed)):
                for side, n in change.items():
                    into[*season, now, *side[:2]] += n
    assert {k: (r.sides_added, r.sides_removed) for k, r in got.items()} == {
        k: (added[k], removed[k]) for k in {*added, *removed}}
    records = {(r.sport, r.season, r.snapshot_ts, r.team_id, r.conference_id): r for r in standings_all_conferences(spark, tables).collect()}
    before = {(*season, now): old for season, instants in snapshots.items() for old, now in pairwise([None, *sorted(instants)])}
    for key, r in got.items():
        now, old = records.get(key), records.get((*key[:2], before[key[:3]], *key[3:]))
        for name in ("wins", "home_wins", "road_wins", "conf_wins", "home_games", "road_games", "conf_games", "total_games"):
            assert r[f"{name}_change"] == (now[name] if now else 0) - (old[name] if old else 0)
        for name, empty in (("overall_display", "0-0"), ("conf_display", "0-0"), ("win_pct", 0.0), ("conf_win_pct", 0.0)):
            assert r[name] == (now[name] if now else empty)
    columns = season_records(spark, tables).columns
    assert (Counter(map(tuple, record_changes.read_records(spark, root).select(*columns).collect()))
            == Counter(map(tuple, season_records(spark, tables).collect())))
