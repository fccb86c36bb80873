"""Split records and booking conflicts against plain counts over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.conftest import data_root
from tipoff.operators.splits import booking_conflicts, record_splits
from tipoff.plans.standings_reports import current_schedule


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def current(request, spark):
    schedule = current_schedule(spark, f"{data_root()}/{request.param}")
    return schedule, schedule.withColumn("month", schedule.game_date.cast("string").substr(1, 7)).collect()


def test_record_splits(current):
    schedule, rows = current
    games, wins = Counter(), Counter()
    for r in rows:
        if r.status_type_completed:
            for team, site, won, other in ((r.home_id, "home", r.home_winner, r.away_conference_id),
                                           (r.away_id, "road", r.away_winner, r.home_conference_id)):
                values = (site, r.month, other)
                for size in range(4):
                    for chosen in combinations(range(3), size):
                        flags = tuple(k in chosen for k in range(3))
                        key = (r.sport, r.season, team, *flags, *(v if f else None for v, f in zip(values, flags)))
                        games[key] += 1
                        wins[key] += bool(won)
    got = record_splits(schedule).collect()
    assert {tuple(r)[:9]: (r.games, r.wins, r.losses) for r in got} == {
        key: (n, wins[key], n - wins[key]) for key, n in games.items()}
    assert len(got) == len(games) and all(abs(r.win_pct - r.wins / r.games) <= 0.0005001 for r in got)


def test_booking_conflicts(current):
    schedule, rows = current
    booked = defaultdict(list)
    for r in rows:
        if r.status_type_name not in ("STATUS_POSTPONED", "STATUS_CANCELED"):
            for key in (("team", r.sport, r.home_id), ("team", r.sport, r.away_id), ("venue", None, r.venue_id)):
                if key[2] is not None and key[0::2] != ("team", 99999):
                    booked[key].append((r.game_date, f"{r.sport}/{r.game_id}"))
    want = []
    for key, games in booked.items():
        run = []
        for start, game in [*sorted(games), (None, None)]:
            if run and (start is None or start - run[-1][0] >= timedelta(minutes=120)):
                names = sorted({g for _, g in run})
                if len(names) > 1:
                    want.append((*key, run[0][0], run[-1][0], len(names), names))
                run = []
            run.append((start, game))
    assert sorted(map(str, map(tuple, booking_conflicts(schedule).collect()))) == sorted(map(str, want)) and want
