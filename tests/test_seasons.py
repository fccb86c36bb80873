"""Season operators on small built schedules, against brute force.

All games below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tipoff.operators import seasons

SIDES = "sport string, season int, team_id bigint, game_date timestamp, game_id bigint"


def test_number_games_with_a_hot_team(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        team = 99999 if i % 3 else rng.randint(1, 20)
        day = dt.datetime(2026, 11, 1) + dt.timedelta(days=rng.randint(0, 40), hours=rng.choice([12, 19]))
        rows.append(("wbb", 2027, team, day, rng.randint(1, 500)))
    rows += rows[:50]  # repeated rows count again
    got = seasons.number_games(spark.createDataFrame(rows, SIDES)).collect()
    by_team = {}
    for r in got:
        by_team.setdefault(r.team_id, []).append(r)
    for team, rs in by_team.items():
        assert sorted(r.game_number for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.game_number)
        keys = [(r.game_date, r.game_id) for r in ordered]
        assert keys == sorted(keys)


def _schedule(spark, games):
    schema = ("sport string, season int, game_id bigint, game_date timestamp, home_id bigint, away_id bigint, "
              "home_winner boolean, away_winner boolean, home_conference_id bigint, away_conference_id bigint, "
              "home_score int, away_score int, status_type_completed boolean")
    return spark.createDataFrame(games, schema)


def _games(n_teams=12, n_games=150, seed=3):
    rng = random.Random(seed)
    out = []
    for g in range(n_games):
        h, a = rng.sample(range(1, n_teams + 1), 2)
        hw = rng.random() < 0.55
        done = rng.random() < 0.9
        out.append(("mbb", 2027, g, dt.datetime(2026, 11, 1) + dt.timedelta(days=g // 4), h, a,
                    hw if done else None, (not hw) if done else None, 1, 1, 70, 60, done))
    return out


def test_colley_solves_the_system(spark):
    games = _games()
    got = {r.team_id: r.rating for r in seasons.colley_ratings(_schedule(spark, games)).collect()}
    teams = sorted(got)
    idx = {t: i for i, t in enumerate(teams)}
    m = np.zeros((len(teams), len(teams)))
    b = np.ones(len(teams))
    for g in games:
        if not g[-1]:
            continue
        for me, other, won in ((g[4], g[5], g[6]), (g[5], g[4], g[7])):
            i, j = idx[me], idx[other]
            m[i, i] += 1
            m[i, j] -= 1
            b[i] += 0.5 if won else -0.5
    m[np.diag_indices(len(teams))] += 2
    want = np.linalg.solve(m, b)
    assert np.allclose([got[t] for t in teams], want)


def test_win_streaks_brute_force(spark):
    games = _games(seed=11)
    got = {r.team_id: (r.streak_kind, r.streak_length) for r in seasons.win_streaks(_schedule(spark, games)).collect()}
    sides = {}
    for g in games:
        if g[-1]:
            sides.setdefault(g[4], []).append((g[3], g[2], bool(g[6])))
            sides.setdefault(g[5], []).append((g[3], g[2], bool(g[7])))
    for team, ss in sides.items():
        ss.sort(reverse=True)
        first = ss[0][2]
        n = 0
        for s in ss:
            if s[2] != first:
                break
            n += 1
        assert got[team] == ("W" if first else "L", n)


def test_colley_ties_rank_by_team(spark):
    """Teams 1-9 and 11-19 play the same schedule, so each pair of twins is tied."""
    rng = np.random.default_rng(5)
    games = []
    for g in range(60):
        h, a = rng.choice(np.arange(1, 10), 2, replace=False).tolist()
        for twin in (0, 10):
            games.append(("wbb", 2027, 2 * g + (twin > 0), dt.datetime(2026, 11, 1), h + twin, a + twin,
                          True, False, 1, 1, 70, 60, True))
    rows = seasons.colley_ratings(_schedule(spark, games)).collect()
    want = sorted(rows, key=lambda r: (-round(r.rating, 9), r.team_id))
    assert [r.team_id for r in sorted(rows, key=lambda r: r.rank)] == [r.team_id for r in want]


def test_newest_snapshots_are_literal_filters(spark, sf001):
    """Older snapshots are filtered in the scan, and no schedule rows are shuffled to find them."""
    from tipoff.operators.snapshots import latest_schedule_snapshot
    from tipoff.session import read_table

    newest = latest_schedule_snapshot(read_table(spark, sf001, "game_schedule"))
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert "EqualTo(snapshot_ts" in plan or "snapshot_ts" in plan.split("PushedFilters")[1]
