"""Tie-breaking, seeds and title odds on hand-worked rows, and against all outcomes of a small conference."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from tests.conftest import data_root
from tipoff.operators.race import conference_race
from tipoff.operators.seeding import split_ties, title_odds, tournament_seeds
from tipoff.plans.standings_reports import current_schedule

SCHEMA = ("sport string, season int, game_id long, home_id long, away_id long, home_conference_id long, "
          "away_conference_id long, home_winner boolean, away_winner boolean, status_type_completed boolean, "
          "status_type_name string, season_type int, neutral_site boolean")


def games(spark, *rows, conference=5):
    """Rows (home, away, home_won or None, season_type, neutral) of one conference."""
    return spark.createDataFrame([
        ("wbb", 2027, n, home, away, conference, conference, won, None if won is None else not won, won is not None,
         "STATUS_SCHEDULED" if won is None else "STATUS_FINAL", kind, neutral)
        for n, (home, away, won, kind, neutral) in enumerate(rows)], SCHEMA)


def test_ties_split_again_and_again():
    even = dict.fromkeys(range(1, 6), 0.5)
    # 1, 2 and 3 beat each other in a circle: only the record and the id are left.
    circle = {(1, 2): (1, 1), (2, 1): (0, 1), (2, 3): (1, 1), (3, 2): (0, 1), (3, 1): (1, 1), (1, 3): (0, 1)}
    assert split_ties([3, 1, 2], even, circle) == [1, 2, 3]
    assert split_ties([3, 1, 2], even | {3: 0.6}, circle) == [3, 1, 2]
    # 4 loses to all and drops out; 2 and 3 are then level at first, but 3 beat 2.
    nested = {(1, 4): (2, 2), (4, 1): (0, 2), (2, 4): (2, 2), (4, 2): (0, 2), (3, 4): (1, 1), (4, 3): (0, 1),
              (1, 2): (2, 2), (2, 1): (0, 2), (3, 2): (1, 2), (2, 3): (1, 2)}
    assert split_ties([4, 3, 2, 1], even, nested) == [1, 3, 2, 4]
    assert split_ties([5, 4], even, {}) == [4, 5]


def test_seeds(spark):
    rows = [(1, 2, True, 2, False), (2, 3, True, None, False), (3, 1, True, 2, False), (3, 2, True, 3, False),
            (4, 1, True, 2, False), (4, 1, False, 2, False)]
    outside = spark.createDataFrame([("wbb", 2027, 99, 3, 9, 5, 6, True, False, True, "STATUS_FINAL", 2, None),
                                     ("wbb", 2027, 98, 1, 8, None, None, True, False, True, "STATUS_FINAL", 2, None)], SCHEMA)
    got = {(r.conference_id, r.seed): (r.team_id, r.conf_display, r.overall_display)
           for r in tournament_seeds(games(spark, *rows).union(outside)).collect()}
    # All four won half their conference games.  Against the others, too; the record puts 3 first.
    assert got == {(5, 1): (3, "1-1", "2-1"), (5, 2): (1, "2-2", "2-2"), (5, 3): (2, "1-1", "1-1"),
                   (5, 4): (4, "1-1", "1-1"), (6, 1): (9, "0-0", "0-1")}


def plain_odds(rows, edge):
    """Odds from all outcomes of the games left."""
    left = [(h, a, 0.5 if neutral else edge) for h, a, won, kind, neutral in rows if kind != 3 and won is None]
    wins, count = defaultdict(int), defaultdict(int)
    for h, a, won, kind, _ in rows:
        if kind != 3:
            count[h] += 1
            count[a] += 1
            if won is not None:
                wins[h if won else a] += 1
    odds, expected = dict.fromkeys(count, 0.0), dict.fromkeys(count, 0.0)
    for outcome in product((True, False), repeat=len(left)):
        final, chance = dict(wins), 1.0
        for (h, a, p), home_won in zip(left, outcome):
            winner = h if home_won else a
            final[winner] = final.get(winner, 0) + 1
            chance *= p if home_won else 1 - p
        ratio = {team: final.get(team, 0) / count[team] for team in count}
        best = [team for team in count if ratio[team] == max(ratio.values())]
        for team in count:
            expected[team] += chance * final.get(team, 0)
        for team in best:
            odds[team] += chance / len(best)
    return odds, expected


def test_odds_equal_all_outcomes(spark):
    rows = [(1, 2, True, 2, False), (2, 3, True, 2, False), (3, 4, True, 2, False), (4, 1, False, 3, False),
            (1, 3, None, 2, False), (2, 4, None, 2, None), (4, 3, None, 2, True), (1, 2, None, 2, False),
            (1, 2, None, 2, False), (3, 2, None, 2, True)]
    odds, expected = plain_odds(rows, 0.75)
    got = title_odds(games(spark, *rows)).collect()
    assert {r.team_id for r in got} == set(odds)
    for r in got:
        assert abs(r.title_odds - odds[r.team_id]) < 0.02
        assert abs(r.expected_conf_wins - expected[r.team_id]) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_odds_agree_with_the_race(spark, folder):
    schedule = current_schedule(spark, f"{data_root()}/{folder}")
    race = {tuple(r)[:4]: r for r in conference_race(schedule).collect()}
    sums = defaultdict(float)
    rows = title_odds(schedule).collect()
    assert {tuple(r)[:4] for r in rows} == set(race) and len(rows) == len(race)
    for r in rows:
        sums[tuple(r)[:3]] += r.title_odds
        state = race[tuple(r)[:4]]
        assert not state.clinched or r.title_odds == 1
        assert not state.eliminated or r.title_odds == 0
    assert all(abs(total - 1) < 1e-9 for total in sums.values())
