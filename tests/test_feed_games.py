"""Feed events without an id, and games that stall, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.conftest import data_root
from tipoff.operators.identification import identify_games
from tipoff.operators.scoreboard import scoreboard
from tipoff.plans.feed_reports import feed
from tipoff.plans.standings_reports import current_schedule


def identified(board, games):
    """Outcome and game of each event without id, every one compared with all games."""
    documents, out = defaultdict(list), {}
    for row in board:
        documents[row.doc_id].append(row)
    starts = defaultdict(set)
    for g in games:
        starts[g.sport, str(g.home_id), str(g.away_id)].add((str(g.game_id), g.game_date))
    for doc, rows in documents.items():
        listed, nearest = {r.game_id for r in rows}, {}
        for r in rows:
            if r.game_id is None:
                away = [(abs(r.fetched_at - at), game) for game, at in starts[r.sport, r.home_team_id, r.away_team_id]
                        if abs(r.fetched_at - at) <= timedelta(hours=24) and game not in listed]
                nearest[doc, r.event_pos, r.competition_pos] = {game for far, game in away if far == min(away)[0]}
        for event, found in nearest.items():
            shared = any(found & other for key, other in nearest.items() if key != event)
            out[event] = ("none", None) if not found else (
                ("ambiguous", None) if len(found) > 1 or shared else ("matched", *found))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_without_id(spark, folder):
    tables = f"{data_root()}/{folder}"
    board = scoreboard(feed(spark, tables), ("doc_id", "sport", "fetched_at"))
    games = current_schedule(spark, tables)
    got = identify_games(board, games).collect()
    want = identified(board.collect(), games.collect())
    assert {tuple(r)[:3]: (r.outcome, r.game_id) for r in got} == want and len(got) == len(want)


def test_nearest_shared_and_listed_games(spark):
    board = spark.createDataFrame([
        (1, 0, 0, "wbb", "2027-01-05 12:00", None, "10", "20"),   # game 1 is nearer than game 2
        (2, 0, 0, "wbb", "2027-01-05 12:00", None, "10", "20"),   # game 1 is listed, so game 2
        (2, 1, 0, "wbb", "2027-01-05 12:00", "1", "10", "20"),
        (3, 0, 0, "wbb", "2027-01-05 12:00", None, "10", "20"),   # two events for one game
        (3, 1, 0, "wbb", "2027-01-05 12:00", None, "10", "20"),
        (4, 0, 0, "wbb", "2027-01-05 15:00", None, "10", "20"),   # as far from game 1 as from game 2
        (5, 0, 0, "wbb", "2027-01-06 20:00", None, "10", "20"),   # game 2 started exactly 24 hours before
        (6, 0, 0, "mbb", "2027-01-05 12:00", None, "10", "20"),
        (7, 0, 0, "wbb", "2027-01-05 12:00", None, None, "20"),
    ], "doc_id long, event_pos int, competition_pos int, sport string, fetched string, game_id string, home_team_id string, "
       "away_team_id string").selectExpr("*", "cast(fetched as timestamp) as fetched_at")
    games = spark.sql("select 'wbb' sport, id game_id, 10L home_id, 20L away_id, cast(at as timestamp) game_date from values "
                      "(1L, '2027-01-05 10:00'), (2L, '2027-01-05 20:00'), (2L, '2027-01-05 20:00') as t(id, at)")
    got = {tuple(r)[:2]: (r.outcome, r.game_id) for r in identify_games(board, games).collect()}
    assert got == {(1, 0): ("matched", "1"), (2, 0): ("matched", "2"), (3, 0): ("ambiguous", None), (3, 1): ("ambiguous", None),
                   (4, 0): ("ambiguous", None), (5, 0): ("matched", "2"), (6, 0): ("none", None), (7, 0): ("none", None)}


def stalled(board, documents, after):
    games, newest = defaultdict(dict), {}
    for d in documents:
        newest[d.sport] = max(d.fetched_at, newest.get(d.sport, d.fetched_at))
    for r in sorted(board, key=lambda r: (r.event_pos, r.competition_pos)):
        if r.game_id is not None:
            games[r.sport, r.game_id][r.fetched_at, r.doc_id] = (r.home_score, r.away_score, r.period, r.status)
    out = set()
    for (sport, game), seen in games.items():
        news = []
        for (at, _), state in sorted(seen.items()):
            if not news or news[-1][1] != state:
                news.append((at, state))
        for (at, state), following in zip(news, [*news[1:], (None, None)]):
            live = (state[2] or 0) >= 1 and not (state[3] or "").startswith("Final")
            if live and (following[0] or newest[sport]) - at > after:
                out.add((sport, game, at, following[0], *state))
    return out
