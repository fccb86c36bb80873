"""Number text in feed documents, records with live games, and the conference race, on hand-worked rows."""

from __future__ import annotations

import json

import pytest

from tests.compare import as_multiset, spark_pandas
from tipoff.operators.live_records import live_records
from tipoff.operators.race import conference_race
from tipoff.operators.scoreboard import scoreboard
from tipoff.plans import feed_reports, standings_reports


@pytest.mark.parametrize("number", ["7.10", "1e3", "-0", "-0.50", "2E+05", "12", "123456789012345678901234567890"])
def test_numbers_keep_their_text(spark, number):
    body = ('{"note": "a \\" 3.50, : 4.0", "odds": [1.50, -0], "events": [{"id": %s, "competitions": [{"competitors": ['
            '{"homeAway": "home", "score": %s, "team": {"id": %s}}], '
            '"status": {"period": 2, "type": {"shortDetail": "at: 5.10"}}}]}]}') % (number, number, number)
    json.loads(body)
    row = scoreboard(spark.createDataFrame([(1, "wbb", body)], "doc_id long, sport string, body string")).first()
    assert (row.game_id, row.home_score, row.home_team_id) == (number,) * 3
    assert (row.period, row.status) == (2, "at: 5.10")


@pytest.mark.parametrize("part", ['"status": {"period": 2.5}', '"status": 1.5', '"competitors": [1.5]'])
def test_fractions_are_no_other_type(spark, part):
    body = '{"events": [{"competitions": [{%s}]}]}' % part
    assert scoreboard(spark.createDataFrame([(1, "wbb", body)], "doc_id long, sport string, body string")).isEmpty()


def test_live_records(spark):
    games = spark.createDataFrame([
        ("wbb", 2027, 1, 10, 20, True, False, 5, 5, True),
        ("wbb", 2027, 2, 10, 20, None, None, 5, 5, False),     # the feed has 9 to 10
        ("wbb", 2027, 3, 10, 20, None, None, 5, None, None),   # the feed has no winner
        ("mbb", 2027, 2, 10, 20, None, None, 5, 5, False),     # another sport
    ], "sport string, season int, game_id long, home_id long, away_id long, home_winner boolean, away_winner boolean, "
       "home_conference_id long, away_conference_id long, status_type_completed boolean")
    feed = spark.createDataFrame([("wbb", "1", "0", "9", "Final"), ("wbb", "2", "09", "10", "Final/OT"),
                                  ("wbb", "3", "7", "07", "Final"), ("mbb", "2", "1", "2", "2nd Half")],
                                 "sport string, game_id string, home_score string, away_score string, status string")
    rows = {r.team_id: r for r in live_records(games, feed).collect()}
    assert {t: (r.overall_display, r.conf_display, r.live_games) for t, r in rows.items()} == {
        10: ("1-1", "1-1", 1), 20: ("1-1", "1-1", 1)}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_records_without_live_games_are_the_season_records(spark, request, name):
    folder = request.getfixturevalue(name)
    live = spark_pandas(feed_reports.live_standings(spark, folder))
    season = spark_pandas(standings_reports.season_standings_history(spark, folder))
    columns = list(season.columns)
    settled = as_multiset(live[live.live_games == 0], columns)
    assert settled and not settled - as_multiset(season, columns)


def test_conference_race(spark):
    final, planned = "STATUS_FINAL", "STATUS_SCHEDULED"
    rows = [(1, 2, 5, 5, True, False, True, final, 2), (1, 2, 5, 5, True, False, True, final, None),
            (3, 1, 5, 5, False, True, True, final, 2), (2, 3, 5, 5, None, None, None, planned, 2),
            (2, 3, 5, 5, None, None, False, "STATUS_CANCELED", 2), (2, 1, 5, 5, True, False, True, final, 3),
            (2, 1, 5, 6, True, False, True, final, 2), (8, 9, None, None, True, False, True, final, 2),
            (7, 7, 4, 4, None, None, False, planned, 2)]
    schedule = spark.createDataFrame([("wbb", 2027, *r) for r in rows],
                                     "sport string, season int, home_id long, away_id long, home_conference_id long, "
                                     "away_conference_id long, home_winner boolean, away_winner boolean, "
                                     "status_type_completed boolean, status_type_name string, season_type int")
    got = {r.team_id: tuple(r)[4:] for r in conference_race(schedule).collect()}
    assert got == {1: (3, 0, 0, 0.0, 1.0, 1.0, True, False),
                   2: (0, 2, 1, 2.5, 1 / 3, 0.0, False, True),
                   3: (0, 1, 1, 2.0, 0.5, 0.0, False, True),
                   7: (0, 0, 2, 0.0, 1.0, 0.0, True, False)}
