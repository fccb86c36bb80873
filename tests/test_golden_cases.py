"""Hand-worked cases for the standings and the scoreboard.

All rows below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tipoff.operators import scoreboard as sb
from tipoff.operators import standings as st
from tipoff.sources.feed import decode_feed
from tipoff.sources.schedule import MissingColumnsError, scan_schedule

GAMES = [
    # game_id, home_id, away_id, home_winner, away_winner, home_conf, away_conf, completed
    (1, 1, 2, True, False, 10, 10, True),
    (2, 2, 1, False, True, 10, 10, True),
    (3, 1, 20, False, True, 10, 7, True),
    (4, 3, 1, True, False, 10, 10, True),
    (5, 2, 30, True, False, 10, None, True),
    (6, 4, 20, True, False, 10, 7, True),
    (6, 4, 20, True, False, 10, 7, True),
    (7, 1, 3, False, False, 10, 10, False),
    (8, 2, 3, True, False, 10, 10, None),
    (9, 5, 30, None, None, 10, None, True),
    (10, 3, 2, False, False, 10, 10, True),
    (11, 4, 20, False, True, 7, 7, True),
]
SCHEMA = ("game_id bigint, home_id bigint, away_id bigint, home_winner boolean, away_winner boolean, "
          "home_conference_id bigint, away_conference_id bigint, status_type_completed boolean")

EXPECTED = [
    (1, 10, 2, 1, 1, 2, 2, 2, 3, 4, 2, 1, 1, 1, "2-2", "1-1", "1-1", "2-1", 0.5, 0.667, 1),
    (3, 10, 1, 1, 0, 1, 2, 0, 2, 2, 1, 1, 0, 1, "1-1", "1-1", "0-0", "1-1", 0.5, 0.5, 2),
    (4, 10, 2, 2, 0, 0, 2, 0, 0, 2, 0, 0, 0, 0, "2-0", "2-0", "0-0", "0-0", 1.0, 0.0, 3),
    (2, 10, 1, 1, 0, 0, 2, 2, 3, 4, 3, 1, 2, 3, "1-3", "1-1", "0-2", "0-3", 0.25, 0.0, 4),
    (5, 10, 0, 0, 0, 0, 1, 0, 0, 1, 1, 1, 0, 0, "0-1", "0-1", "0-0", "0-0", 0.0, 0.0, 5),
]


@pytest.fixture()
def schedule(spark):
    df = spark.createDataFrame(GAMES, SCHEMA)
    return df.withColumn("sport", F.lit("wbb")).withColumn("note", F.lit("ignored"))


def test_conference_standings(schedule):
    got = st.standings(scan_schedule(schedule, ("sport",)), 10, ("sport",)).orderBy("position")
    rows = [tuple(r)[1:] for r in got.collect()]
    assert rows == EXPECTED


def test_team_games_count_twice_the_completed_rows(schedule):
    games = st.game_columns(st.completed_games(schedule), ("sport",))
    assert st.team_games(games, ("sport",)).count() == 2 * games.count() == 20


def test_invariants(schedule):
    rec = st.team_records(scan_schedule(schedule, ("sport",)), ("sport",)).collect()
    for r in rec:
        assert r.home_games + r.road_games == r.total_games
        assert r.home_wins + r.road_wins == r.wins
        assert r.home_losses + r.road_losses == r.losses
        assert r.conf_wins <= r.wins and 0 <= r.win_pct <= 1 and 0 <= r.conf_win_pct <= 1


def test_missing_column_fails(schedule):
    with pytest.raises(MissingColumnsError):
        scan_schedule(schedule.drop("away_winner"), ("sport",))


def test_repartitioning_changes_nothing(schedule):
    a = st.team_records(scan_schedule(schedule, ("sport",)), ("sport",))
    b = st.team_records(scan_schedule(schedule.repartition(7), ("sport",)), ("sport",))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


FEED_DOC = {"events": [
    {"id": "g1", "competitions": [{
        "competitors": [{"homeAway": "away", "score": "68", "team": {"id": "2"}},
                        {"homeAway": "home", "score": "71", "team": {"id": "1"}}],
        "status": {"period": 5, "type": {"shortDetail": "Final/OT", "description": "Final", "completed": True}}}]},
    {"id": "g2", "competitions": [{
        "competitors": [{"homeAway": "home", "score": "30", "team": {"id": "3"}}],
        "status": {"period": 2, "type": {"description": "In Progress"}}}]},
    {"id": "g3", "competitions": [{
        "competitors": [{"homeAway": "home", "score": "9", "team": {"id": "4"}},
                        {"homeAway": "home", "team": {"id": "5"}},
                        {"homeAway": "AWAY", "score": "1", "team": {"id": "6"}}],
        "status": {"period": 0, "type": {"shortDetail": None, "description": "Scheduled"}}}]},
    {"id": "g4", "competitions": [
        {},
        {"competitors": [{"homeAway": "away", "score": "0"}],
         "status": {"type": {"shortDetail": "", "description": "Postponed"}}}]},
    {"id": "g5", "competitions": []},
    {"id": "g6"},
]}
FEED_EXPECTED = [
    ("g1", "1", "2", "71", "68", 5, "Final/OT"),
    ("g2", "3", None, "30", None, 2, "In Progress"),
    ("g3", "5", None, None, None, 0, None),
    ("g4", None, None, None, None, None, ""),
    ("g4", None, None, None, "0", None, ""),
]


def _feed(spark, bodies):
    rows = [(i + 1, "wbb", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, sport string, body string")


def test_scoreboard_golden(spark):
    got = sb.scoreboard(_feed(spark, [json.dumps(FEED_DOC)])).orderBy(*sb.POSITION_COLUMNS)
    assert [tuple(r[c] for c in sb.BOARD_COLUMNS) for r in got.collect()] == FEED_EXPECTED


def test_numbers_become_text(spark):
    body = json.dumps({"events": [{"id": 401, "competitions": [{"competitors": [
        {"homeAway": "home", "score": 71, "team": {"id": 9}}]}]}]})
    r = sb.scoreboard(_feed(spark, [body])).first()
    assert (r.game_id, r.home_team_id, r.home_score) == ("401", "9", "71")


@pytest.mark.parametrize("body, reason", [
    (None, "null_body"),
    ("<html><body>503</body></html>", "not_json"),
    ('{"events": [{"id": "a"}', "not_json"),
    ("[1, 2]", "not_object"),
    ('"text"', "not_object"),
    ('{"events": [{"id": "g", "competitions": [{"status": {"period": "3"}}]}]}', "wrong_type"),
    ('{"events": [{"id": "g", "competitions": [{"competitors": "x"}]}]}', "wrong_type"),
    ('{"events": [{"id": true}]}', "wrong_type"),
    ('{"events": [{"id": "g", "competitions": [{"status": {"type": {"shortDetail": {"a": 1}}}}]}]}', "wrong_type"),
    ("{} x", "not_json"),
    ("{}{}", "not_json"),
    ("{}]", "not_json"),
    ("{},{}", "not_json"),
    ('{"events": []}</html>', "not_json"),
    ('{"a": 1, "a": 2, "events": [{"id": "g", "id": "h"}]}', None),
    ('{"a": 1, "a": 2, "events": [{"id": true}]}', "wrong_type"),
    ('{"events": [{"id": true, "id": "g"}]}', None),
    ('{"events": 5, "events": [{"id": "g", "competitions": [{"status": {"period": "1", "period": 2}}]}]}', None),
    ('{"events": [{"id": "g", "id": false}]}', "wrong_type"),
    (r'{"events": [{"\u0069d": [1]}]}', "wrong_type"),
    ('{"events": [{"id": "g", "competitions": [{"competitors": [{"team": {"id": {}}}]}]}]}', "wrong_type"),
    ('{"events": [5]}', "wrong_type"),
    ('{"venue": {"id": true}, "events": [{"id": "g"}]}', None),
    ("{}", None),
    ('{"code": 404, "message": "not found"}', None),
    ('{"events": null}', None),
    ('{"events": [null, {"id": "z", "competitions": [null]}]}', None),
])
def test_decode_reasons(spark, body, reason):
    got = decode_feed(_feed(spark, [body])).select("reason", "decodable", "event_count").first()
    assert got.reason == reason
    assert got.decodable == (reason is None)
    if reason is None:
        assert got.event_count == len(json.loads(body).get("events") or [])
    else:
        assert got.event_count is None


def test_last_value_of_a_repeated_key_counts(spark):
    # Made-up documents; the unread boolean id makes the second one take the careful way.
    game = ('{"id": 1, "id": "é\\"7.10", "competitions": [null, {"competitors": [{"homeAway": "home", "score": 7.10, '
            '"team": {"id": "S1", "id": -0}}, null, {"homeAway": "away", "homeAway": "AWAY"}], "status": {"period": 2, '
            '"type": {"shortDetail": "x", "description": "d", "shortDetail": %s}}}]}')
    bodies = ['{"events": [%s]}' % (game % short) for short in ('null', '"Final: {\\"id\\": true}"')]
    bodies = [*bodies, *[body[:-1] + ', "venue": {"id": true}}' for body in bodies]]
    got = sb.scoreboard(_feed(spark, bodies)).orderBy("doc_id", *sb.POSITION_COLUMNS).collect()
    rows = [tuple(r[c] for c in sb.BOARD_COLUMNS) for r in got]
    empty = ('é"7.10', None, None, None, None, None, "")
    full = ('é"7.10', "-0", None, "7.10", None, 2)
    assert rows == 2 * [empty, (*full, None), empty, (*full, 'Final: {"id": true}')]


def test_empty_documents_give_no_rows(spark):
    assert sb.scoreboard(_feed(spark, ["{}", '{"events": []}'])).count() == 0
    assert sb.scoreboard(_feed(spark, ["{}"])).columns == ["doc_id", "sport", *sb.POSITION_COLUMNS,
                                                           *sb.BOARD_COLUMNS]
