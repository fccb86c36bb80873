"""Scoreboard: decoded feed documents become one row per game competition.

The plan is narrow -- decode, two generators and projections -- so it runs
without a shuffle until redeliveries are removed.  Feed order is kept as the
0-based ``event_pos`` and ``competition_pos`` of each row.

Rules:

* an event whose competitions are missing, null or empty gives no row; an
  empty (or null) competition still gives one;
* a competitor whose ``homeAway`` is exactly ``home`` or ``away`` sets that
  side, and the last one of a side gives both its team id and score, even
  when they are null; other labels (``AWAY``) are ignored;
* the status is ``shortDetail`` when that key is present (a null value stays
  null), else ``description`` when present, else the empty string;
* values are not cast: ids and scores stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.sources.feed import decode_feed, last_entry

BOARD_COLUMNS = ("game_id", "home_team_id", "away_team_id", "home_score", "away_score",
                 "period", "status")
POSITION_COLUMNS = ("event_pos", "competition_pos")


def unnest_competitions(decoded: DataFrame, carry: tuple[str, ...] = ("doc_id", "sport")) -> DataFrame:
    """One row per competition of each event, with ``game_id`` from the event."""
    events = decoded.select(*carry, F.posexplode("doc.events").alias("event_pos", "event"))
    return events.select(
        *carry, "event_pos",
        F.col("event.id").alias("game_id"),
        F.posexplode("event.competitions").alias("competition_pos", "competition"),
    ).select(*carry, F.col("event_pos").cast("int"), F.col("competition_pos").cast("int"),
             "game_id", "competition")


def nested_fields(competitions: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per competitor: side label, team id, score and the period."""
    return competitions.select(
        *carry, "event_pos", "competition_pos",
        F.col("competition.status.period").alias("period"),
        F.posexplode("competition.competitors").alias("competitor_pos", "competitor"),
    ).select(
        *carry, "event_pos", "competition_pos", F.col("competitor_pos").cast("int"),
        F.col("competitor.homeAway").alias("home_away"),
        F.col("competitor.team.id").alias("team_id"),
        F.col("competitor.score").alias("score"),
        "period",
    )


def last_competitor(side: str) -> Column:
    """The last competitor whose side label is exactly ``side``, or null."""
    return F.try_element_at(
        F.filter("competition.competitors", lambda c: c["homeAway"] == F.lit(side)), F.lit(-1))


def status_text() -> Column:
    """``shortDetail`` if the key exists, else ``description`` if it exists, else ''; the last of repeated keys counts."""
    texts = F.col("competition.status.type")
    found = F.coalesce(last_entry(texts, "shortDetail"), last_entry(texts, "description"))
    return F.when(found.isNull(), F.lit("")).otherwise(found["value"])


def board_columns() -> list[Column]:
    """The seven public scoreboard columns of a competition row."""
    home, away = last_competitor("home"), last_competitor("away")
    return [
        F.col("game_id"),
        home["team"]["id"].alias("home_team_id"),
        away["team"]["id"].alias("away_team_id"),
        home["score"].alias("home_score"),
        away["score"].alias("away_score"),
        F.col("competition.status.period").alias("period"),
        status_text().alias("status"),
    ]


def flatten_documents(decoded: DataFrame, carry: tuple[str, ...] = ("doc_id", "sport")) -> DataFrame:
    """Scoreboard rows of decodable documents: ``carry``, positions, seven columns.

    A document that is not decodable has a null ``doc`` and so gives no
    rows.  No filter on the decode result is applied here: Catalyst would
    push it below a repartition into the scan, and the decoding with it.
    Redeliveries are not removed here.
    """
    comps = unnest_competitions(decoded, carry)
    return comps.select(*carry, *POSITION_COLUMNS, *board_columns())


def scoreboard(feed: DataFrame, carry: tuple[str, ...] = ("doc_id", "sport")) -> DataFrame:
    """Scoreboard rows of every decodable landed document, each doc_id once.

    The body is dropped by the generators, so the deduplicating shuffle moves
    only the small flattened rows.
    """
    rows = flatten_documents(decode_feed(feed), carry)
    return rows.dropDuplicates(["doc_id", *POSITION_COLUMNS])
