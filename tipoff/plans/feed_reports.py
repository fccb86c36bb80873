"""Scoreboard reports over the landed feed table.

Each function reads ``scoreboard_feed`` (and ``teams`` or ``game_schedule``
where named) from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import feed_quality
from tipoff.operators import scoreboard as sb
from tipoff.operators.identification import identify_games
from tipoff.operators.live_records import live_records
from tipoff.operators.snapshots import (chosen_documents, decodable_documents, latest_schedule_snapshot,
                                        latest_snapshot, previous_documents)
from tipoff.session import table_path
from tipoff.sources.feed import decode_feed, distinct_documents, read_feed
from tipoff.sources.schedule import read_schedule, scan_schedule

SCOPE = ["sport", "group_id"]


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "scoreboard_feed"))


def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct document: is it decodable, and how many events it holds."""
    decoded = decode_feed(feed(spark, tables_dir)).select(
        "doc_id", "sport", "group_id", "fetched_at", "decodable", "event_count")
    return distinct_documents(decoded, decoded.columns)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_feed(feed(spark, tables_dir))


def unnest_competitions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = sb.unnest_competitions(_decoded(spark, tables_dir))
    return comps.select("doc_id", "event_pos", "competition_pos", "sport", "game_id") \
        .dropDuplicates(["doc_id", "event_pos", "competition_pos"])


def nested_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = sb.unnest_competitions(_decoded(spark, tables_dir))
    return sb.nested_fields(comps).dropDuplicates(
        ["doc_id", "event_pos", "competition_pos", "competitor_pos"])


def pivot_competitors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = sb.unnest_competitions(_decoded(spark, tables_dir))
    home, away = sb.last_competitor("home"), sb.last_competitor("away")
    return comps.select(
        "doc_id", "event_pos", "competition_pos",
        home["team"]["id"].alias("home_team_id"), away["team"]["id"].alias("away_team_id"),
        home["score"].alias("home_score"), away["score"].alias("away_score"),
    ).dropDuplicates(["doc_id", "event_pos", "competition_pos"])


def status_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = sb.unnest_competitions(_decoded(spark, tables_dir))
    return comps.select("doc_id", "event_pos", "competition_pos",
                        sb.status_text().alias("status")) \
        .dropDuplicates(["doc_id", "event_pos", "competition_pos"])


def scoreboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable document flattened to one row per game competition."""
    return sb.scoreboard(feed(spark, tables_dir))


def scoreboard_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoreboard_report(spark, tables_dir).select(*sb.BOARD_COLUMNS)


def latest_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(feed(spark, tables_dir))


def current_boards(raw_feed: DataFrame) -> DataFrame:
    """Rows of every scope's current document, with its group and doc_id.

    The winners are chosen on document metadata; only their rows are then
    decoded and flattened.
    """
    chosen = chosen_documents(raw_feed, latest_snapshot(raw_feed))
    rows = sb.flatten_documents(decode_feed(chosen), ("doc_id", "sport", "group_id"))
    return rows.dropDuplicates(["doc_id", *sb.POSITION_COLUMNS]).select(
        "sport", "group_id", "doc_id", *sb.POSITION_COLUMNS, *sb.BOARD_COLUMNS)


def current_scoreboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_boards(feed(spark, tables_dir))


def latest_observations(rows: DataFrame) -> DataFrame:
    """Per (sport, game_id) the newest observation of the game.

    ``rows`` are scoreboard rows with ``fetched_at``.  The newest document
    wins (fetched_at, then doc_id), and within it the last row in feed
    order.  A ``max_by`` aggregate runs partially before the shuffle, so a
    game seen in many documents is reduced on the map side.
    """
    order = F.struct("fetched_at", "doc_id", "event_pos", "competition_pos")
    value = F.struct("doc_id", "fetched_at", "home_team_id", "away_team_id", "home_score",
                     "away_score", "period", "status")
    return (rows.where(F.col("game_id").isNotNull())
            .groupBy("sport", "game_id").agg(F.max_by(value, order).alias("o"))
            .select("sport", "game_id", "o.*"))


def _rows_with_fetch(raw_feed: DataFrame) -> DataFrame:
    rows = sb.flatten_documents(decode_feed(raw_feed), ("doc_id", "sport", "group_id", "fetched_at"))
    return rows.dropDuplicates(["doc_id", *sb.POSITION_COLUMNS])


def game_latest_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observations(_rows_with_fetch(feed(spark, tables_dir)))


def live_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season records that count games as soon as the feed reports them as final."""
    current = latest_schedule_snapshot(read_schedule(spark, table_path(tables_dir, "game_schedule")))
    return live_records(scan_schedule(current), game_latest_feed_status(spark, tables_dir))


def score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose latest final feed score differs from the current schedule's."""
    fed = game_latest_feed_status(spark, tables_dir).where(F.col("status").startswith("Final"))
    sched = latest_schedule_snapshot(read_schedule(spark, table_path(tables_dir, "game_schedule")))
    finals = sched.where(F.col("status_type_name") == "STATUS_FINAL").select(
        "sport", F.col("game_id").cast("string").alias("game_id"),
        F.col("home_score").alias("schedule_home_score"),
        F.col("away_score").alias("schedule_away_score"))
    joined = fed.join(finals, ["sport", "game_id"])
    differs = ~(F.col("home_score").eqNullSafe(F.col("schedule_home_score").cast("string"))
                & F.col("away_score").eqNullSafe(F.col("schedule_away_score").cast("string")))
    return joined.where(differs).select(
        "sport", "game_id", F.col("home_score").alias("feed_home_score"),
        F.col("away_score").alias("feed_away_score"), "schedule_home_score",
        "schedule_away_score").distinct()


def scoreboard_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games that appeared, disappeared or changed between consecutive documents
    of a scope.

    Document order is taken on metadata only (see
    :func:`~tipoff.operators.snapshots.previous_documents`); game
    states are the last row of each game in a document, and consecutive
    documents are compared with one full outer join on (doc_id, game_id).
    """
    raw = feed(spark, tables_dir)
    docs = decodable_documents(raw)
    pairs = previous_documents(docs).select(*SCOPE, "doc_id", "previous_doc_id") \
        .where(F.col("previous_doc_id").isNotNull())
    rows = sb.flatten_documents(decode_feed(raw), ("doc_id", "sport")).where(F.col("game_id").isNotNull())
    state = F.struct("home_score", "away_score", "period", "status")
    states = rows.groupBy("doc_id", "game_id").agg(
        F.max_by(state, F.struct("event_pos", "competition_pos")).alias("state"))
    now = pairs.join(states, "doc_id")
    before = pairs.join(states.withColumnRenamed("doc_id", "previous_doc_id")
                        .withColumnRenamed("state", "previous_state"), "previous_doc_id")
    # doc_id fixes the scope, and a null group must still match itself, so the
    # scope columns are carried rather than joined on.
    before = before.select(*[F.col(c).alias(f"_b_{c}") for c in SCOPE], "doc_id", "previous_doc_id",
                           "game_id", "previous_state")
    both = now.join(before, ["doc_id", "previous_doc_id", "game_id"], "full_outer").select(
        *[F.coalesce(c, f"_b_{c}").alias(c) for c in SCOPE], "doc_id", "previous_doc_id", "game_id",
        "state", "previous_state")
    kind = (F.when(F.col("previous_state").isNull(), F.lit("new"))
            .when(F.col("state").isNull(), F.lit("gone"))
            .when(~F.col("state").eqNullSafe(F.col("previous_state")), F.lit("changed")))
    return both.select(*SCOPE, "doc_id", "previous_doc_id", "game_id", kind.alias("change_kind")) \
        .where(F.col("change_kind").isNotNull())


def late_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = decodable_documents(feed(spark, tables_dir))
    return feed_quality.late_documents(docs)


def feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = feed(spark, tables_dir)
    return feed_quality.validation_summary(raw, feed_quality.late_documents(decodable_documents(raw)))


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_quality.arrival_lag(feed(spark, tables_dir))


def scoreboard_with_names(board: DataFrame, teams: DataFrame) -> DataFrame:
    """Board rows with home and away display names; unmatched ids give null.

    Team ids are compared as text in plain decimal digits; the team list is
    a fixed table and the join is a left join, so rows are never dropped.
    """
    names = teams.select(F.col("team_id").cast("string").alias("tid"), "display_name")
    home = names.select(F.col("tid").alias("home_team_id"), F.col("display_name").alias("home_name"))
    away = names.select(F.col("tid").alias("away_team_id"), F.col("display_name").alias("away_name"))
    return board.join(home, "home_team_id", "left").join(away, "away_team_id", "left")


def identified_feed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled game behind each feed event without an id."""
    board = sb.scoreboard(feed(spark, tables_dir), ("doc_id", "sport", "fetched_at"))
    return identify_games(board, latest_schedule_snapshot(read_schedule(spark, table_path(tables_dir, "game_schedule"))))
