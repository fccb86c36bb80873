"""Snapshot selection: the newest snapshot wholly replaces older ones.

Neither selection is an upsert by game.  A game missing from the newest
schedule snapshot is gone; a feed scope whose newest document holds no
events has an empty board.

Both begin with an aggregate to one row per scope (sport and season, or sport
and group); a window over the scope would instead move a whole season into
one task.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.sources.feed import DOC_COLUMNS, decode_feed, distinct_documents

SCOPE = ("sport", "group_id")
MAX_LITERAL_SCOPES = 200
MAX_LITERAL_DOCUMENTS = 1000


def latest_schedule_snapshot(schedule: DataFrame, scope: Sequence[str] = ("sport", "season")) -> DataFrame:
    """Rows of each scope's greatest ``snapshot_ts``, unchanged, repeats kept.

    The newest instants are found first, one small row per scope, and become literal
    filters of the scan, so older snapshots are neither read nor shuffled.  Beyond
    ``MAX_LITERAL_SCOPES`` scopes they are joined instead.
    """
    newest = schedule.groupBy(*scope).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    found = (newest.withColumn("snapshot_ts", F.unix_micros("snapshot_ts")).dropna()
             .limit(MAX_LITERAL_SCOPES + 1).collect())
    if len(found) <= MAX_LITERAL_SCOPES:
        wanted = [functools.reduce(and_, [F.col(c) == F.lit(row[c]) for c in scope],
                                   F.col("snapshot_ts") == F.timestamp_micros(F.lit(row["snapshot_ts"])))
                  for row in found]
        return schedule.where(functools.reduce(or_, wanted, F.lit(False)))
    return schedule.join(newest, [*scope, "snapshot_ts"], "left_semi").select(*schedule.columns)


def decodable_from_decoded(decoded: DataFrame) -> DataFrame:
    """Metadata of the decodable documents among decoded feed rows, one row per doc_id.

    The filter follows the per-doc_id aggregate so that it cannot be pushed
    below it: decoding stays where the feed's partitioning put it.
    """
    docs = decoded.select(*DOC_COLUMNS, "decodable", "event_count")
    return (distinct_documents(docs, [*DOC_COLUMNS, "decodable", "event_count"])
            .where("decodable").drop("decodable"))


def decodable_documents(feed: DataFrame) -> DataFrame:
    """Metadata of decodable documents, one row per doc_id, body dropped."""
    return decodable_from_decoded(decode_feed(feed))


def latest_documents(docs: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The winning document of every scope among ``docs`` (document metadata).

    The greatest ``fetched_at`` wins, the greater doc_id on a tie; when a
    document landed plays no part.  A null group is its own scope.
    """
    order = F.struct("fetched_at", "doc_id")
    best = F.max_by(F.struct(*[c for c in docs.columns if c not in scope]), order)
    return docs.groupBy(*scope).agg(best.alias("w")).select(*scope, "w.*")


def latest_snapshot(feed: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The current document of each scope: sport, group_id, doc_id, fetched_at, landed_at."""
    return latest_documents(decodable_documents(feed).drop("event_count"), scope).select(
        *scope, "doc_id", "fetched_at", "landed_at")


def chosen_documents(feed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The feed rows of the ``chosen`` documents, found by literal ids so that no body is shuffled.

    Beyond ``MAX_LITERAL_DOCUMENTS`` documents the ids are joined instead.
    """
    ids = [row["doc_id"] for row in chosen.select("doc_id").limit(MAX_LITERAL_DOCUMENTS + 1).collect()]
    if len(ids) <= MAX_LITERAL_DOCUMENTS:
        return feed.where(F.col("doc_id").isin(ids))
    return feed.join(chosen.select("doc_id"), "doc_id", "left_semi")


def previous_documents(docs: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Each document's predecessor in its scope by (fetched_at, doc_id).

    ``docs`` holds one row per document with ``fetched_at``.  A scope may
    hold most documents, so order is taken in fetch-day buckets: a window
    within (scope, day) gives the predecessor inside the day, and the first
    document of a day takes the last document of the scope's previous day
    that has one, from a window over per-day summaries (one row per day).
    The first document of a scope has a null predecessor.
    """
    day = F.date_trunc("day", "fetched_at")
    keyed = docs.select(*scope, "doc_id", "fetched_at", day.alias("_day"))
    within = Window.partitionBy(*scope, "_day").orderBy("fetched_at", "doc_id")
    local = keyed.withColumn("_prev", F.lag("doc_id").over(within))
    days = keyed.groupBy(*scope, "_day").agg(
        F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("_last"))
    day_order = Window.partitionBy(*scope).orderBy("_day")
    links = days.select(*[F.col(c).alias(f"_l_{c}") for c in scope], F.col("_day").alias("_l_day"),
                        F.lag("_last").over(day_order).alias("_prev_day_last"))
    # A null group is a scope of its own, so the scope columns match null-safely.
    on = [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in scope] + [F.col("_day") == F.col("_l_day")]
    return (local.join(links, on)
            .select(*scope, "doc_id", "fetched_at",
                    F.coalesce("_prev", "_prev_day_last").alias("previous_doc_id")))


def second_latest_documents(docs: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The second-newest document of every scope with at least two, by
    (fetched_at, doc_id): the newest of what remains once each scope's
    newest is removed.  Two aggregates with map-side combining."""
    newest = latest_documents(docs, scope).select("doc_id")
    return latest_documents(docs.join(newest, "doc_id", "left_anti"), scope)
