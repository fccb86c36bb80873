"""Watch the feed for live games whose score and status stop changing.

Every micro-batch stores its observations and, for the games that it lists, their news: the
observations that differ from the one before.  A document that lands late, or again, thus puts a game's
news right, and a repeated micro-batch replaces its own files.  Only the listed games are
written; a game's newest batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.operators import scoreboard as sb
from tipoff.sources.feed import decode_feed

GAME = ("sport", "game_id")
WATCHED = ("home_score", "away_score", "period", "status")
STALL_MINUTES = 60


def observations(feed: DataFrame) -> DataFrame:
    """What each document says of each game; the last of its rows for a game counts."""
    rows = sb.flatten_documents(decode_feed(feed), ("doc_id", "sport", "fetched_at")).where("game_id is not null")
    return (rows.groupBy(*GAME, "doc_id", "fetched_at")
            .agg(F.max_by(F.struct(*WATCHED), F.struct(*sb.POSITION_COLUMNS)).alias("seen")))


def game_news(seen: DataFrame) -> DataFrame:
    """The observations that changed something, with the time of the next such one."""
    order = Window.partitionBy(*GAME).orderBy("fetched_at", "doc_id")
    news = seen.withColumn("before", F.lag("seen").over(order)).where(~F.col("seen").eqNullSafe(F.col("before")))
    return news.select(*GAME, "doc_id", F.col("fetched_at").alias("stalled_at"),
                       F.lead("fetched_at").over(order).alias("resumed_at"), "seen.*")


def watch_games(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Take in the documents that landed since the last run."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        observations(batch).write.mode("overwrite").parquet(f"{store}/observations/{part}")
        (batch.groupBy("sport").agg(F.max("fetched_at").alias("fetched_at"))
         .write.mode("overwrite").parquet(f"{store}/clock/{part}"))
        seen = spark.read.parquet(f"{store}/observations")
        listed = seen.where(F.col("batch_id") == batch_id).select(*GAME).distinct()
        known = seen.join(listed, list(GAME), "left_semi").dropDuplicates([*GAME, "doc_id"])
        game_news(known).write.mode("overwrite").parquet(f"{store}/news/{part}")

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_stalls(spark: SparkSession, store: str, minutes: int = STALL_MINUTES) -> DataFrame:
    """Live games without news for more than ``minutes``, until their next news or the sport's newest document.

    A game is live from its first period until its status starts with Final.
    """
    news = spark.read.parquet(f"{store}/news")
    newest = news.groupBy(*GAME).agg(F.max("batch_id").alias("batch_id"))
    clock = spark.read.parquet(f"{store}/clock").groupBy("sport").agg(F.max("fetched_at").alias("now"))
    live = (F.col("period") >= 1) & ~F.coalesce(F.col("status").startswith("Final"), F.lit(False))
    quiet = F.unix_micros(F.coalesce("resumed_at", "now")) - F.unix_micros("stalled_at")
    return (news.join(newest, [*GAME, "batch_id"], "left_semi").where(live).join(F.broadcast(clock), "sport")
            .where(quiet > minutes * 60_000_000).select(*GAME, "stalled_at", "resumed_at", *WATCHED))
