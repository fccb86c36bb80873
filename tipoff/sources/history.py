"""The whole schedule history without repeating unchanged rows.

Every snapshot of a season lists all its games again, mostly unchanged.  The history stores each
version of a row once per unbroken run of snapshots that hold it, with the time it was
valid, partitioned by sport and season.

Any snapshot can be taken in at any time.  One that is known already changes nothing, and one that arrives
late finds its place between the others.  Runs that ended before the new snapshots are
not touched; in the usual case, a new snapshot meets only the rows that are still valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.session import task_count
from tipoff.sources.schedule import SCHEDULE_COLUMNS
from tipoff.sources.versioned import path_exists

SEASON = ("sport", "season")
VERSION = tuple(name for name in SCHEDULE_COLUMNS if name != "snapshot_ts")
HISTORY = (*VERSION, "copies", "valid_from", "valid_to")


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in SCHEDULE_COLUMNS.items()])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history: the schedule's columns, copies, valid_from and valid_to (null while valid)."""
    kinds = {**SCHEDULE_COLUMNS, "copies": "bigint", "valid_from": "timestamp", "valid_to": "timestamp"}
    if not path_exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], ", ".join(f"{name} {kinds[name]}" for name in HISTORY))
    rows = spark.read.parquet(f"{root}/versions")
    return rows.select(*[F.col(name).cast(kinds[name]).alias(name) for name in HISTORY])


def _read_instants(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots that were taken in, one row per season."""
    schema = "sport string, season int, instants array<timestamp>"
    if not path_exists(spark, f"{root}/snapshots"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/snapshots")


def snapshot_at(history: DataFrame, instant: str) -> DataFrame:
    """The schedule rows that were valid at an ``instant``, repeated rows repeated."""
    at = F.lit(instant).cast("timestamp")
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.select(*VERSION, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def runs(seen: DataFrame, instants: DataFrame) -> DataFrame:
    """History rows from versions ``seen`` (version, snapshot_ts, copies, since) and each season's ``instants``.

    ``since`` is when a run began that started before the first snapshot at hand.
    """
    version = Window.partitionBy(*VERSION)
    placed = seen.join(F.broadcast(instants), list(SEASON)).withColumn("place", F.array_position("instants", F.col("snapshot_ts")))
    order = version.orderBy("place")
    goes_on = (F.lag("place").over(order) == F.col("place") - 1) & (F.lag("copies").over(order) == F.col("copies"))
    numbered = placed.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("starts").over(order))
    # get() counts from 0 and gives null behind the last snapshot.
    return (numbered.groupBy(*VERSION, "run")
            .agg(F.max("copies").alias("copies"), F.min(F.coalesce("since", "snapshot_ts")).alias("valid_from"),
                 F.max("place").alias("last"), F.any_value("instants").alias("instants"))
            .withColumn("valid_to", F.get("instants", F.col("last").cast("int"))).select(*HISTORY))


def take_in(spark: SparkSession, root: str, schedule: DataFrame) -> None:
    """Add the snapshots in ``schedule`` that the history at ``root`` lacks.

    Only the seasons with new snapshots are written again.  The list of known snapshots is written last, so
    a run that was cut short is simply repeated.  Rows are shuffled once, by version: repeated rows are counted and
    runs found where they then are.
    """
    rows = _typed(schedule)
    known = _read_instants(spark, root)
    landed = rows.groupBy(*SEASON).agg(F.array_sort(F.collect_set("snapshot_ts")).alias("landed"))
    nothing = F.array().cast("array<timestamp>")
    # A few instants per season: small enough for every task.
    plan = (landed.join(known, list(SEASON), "left")
            .select(*SEASON, F.coalesce("instants", nothing).alias("known"),
                    F.array_except("landed", F.coalesce("instants", nothing)).alias("new"))
            .where(F.size("new") > 0)
            .withColumn("instants", F.array_sort(F.concat("known", "new")))
            .select(*SEASON, *[F.transform(name, F.unix_micros).alias(name) for name in ("known", "new", "instants")])).collect()
    if not plan:
        return
    # Fixed here, as the list of known snapshots is about to be written.
    seasons = spark.createDataFrame(plan, "sport string, season int, known array<long>, new array<long>, instants array<long>")
    seasons = (seasons.select(*SEASON, *[F.transform(name, F.timestamp_micros).alias(name) for name in seasons.columns[2:]])
               .withColumn("first", F.array_min("new"))
               .withColumn("base", F.array_max(F.filter("known", lambda t: t < F.array_min("new")))))
    added = (rows.join(F.broadcast(seasons.select(*SEASON, F.explode("new").alias("snapshot_ts"))), [*SEASON, "snapshot_ts"], "left_semi")
             .select(*VERSION, "snapshot_ts", F.lit(1).cast("bigint").alias("copies"), F.lit(None).cast("timestamp").alias("since")))
    before = read_history(spark, root)
    stored = before.join(F.broadcast(seasons.drop("new")), list(SEASON))
    over = F.coalesce(F.col("valid_to") <= F.col("first"), F.lit(False))
    still = F.filter("known", lambda t: (t >= F.greatest("valid_from", "base")) & (
        F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    open_runs = stored.where(~over).select(*VERSION, F.explode(still).alias("snapshot_ts"), "copies", F.when(
        F.col("snapshot_ts") == F.col("base"), F.col("valid_from")).alias("since"))
    seen = (added.unionByName(open_runs).repartition(task_count(rows, before), *VERSION)
            .groupBy(*VERSION, "snapshot_ts").agg(F.sum("copies").alias("copies"), F.max("since").alias("since")))
    history = stored.where(over).select(*HISTORY).unionByName(runs(seen, seasons.select(*SEASON, "instants")))
    for table, folder in ((history, "versions"), (seasons.select(*SEASON, "instants"), "snapshots")):
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*SEASON).parquet(f"{root}/{folder}"))
