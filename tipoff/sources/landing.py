"""Landing schedule snapshot files into a table partitioned by snapshot.

Each landed file is checked on its own: a file lacking any column the
standings read is rejected whole, and the others are stored below
``<root>/sport=<sport>/season=<season>/snapshot_id=<micros>/``.  A landing
replaces exactly the snapshot partitions it writes (dynamic partition
overwrite), so landing a snapshot again gives the same table as landing it
once, and an older snapshot never touches a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import task_count
from tipoff.sources.schedule import SCHEDULE_COLUMNS, STANDINGS_COLUMNS, MissingColumnsError, require_columns

PARTITIONS = ("sport", "season", "snapshot_id")


@dataclass
class LandingReport:
    accepted: list[str] = field(default_factory=list)
    rejected: dict[str, str] = field(default_factory=dict)


def _typed(df: DataFrame) -> DataFrame:
    cols = [F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in SCHEDULE_COLUMNS.items()]
    return df.select(*cols).withColumn("snapshot_id", F.unix_micros("snapshot_ts"))


def land_frames(frames: Sequence[tuple[str, DataFrame]], root: str) -> LandingReport:
    """Land named schedule frames (one per landed file) into the table at ``root``.

    For files already in storage, :func:`land_files` reads them in one scan.
    """
    report = LandingReport()
    accepted = []
    for name, df in frames:
        try:
            require_columns(df, [*STANDINGS_COLUMNS, "sport", "season", "snapshot_ts"], f"file {name}")
        except MissingColumnsError as err:
            report.rejected[name] = str(err)
            continue
        report.accepted.append(name)
        accepted.append(_typed(df))
    if accepted:
        rows = accepted[0]
        for df in accepted[1:]:
            rows = rows.unionByName(df)
        _write(rows, root)
    return report


def _write(rows: DataFrame, root: str) -> None:
    # Each task takes a range of bounded size and sorts it, so it has one open file at a time and
    # needs the same memory however large the landed files are.  A large snapshot is split by game.
    (rows.repartitionByRange(task_count(rows), *PARTITIONS, "game_id").sortWithinPartitions(*PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(root))


def land_files(spark: SparkSession, paths: Sequence[str], root: str) -> LandingReport:
    """Land schedule Parquet files, each checked by its own schema.

    The check reads only each file's footer; the accepted files are then
    read together in one scan (merging their schemas) and written once.
    """
    report = LandingReport()
    for path in paths:
        try:
            require_columns(spark.read.parquet(path), [*STANDINGS_COLUMNS, "sport", "season", "snapshot_ts"],
                            f"file {path}")
            report.accepted.append(path)
        except MissingColumnsError as err:
            report.rejected[path] = str(err)
    if report.accepted:
        rows = _typed(spark.read.option("mergeSchema", "true").parquet(*report.accepted))
        _write(rows, root)
    return report


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed table with every schedule column, partition columns restored."""
    df = spark.read.parquet(root)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEDULE_COLUMNS.items()])


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each (sport, season)'s newest landed snapshot, reading only its folders.

    The newest snapshot of every sport and season is found from the
    partition values alone (one row per sport and season reaches the
    driver), and the table is then read with those partitions as literal
    filters, so the scan lists and opens only the newest snapshot folders.
    """
    table = spark.read.parquet(root)
    newest = (table.select(*PARTITIONS).groupBy("sport", "season")
              .agg(F.max("snapshot_id").alias("snapshot_id")).collect())
    if not newest:
        return read_landed(spark, root).limit(0)
    wanted = None
    for row in newest:
        cond = ((F.col("sport") == F.lit(row["sport"])) & (F.col("season") == F.lit(row["season"]))
                & (F.col("snapshot_id") == F.lit(row["snapshot_id"])))
        wanted = cond if wanted is None else wanted | cond
    return table.where(wanted).select(*[F.col(c).cast(t).alias(c) for c, t in SCHEDULE_COLUMNS.items()])
