"""Team records that are carried forward from snapshot to snapshot by what changed between them.

Each new snapshot of a season is compared with the one before, side by side: a team's side of a completed
game may be new, withdrawn or corrected (one withdrawn, one new).  Only these differences are
counted, and the stored records are brought up to date with them.

Below the root, each run writes the next version of four tables: ``changes`` (of this run alone), ``records``,
``sides`` of each season's newest snapshot, and last ``seasons``, which makes the version count.  A run
that was cut short is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.operators import standings as st
from tipoff.operators.seasons import SEASON, completed_sides
from tipoff.session import task_count
from tipoff.sources.versioned import latest_version, version_path

SIDE = (*SEASON, *st.TEAM_GAME_COLUMNS)
RECORD = (*SEASON, "team_id", "conference_id")
CHANGES = tuple(f"{name}_change" for name in st.COUNT_COLUMNS)
REPORT = (*SEASON, "snapshot_ts", "team_id", "conference_id", "sides_added", "sides_removed", *CHANGES,
          "overall_display", "conf_display", "win_pct", "conf_win_pct")


def _read(spark: SparkSession, root: str, table: str, version: int | None, like: DataFrame) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(version_path(f"{root}/{table}", version))


def side_changes(sides: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How many times more or less each side occurs than in the snapshot before: SIDE, snapshot_ts, change.

    ``sides`` counts equal sides as ``copies``; ``snapshots`` names each snapshot's follower and whether it is new.
    """
    placed = sides.join(F.broadcast(snapshots), [*SEASON, "snapshot_ts"])
    comes = F.struct(F.when(F.col("is_new"), F.col("snapshot_ts")).alias("at"), F.col("copies").alias("change"))
    goes = F.struct(F.col("follower").alias("at"), (-F.col("copies")).alias("change"))
    return (placed.select(*SIDE, F.inline(F.array(comes, goes))).where("at is not null")
            .groupBy(*SIDE, F.col("at").alias("snapshot_ts")).agg(F.sum("change").alias("change")).where("change <> 0"))


def count_changes(changes: DataFrame) -> DataFrame:
    """The side changes added up per snapshot and record."""
    counted = {**st.indicator_conditions(), "total_games": F.lit(True)}
    change = F.col("change")
    return (changes.transform(st.with_conference_game_flag).groupBy(*RECORD, "snapshot_ts")
            .agg(F.sum(F.greatest(change, F.lit(0))).alias("sides_added"),
                 F.sum(F.greatest(-change, F.lit(0))).alias("sides_removed"),
                 *[F.sum(F.when(rule, change).otherwise(0)).alias(f"{name}_change") for name, rule in counted.items()]))


def take_in(spark: SparkSession, root: str, schedule: DataFrame) -> None:
    """Bring the records at ``root`` up to date with the snapshots in ``schedule`` that follow its newest ones.

    Snapshots are taken in by their order: those up to a season's newest stored one change nothing.
    """
    version = latest_version(spark, f"{root}/seasons")
    landed = schedule.select(*SEASON, "snapshot_ts").distinct()
    known = _read(spark, root, "seasons", version, landed)
    newest = known.withColumnRenamed("snapshot_ts", "newest")
    new = landed.join(newest, list(SEASON), "left").where("newest is null or snapshot_ts > newest").drop("newest")
    if new.isEmpty():
        return
    order = Window.partitionBy(*SEASON).orderBy("snapshot_ts")
    # A season has some dozens of snapshots.
    snapshots = (new.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
                 .withColumn("follower", F.lead("snapshot_ts").over(order)))
    found = (completed_sides(schedule, ("snapshot_ts",)).join(F.broadcast(new), [*SEASON, "snapshot_ts"], "left_semi")
             .select(*SIDE, "snapshot_ts", F.lit(1).cast("bigint").alias("copies")))
    kept = _read(spark, root, "sides", version, found)
    # Shuffled once: equal sides are counted and compared between snapshots where they then are.
    sides = (found.unionByName(kept).repartition(task_count(schedule, kept), *SIDE)
             .groupBy(*SIDE, "snapshot_ts").agg(F.sum("copies").alias("copies")))
    counted = count_changes(side_changes(sides, snapshots))

    # The stored records stand before all new changes.
    totals = counted.select(*RECORD, *[F.lit(0).cast("bigint").alias(name) for name in st.COUNT_COLUMNS])
    stored = _read(spark, root, "records", version, totals)
    before = stored.select(*RECORD, *[F.col(name).alias(f"{name}_change") for name in st.COUNT_COLUMNS])
    so_far = Window.partitionBy(*RECORD).orderBy(F.asc_nulls_first("snapshot_ts"))
    changes = counted.unionByName(before, allowMissingColumns=True).withColumns(
        {name: F.sum(f"{name}_change").over(so_far) for name in st.COUNT_COLUMNS})
    following = (version or 0) + 1
    place = lambda table: version_path(f"{root}/{table}", following)
    changes.write.mode("overwrite").parquet(place("changes"))
    written = spark.read.schema(changes.schema).parquet(place("changes"))
    last = F.struct(F.col("snapshot_ts").isNotNull(), "snapshot_ts")
    records = written.groupBy(*RECORD).agg(F.max_by(F.struct(*st.COUNT_COLUMNS), last).alias("r")).select(*RECORD, "r.*")
    records.write.mode("overwrite").parquet(place("records"))
    ends = snapshots.where("follower is null").select(*SEASON, "snapshot_ts")
    sides.join(F.broadcast(ends), [*SEASON, "snapshot_ts"], "left_semi").write.mode("overwrite").parquet(place("sides"))
    ends.write.mode("overwrite").parquet(place("seasons"))


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a record so far, with the record that it led to."""
    versions = range(1, (latest_version(spark, f"{root}/seasons") or 0) + 1)
    rows = spark.read.parquet(*[version_path(f"{root}/changes", version) for version in versions])
    return (rows.where("snapshot_ts is not null").transform(st.with_losses).transform(st.with_displays)
            .transform(st.with_rounded_ratios).select(*REPORT))


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The current records; those without any game left are dropped."""
    version = latest_version(spark, f"{root}/seasons") or 0
    rows = spark.read.parquet(version_path(f"{root}/records", version)).where("total_games > 0")
    return (rows.transform(st.with_losses).transform(st.with_displays).transform(st.with_rounded_ratios)
            .select(*SEASON, *st.RECORD_COLUMNS))
