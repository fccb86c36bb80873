"""Schedule stream: conference standings kept current as snapshot rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import types as T

from tipoff.operators import standings as st
from tipoff.sources.schedule import SCHEDULE_COLUMNS, SNAPSHOT_KEYS, scan_schedule
from tipoff.sources.versioned import latest_batch_before, path_exists

KEYS = list(SNAPSHOT_KEYS)
_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "int": T.IntegerType(),
          "timestamp": T.TimestampType(), "boolean": T.BooleanType()}
LANDED_SCHEDULE_SCHEMA = T.StructType([T.StructField(c, _TYPES[t]) for c, t in SCHEDULE_COLUMNS.items()])


def read_schedule_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEDULE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def refresh_standings(stream: DataFrame, store_dir: str, checkpoint: str, conference_id: int = 10) -> None:
    """Keep each sport and season's standings for its newest snapshot.

    Each micro-batch adds its partial team totals to ``totals/`` (partitioned
    by snapshot) and keeps ``newest/batch_id=n``, one row per sport and season
    with the newest snapshot seen so far.  Totals are sums, so rows of one
    snapshot may arrive over any number of batches.  The standings of every
    sport and season the batch touched are then rebuilt from the stored
    totals of that season's newest snapshot, read through literal partition
    filters (one per touched season), and replace the season's partition of
    ``standings/``.  Rows of an older snapshot arriving late change its
    totals, not the standings.
    """
    totals_dir, newest_dir, out_dir = (f"{store_dir}/totals", f"{store_dir}/newest",
                                       f"{store_dir}/standings")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        games = scan_schedule(batch)
        rows = st.team_games(st.game_columns(st.completed_games(games), KEYS), KEYS)
        added = st.team_totals(rows, KEYS).withColumn("snapshot_id", F.unix_micros("snapshot_ts"))
        (added.write.mode("overwrite").partitionBy("snapshot_id").parquet(_batch_path(totals_dir, batch_id)))
        seen = batch.groupBy("sport", "season").agg(F.max("snapshot_ts").alias("snapshot_ts"))
        previous = latest_batch_before(spark, newest_dir, batch_id)
        if previous is not None:
            seen = (seen.unionByName(spark.read.parquet(_batch_path(newest_dir, previous)))
                    .groupBy("sport", "season").agg(F.max("snapshot_ts").alias("snapshot_ts")))
        seen.write.mode("overwrite").parquet(_batch_path(newest_dir, batch_id))
        newest = spark.read.parquet(_batch_path(newest_dir, batch_id)).join(
            batch.select("sport", "season").distinct(), ["sport", "season"], "left_semi")
        # One row per touched sport and season: the partitions to read.
        wanted = newest.select("sport", "season", F.unix_micros("snapshot_ts").alias("snapshot_id")).collect()
        if not wanted:
            return
        keep = None
        for r in wanted:
            cond = ((F.col("snapshot_id") == F.lit(r["snapshot_id"])) & (F.col("sport") == F.lit(r["sport"]))
                    & (F.col("season") == F.lit(r["season"])))
            keep = cond if keep is None else keep | cond
        # Before the first completed game there is no file to take the columns from.
        stored = T.StructType([*added.schema.fields, T.StructField("batch_id", T.LongType())])
        totals = (spark.read.schema(stored).parquet(totals_dir).where(F.col("batch_id") <= batch_id).where(keep)
                  .where(F.col("conference_id") == F.lit(conference_id))
                  .groupBy(*KEYS, "team_id", "conference_id")
                  .agg(*[F.sum(c).alias(c) for c in st.COUNT_COLUMNS]))
        records = (totals.transform(st.with_losses).transform(st.with_displays)
                   .transform(st.with_rounded_ratios))
        ranked = st.with_position(records, KEYS).select(*KEYS, *st.RECORD_COLUMNS, "position")
        marker = newest.select(*KEYS, *[F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in ranked.schema.fields if f.name not in KEYS])
        (ranked.unionByName(marker).repartition("sport", "season").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("sport", "season").parquet(out_dir))

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_standings(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored current standings of every sport and season (marker rows dropped)."""
    path = f"{store_dir}/standings"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no standings stored at {path}")
    rows = spark.read.parquet(path).where(F.col("position").isNotNull())
    return rows.select(*KEYS, *st.RECORD_COLUMNS, "position")
