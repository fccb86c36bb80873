"""Game state across schedule snapshots: changes and the merged current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON = ("sport", "season")
STATE_COLUMNS = ("game_date", "status_type_name", "status_type_completed", "home_score",
                 "away_score", "home_winner", "away_winner")
CURRENT_COLUMNS = ("sport", "game_id", "season", "snapshot_ts", "listings", *STATE_COLUMNS)


def game_status_changes(schedule: DataFrame) -> DataFrame:
    """Games that appeared, disappeared or changed between consecutive snapshots.

    A game's state in a snapshot is the sorted set of its distinct state
    tuples.  Snapshot order is taken over the distinct snapshots of a season
    (a handful of rows); consecutive states meet in one full outer join.
    """
    state = F.struct(*STATE_COLUMNS)
    states = (schedule.groupBy(*SEASON, "snapshot_ts", "game_id")
              .agg(F.array_sort(F.collect_set(state)).alias("state")))
    snaps = schedule.select(*SEASON, "snapshot_ts").distinct()
    order = Window.partitionBy(*SEASON).orderBy("snapshot_ts")
    pairs = snaps.select(*SEASON, "snapshot_ts",
                         F.lag("snapshot_ts").over(order).alias("previous_snapshot_ts")) \
        .where(F.col("previous_snapshot_ts").isNotNull())
    now = pairs.join(states, [*SEASON, "snapshot_ts"])
    before = pairs.join(states.withColumnRenamed("snapshot_ts", "previous_snapshot_ts")
                        .withColumnRenamed("state", "previous_state"),
                        [*SEASON, "previous_snapshot_ts"])
    both = now.join(before, [*SEASON, "snapshot_ts", "previous_snapshot_ts", "game_id"], "full_outer")
    kind = (F.when(F.col("previous_state").isNull(), F.lit("new"))
            .when(F.col("state").isNull(), F.lit("gone"))
            .when(F.col("state") != F.col("previous_state"), F.lit("changed")))
    return both.select(*SEASON, "snapshot_ts", "previous_snapshot_ts", "game_id",
                       kind.alias("change_kind")).where(F.col("change_kind").isNotNull())


def snapshot_game_rows(snapshot_rows: DataFrame) -> DataFrame:
    """One row per (sport, game_id, snapshot): its listings and its state.

    Where the listings of a game disagree on a column, the greatest listed
    value is kept, so that merging is deterministic.
    """
    return snapshot_rows.groupBy("sport", "game_id", "snapshot_ts").agg(
        F.max("season").alias("season"),
        F.count(F.lit(1)).cast("int").alias("listings"),
        *[F.max(c).alias(c) for c in STATE_COLUMNS],
    ).select(*CURRENT_COLUMNS)


def merge_game_state(current: DataFrame | None, snapshot_rows: DataFrame) -> DataFrame:
    """Upsert snapshot rows into a current game table keyed by (sport, game_id).

    The newest snapshot listing a game wins, whatever order the snapshots
    are merged in; merging a snapshot again changes nothing.  Both sides are
    reduced to one row per game and snapshot before a ``max_by`` on
    ``snapshot_ts``, which combines on the map side.
    """
    incoming = snapshot_game_rows(snapshot_rows)
    rows = incoming if current is None else current.select(*CURRENT_COLUMNS).unionByName(incoming)
    best = F.max_by(F.struct(*[c for c in CURRENT_COLUMNS if c not in ("sport", "game_id")]),
                    "snapshot_ts")
    return rows.groupBy("sport", "game_id").agg(best.alias("s")).select("sport", "game_id", "s.*")
