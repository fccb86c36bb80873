"""Schedule tables: one row per game per published schedule snapshot.

A schedule is read by the schema stored in its own files.  An explicit read
schema would quietly turn a missing column into nulls, so the columns the
standings need are checked by name instead and the read fails when one is
absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Snapshot keys: every schedule file is one (sport, season, snapshot_ts) snapshot.
SNAPSHOT_KEYS = ("sport", "season", "snapshot_ts")

# The game columns the standings read, with the types they are used as.
GAME_COLUMNS = {
    "game_id": "bigint",
    "home_id": "bigint",
    "away_id": "bigint",
    "home_winner": "boolean",
    "away_winner": "boolean",
    "home_conference_id": "bigint",
    "away_conference_id": "bigint",
}
STANDINGS_COLUMNS = {**GAME_COLUMNS, "status_type_completed": "boolean"}
KEY_TYPES = {"sport": "string", "season": "int", "snapshot_ts": "timestamp"}

# Every column of a landed schedule file, in file order, with its type.
SCHEDULE_COLUMNS = {
    "game_id": "bigint", "uid": "string", "sport": "string", "season": "int",
    "season_type": "int", "snapshot_ts": "timestamp", "game_date": "timestamp",
    "home_id": "bigint", "home_display_name": "string", "home_abbreviation": "string",
    "home_color": "string", "away_id": "bigint", "away_display_name": "string",
    "away_abbreviation": "string", "away_color": "string", "home_score": "int",
    "away_score": "int", "home_winner": "boolean", "away_winner": "boolean",
    "home_conference_id": "bigint", "away_conference_id": "bigint",
    "conference_competition": "boolean", "neutral_site": "boolean",
    "status_type_completed": "boolean", "status_type_name": "string",
    "status_type_detail": "string", "status_period": "int", "venue_id": "bigint",
    "attendance": "int", "broadcast": "string", "notes": "string",
}


class MissingColumnsError(ValueError):
    """A schedule lacks a column that a job reads."""


def require_columns(df: DataFrame, names: Sequence[str], what: str = "schedule") -> None:
    """Raise :class:`MissingColumnsError` when any of ``names`` is absent."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_schedule(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed schedule files by their own schema."""
    return spark.read.parquet(*paths)


def scan_schedule(schedule: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """The snapshot keys and the eight standings columns, typed; fails if one is missing."""
    require_columns(schedule, [*keys, *STANDINGS_COLUMNS])
    typed = [F.col(k).cast(KEY_TYPES.get(k, "string")).alias(k) if k in KEY_TYPES else F.col(k)
             for k in keys]
    return schedule.select(*typed, *[F.col(c).cast(t).alias(c) for c, t in STANDINGS_COLUMNS.items()])
