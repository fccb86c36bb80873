"""Session-level helpers: where tables live and where jobs may write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SPORTS = ("wbb", "mbb")
#: Wide rows that a task can sort or count in some hundred MB of memory.
TASK_ROWS = 200_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder by its own schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def task_count(*tables: DataFrame) -> int:
    """How many tasks share all rows of the tables so that none holds more at a larger size."""
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stored results, stream checkpoints and lineage cuts all go below this
    folder, so that every executor and a restarted driver see the same files.
    A session on a single machine that names none gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tipoff-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tipoff/{label}-{uuid.uuid4().hex[:12]}"
