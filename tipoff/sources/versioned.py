"""Versioned Parquet tables: each write is a new committed version folder.

A table at ``root`` keeps versions as ``root/v=000001``, ``v=000002`` ...
A version counts once Spark's commit has written its ``_SUCCESS`` marker,
so a job that dies mid-write leaves the previous version current, and a
reader never sees a half-written table.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version number at ``root``, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        if not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        n = int(name[2:])
        best = n if best is None or n > best else best
    return best


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_next(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number."""
    spark = df.sparkSession
    v = (latest_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(version_path(root, v))
    return v


def latest_batch_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The greatest committed ``batch_id=<n>`` folder below ``root`` with n < batch_id."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch_id=")):
            continue
        n = int(name.split("=", 1)[1])
        if n < batch_id and fs.exists(status.getPath().suffix("/_SUCCESS")):
            best = n if best is None or n > best else best
    return best
