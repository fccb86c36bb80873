"""Reading text tables and storing intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import new_workspace, read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps, and recomputations after a lost executor,
    start from files that every executor can read.  ``rows_per_file`` splits the
    files further where rows are large; 0 sets no limit.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the key's text leaves the remainder ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
