"""A pipeline that turns the ``documents`` table into packed training sequences.

Bad documents are dropped, first by rules and then by a classifier, one document
of each group of near duplicates is kept, personal data is replaced, and what is
left is packed.  Every stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.llm import line_quality, near_duplicates, packing, personal_data, quality_rules
from tipoff.llm.bpe import read_vocabulary
from tipoff.llm.tables import documents, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_quality.keep_good(docs, documents(spark, sf_dir), line_quality.training_labels(spark, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_first(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, read_vocabulary(spark))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", remove_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored for the next one."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
