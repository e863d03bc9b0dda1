"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` whose result is written
as Parquet and read again as the next stage's ``docs``. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.exact_dedup import drop_exact_duplicates
from cadence.llm.jobs import pack_table, pseudonym_key
from cadence.llm.ngram_join import drop_near_duplicates
from cadence.llm.pseudonyms import pseudonymize
from cadence.llm.quality import drop_low_quality
from cadence.sources.tables import read_table
from cadence.storage import job_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return drop_low_quality(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group that shares eight in ten of its five-word shingles."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by pseudonyms."""
    replaced = pseudonymize(docs, pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every document's tokens a place in training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near duplicates", near_copies),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; stages in between go to the shared checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
