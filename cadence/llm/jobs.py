"""The corpus jobs: one function of ``(spark, tables_dir)`` for each operator.

They read ``documents``, ``pages`` or ``conversations`` from the tables folder and
return digests of what the operator made, so that runs can be compared without
moving texts. Vocabulary files come from the folder that ``TOKENIZER_DIR`` names,
or from the ``vocabulary`` argument.
"""

from __future__ import annotations

import hashlib
import os
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import centroid_tables, chat, exact_dedup, html_text, infill, ngram_join, packing, pseudonyms, quality, source_mix, substring_dedup, token_counts
from cadence.llm.bpe import codec, read_vocabulary
from cadence.llm.text_arrays import SPACES
from cadence.sources.tables import read_table
from cadence.storage import stored

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, SIMILAR_PERCENT = 3, 90
REPEATED_BYTES = 100
#: Weights of a source in the three phases of training, dealt to sources in turn. They add up
#: to 5 : 2 : 1; the first kind of source leads early, the others catch up later.
MIX_SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
MIX_REPEATS = 3
KEY_SETTING = "spark.cadence.pseudonyms.key"


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one but for white space, and which row of each group stays."""
    docs = read_table(spark, tables_dir, "documents")
    solid = F.translate(F.coalesce("text", F.lit("")), SPACES.decode(), "")
    return exact_dedup.exact_duplicates(docs.withColumn("text_sha256", F.sha2(solid, 256)), carry=("text_sha256",))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document by byte-pair encoding, and the text they decode to, as digests.

    A null text counts as empty and has no ids. Each row is coded alone, so repeated rows,
    missing ids and an empty table need no care, and texts may be of any length.
    """
    definition = read_vocabulary(vocabulary or vocabulary_file("word_bpe_49k.json"))

    def coded(batches):
        words = codec(definition)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = words.encode(text.as_py() or "")
                decoded = hashlib.sha256(words.text(ids).encode("utf-8", "replace"))
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), decoded.hexdigest()))
            counts, *digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(coded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their word triples."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, SIMILAR_PERCENT)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads the result back."""
    return chat.read_back(chat.format_conversations(conversations))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    definition = read_vocabulary(vocabulary or vocabulary_file("byte_bpe_50k.json"))
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), definition)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """A place for every document's tokens in training sequences."""
    return pack_table(read_table(spark, tables_dir, "documents"), vocabulary)


def pack_table(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    return packing.pack_documents(docs, read_vocabulary(vocabulary or vocabulary_file("byte_bpe_50k.json")), SEQUENCE_TOKENS)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    left = substring_dedup.drop_repeated_substrings(read_table(spark, tables_dir, "documents"), REPEATED_BYTES)
    return left.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark), count_col="n_replaced")


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings; without one, values are linked within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes.

    Writes the training order of all copies and counts what stands in it.
    """
    _, plan, _ = source_mix.planned_mix(read_table(spark, tables_dir, "documents"), MIX_SCHEDULES, MIX_REPEATS)
    order = stored(source_mix.training_order(plan), "training-order")
    taken = order.groupBy("key").agg(F.sum("size").alias("taken"))
    found = plan.join(taken, "key", "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training, as digests of the new and the rebuilt text."""
    framed = stored(infill.framed_texts(read_table(spark, tables_dir, "documents")), "text-frames")
    return infill.output_digests(infill.fill_in_middle(framed)).withColumnRenamed("id", "doc_id")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster and its distance to the cluster's centroid."""
    found = centroid_tables.centroid_clusters(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid", F.sha2(F.array_join("centroid", ","), 256)).withColumnRenamed("centroid", "centroid_sha256")
