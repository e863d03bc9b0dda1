"""Exact duplicates by composable polynomial fingerprints.

A text without its white space is read as a number in base 256 and reduced
modulo a 127-bit prime. Fingerprints of neighbouring chunks combine by shifting
the left one by the length of the right one, so a huge text is hashed chunk by
chunk and never as one number. Texts that share a fingerprint are then compared
chunk by chunk; only equal texts end in one group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.row_keys import with_row_key
from cadence.llm.text_arrays import SPACES
from cadence.storage import job_dir

PRIME = 150_000_000_000_000_000_000_000_000_000_000_000_127
CHUNK_BYTES = 1 << 16


def combine(left: tuple[int, int], right: tuple[int, int], modulus: int = PRIME) -> tuple[int, int]:
    """Fingerprint ``(value, length)`` of two neighbouring byte strings put together."""
    return (left[0] * pow(256, right[1], modulus) + right[0]) % modulus, left[1] + right[1]


def fingerprint(chunks: Iterable[bytes], modulus: int = PRIME) -> tuple[int, int]:
    whole = (0, 0)
    for chunk in chunks:
        whole = combine(whole, (int.from_bytes(chunk) % modulus, len(chunk)), modulus)
    return whole


def solid_chunks(text: memoryview, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The text's bytes without white space, in chunks of exactly ``size`` but for the last."""
    rest = b""
    for at in range(0, len(text), size):
        rest += bytes(text[at : at + size]).translate(None, SPACES)
        while len(rest) >= size:
            yield rest[:size]
            rest = rest[size:]
    if rest:
        yield rest


def _texts(column: pa.Array) -> Iterator[memoryview]:
    for value in column:
        buffer = value.as_buffer()
        yield memoryview(buffer if buffer is not None else b"")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (), modulus: int = PRIME) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per document: its id (long), ``keep_id`` (the row that stays: most
    characters in the original text, then the smallest id), ``group_size``,
    ``kept``, and the columns named in ``carry`` unchanged. Exactly one row of a
    group is kept, also where rows are repeated with their ids; a row without an id
    is kept only if no row as long has one. A null text counts as empty, and all
    empty texts form one group. An empty table gives an empty result.

    Every document sends one small row through the shuffle; only texts that
    share a fingerprint are read again. Their chunks meet as a minimum and a
    maximum that combine before the shuffle, so thousands of copies of one text
    cost no more there than two.
    """
    spark = docs.sparkSession
    docs, key = with_row_key(docs, id_col)
    facts = F.coalesce(F.length(text_col), F.lit(0)).alias("chars"), F.col(id_col).cast("long").alias("doc")
    source = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(text_col).alias("body"), F.struct(*facts, F.struct(F.lit(0).alias("_"), *(F.col(c) for c in carry)).alias("carry")).alias("row"))

    def prints(batches):
        for batch in batches:
            found = [fingerprint(solid_chunks(text), modulus) for text in _texts(batch.column("body"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array([value.to_bytes(16) + size.to_bytes(8) for value, size in found], pa.binary())], ["id", "row", "print"]
            )

    row_type = source.schema["row"].dataType.simpleString()
    path = job_dir(spark, "fingerprints")
    source.mapInArrow(prints, f"id long, row {row_type}, print binary").write.parquet(path)
    rows = spark.read.parquet(path).withColumn("part", F.lit(None).cast("string"))

    shared = rows.groupBy("print").count().where("count > 1").select("print")
    suspects = rows.join(shared, "print").select("id", "print")
    mixed = _unequal(source.select("id", "body").join(suspects, "id"))
    if not mixed.isEmpty():
        texts = source.join(suspects.join(mixed, "print"), "id").select("id", F.translate(F.coalesce("body", F.lit("")), SPACES.decode(), "").alias("part"))
        rows = rows.drop("part").join(texts, "id", "left")

    best = F.max(F.struct(F.col("row.chars"), -F.col("id"), F.col("row.doc"))).alias("best")
    groups = rows.groupBy("print", "part").agg(F.count("*").alias("group_size"), best)
    same = (F.col("r.print") == F.col("g.print")) & F.col("r.part").eqNullSafe(F.col("g.part"))
    kept = F.col("r.id") == -F.col("g.best.col2")
    return rows.alias("r").join(groups.alias("g"), same).select(
        F.col("r.row.doc").alias(id_col), F.col("g.best.doc").alias("keep_id"), "g.group_size", kept.alias("kept"), *(F.col(f"r.row.carry.{c}").alias(c) for c in carry)
    )


def _unequal(texts: DataFrame) -> DataFrame:
    """Fingerprints (column ``print``) under which some chunk differs between texts."""

    def chunks(batches):
        for batch in batches:
            prints = batch.column("print")
            for row, text in enumerate(_texts(batch.column("body"))):
                parts = list(solid_chunks(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([prints[row].as_py()] * len(parts), pa.binary()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["print", "number", "chunk"]
                )

    parts = texts.select("print", "body").mapInArrow(chunks, "print binary, number int, chunk binary")
    return parts.groupBy("print", "number").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low != high").select("print").distinct()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, columns unchanged."""
    keyed, key = with_row_key(docs)
    kept = exact_duplicates(keyed, key).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").select(docs.columns)
