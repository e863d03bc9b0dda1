"""Best-fit packing of tokenized documents into sequences, planned on a histogram.

Documents of equal length are alike to the packer, so best-fit decreasing runs
over counts of lengths, not over documents. Its plan says, for each range of
ranks within a length, which sequences take the pieces and at which offset. The
pieces then find their places by a join on length and rank. The plan's size
depends on the sequence length only, not on the number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.library_tokens import library_tokens
from cadence.storage import job_dir

RANK_PARTS = 512


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns rows ``(length, first rank, pieces, first sequence, offset)``: the
    pieces of that length with those ranks go to consecutive sequences, all at
    the same offset. Every length must be between 1 and ``capacity``.
    """
    open_runs: dict[int, deque[tuple[int, int]]] = {}  # by room left: runs (first sequence, sequences)
    rooms: list[int] = []
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, size = open_runs[room].popleft()
                if not open_runs[room]:
                    rooms.pop(at)
            else:
                room, first = capacity, sequences
                size = -(-left // (capacity // length))
                sequences += size
            taken = min(size, left)
            if taken < size:
                _put(open_runs, rooms, room, (first + taken, size - taken))
            slots.append((length, rank, taken, first, capacity - room))
            if room > length:
                _put(open_runs, rooms, room - length, (first, taken))
            rank, left = rank + taken, left - taken
    return slots


def _put(open_runs: dict[int, deque[tuple[int, int]]], rooms: list[int], room: int, run: tuple[int, int]) -> None:
    runs = open_runs.setdefault(room, deque())
    if not runs:
        insort(rooms, room)
    runs.append(run)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut where longer than ``capacity``.

    One row per piece: id, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit). Only the first piece of a cut
    document may be shorter than ``capacity``. A null text has only ``end_id``.
    """

    def cut(batches):
        encode = library_tokens(vocabulary).encode
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for row in range(0, len(texts), 256):
                out = []
                for name, text in zip(names[row : row + 256].to_pylist(), texts[row : row + 256]):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    start, piece, size = 0, 0, len(ids) % capacity or capacity
                    while start < len(ids):
                        out.append((name, piece, start, size, ids[start : start + size].tobytes()))
                        start, piece, size = start + size, piece + 1, capacity
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, "id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has columns ``id``, ``piece`` and ``length`` (1 to ``capacity``), unique
    by ``id`` and ``piece``, and is read more than once, so it should be a stored table.
    Adds ``sequence_id`` and ``offset``; sequences have no gaps. An empty table gives an empty result.

    Only the histogram (at most ``capacity`` rows) reaches the driver, and only
    the plan is broadcast. Ranks within a length are counted in parts, so a
    length that most pieces share is numbered by many tasks.
    """
    part = F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_PARTS)).cast("int")
    parted = pieces.withColumn("part", part)
    counts = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = counts.select("length", "part", before.alias("base"))

    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(plan_best_fit(histogram, capacity), "length long, first_rank long, size long, first_sequence long, offset long")

    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    ranked = parted.withColumn("own", own).join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("own"))
    placed = ranked.alias("p").join(
        F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & (F.col("p.rank") >= F.col("s.first_rank")) & (F.col("p.rank") < F.col("s.first_rank") + F.col("s.size"))
    )
    return placed.select(*(f"p.{c}" for c in pieces.columns), (F.col("s.first_sequence") + F.col("p.rank") - F.col("s.first_rank")).alias("sequence_id"), "s.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into as few sequences as best fit finds.

    Returns per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of its
    ids), ``sequence_id`` and ``offset``. Token ids themselves aren't kept: they follow
    from the document, ``start`` and ``length``, and the checksum proves it.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "token-pieces")
    pieces = token_pieces(docs, vocabulary, capacity, end_id)
    pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return pack(spark.read.parquet(path), capacity).withColumnRenamed("id", "doc_id")
