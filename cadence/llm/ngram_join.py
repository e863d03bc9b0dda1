"""Documents that share most of their word n-grams, found without comparing all pairs.

Think of a sparse matrix with a row per document and a column per n-gram. The
product of the matrix with its own transpose counts the n-grams that two
documents share. Only few of its cells can reach the threshold, and two bounds
that follow from the sizes of the sets find them:

1. Documents in a link have sizes in the ratio of the threshold at least, so
   they lie in the same or in neighbouring size classes.
2. Their sets differ in at most H n-grams, H following from the size class.
   Cut the columns into more than H ranges: two linked documents agree on one
   whole range. Documents that agree on no range are never compared.

What agrees on a range falls into candidate clusters. A short sketch of each set
bounds from below in how many n-grams two sets differ, and splits the clusters
further. For each cluster left the product is taken in blocks of bounded size, adding up overlaps column by
column, and cells below the bound of their pair are discarded. The result is
exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.row_keys import with_given_ids, with_row_key, with_unique_ids
from cadence.llm.text_arrays import LOWER, mix, utf8_slices, word_hashes, word_spans
from cadence.storage import job_dir

BLOCK_GRAMS = 1 << 19
BLOCK_ROWS = 1024
SKETCH_GRAMS = 1 << 22
FAMILIES = 4
PAIRS_AT_ONCE = 1 << 22


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's word n-grams, letters A-Z lowered.

    A row of fewer than ``n`` words has its whole sequence as one gram; a row
    without words has none.
    """
    starts, ends, rows = word_spans(data, offsets)
    words = word_hashes(LOWER[data], starts, ends)
    whole = len(words) - n + 1
    hashes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if whole > 0:
        inside = rows[:whole] == rows[n - 1 :]
        hashes = np.zeros(whole, np.uint64)
        for k in range(n):
            hashes = mix(hashes + words[k : k + whole])
        hashes, owner = hashes[inside], rows[:whole][inside]
    cuts = np.searchsorted(owner, np.arange(len(offsets)))
    firsts = np.searchsorted(rows, np.arange(len(offsets)))
    sets = []
    for row in range(len(offsets) - 1):
        if cuts[row] < cuts[row + 1]:
            sets.append(np.unique(hashes[cuts[row] : cuts[row + 1]]))
        else:
            gram = np.zeros(min(1, firsts[row + 1] - firsts[row]), np.uint64)
            for word in words[firsts[row] : firsts[row + 1]]:
                gram = mix(gram + word)
            sets.append(gram)
    return sets


@lru_cache
def size_classes(percent: int, most: int = 1 << 31) -> list[int]:
    """Least set size of each class; linked sets are at most one class apart."""
    least = [1]
    while least[-1] < most:
        least.append(least[-1] * 100 // percent + 1)
    return least


@lru_cache(maxsize=4096)
def column_ranges(size_class: int, percent: int) -> tuple[np.ndarray, int]:
    """Inner bounds of the hash ranges for pairs whose smaller set is in ``size_class``, and a number of spare ranges.

    Two linked sets agree on one range more than the spare ones. So they agree on
    a range with grams in it, unless both have more empty ranges than that. The
    number of spare ranges is what sets of the class rarely exceed.
    """
    least = size_classes(percent)
    small = least[size_class + 1] - 1
    differ = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
    spare = 0
    for _ in range(8):
        count = differ + 1 + spare
        empty = count * math.exp(-least[size_class] / count)
        spare = min(differ // 4, math.ceil(empty + 2 * math.sqrt(empty)))
    count = differ + 1 + spare
    return np.array([k * 2**64 // count for k in range(1, count)], np.uint64), spare


def range_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked sets share at least one.

    One key per hash range with grams in it, made from all of them. A set with
    more empty ranges than there are to spare also gets the keys of another hash
    family, and so on; only the last family has keys for empty ranges.
    """
    own = bisect_right(size_classes(percent), len(grams)) - 1
    keys = []
    for size_class in (own, own - 1) if own else (own,):
        inner, spare = column_ranges(size_class, percent)
        for family in range(FAMILIES):
            hashes = grams if not family else np.sort(mix(grams + np.uint64(family)))
            cuts = np.concatenate(([0], np.searchsorted(hashes, inner), [len(hashes)]))
            sums = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(mix(hashes), out=sums[1:])
            made = mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) + np.arange(len(cuts) - 1, dtype=np.uint64) + np.uint64((size_class * FAMILIES + family) << 32))
            full = cuts[1:] > cuts[:-1]
            if family == FAMILIES - 1:
                keys.append(made)
                break
            keys.append(made[full])
            if len(full) - full.sum() <= spare:
                break
    return np.concatenate(keys)


def linked_rows(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one block in links: each with the least row it reaches inside the block.

    With two sides only pairs between them are compared, else all pairs. Rows
    that share too few columns with the rest to reach the threshold leave first.
    """
    rows = np.arange(len(sets))
    while True:
        sizes = np.array([len(sets[r]) for r in rows], np.int64)
        owner = np.repeat(np.arange(len(rows)), sizes)
        _, columns, counts = np.unique(np.concatenate([sets[r] for r in rows] or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
        shared = counts[columns] > 1
        able = np.bincount(owner[shared], minlength=len(rows)) * 100 >= percent * sizes
        if able.all():
            break
        rows = rows[able]
    if len(rows) < 2:
        return rows[:0], rows[:0]
    overlap = _overlaps(owner[shared], columns[shared], len(rows)).astype(np.int64)
    links = overlap * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    return _hung(links, rows, sides)


def _hung(links: np.ndarray, rows: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that reach a lesser one by links, each with the least; with two sides only links between them count."""
    if sides.any():
        links &= sides[rows][:, None] != sides[rows][None, :]
    np.fill_diagonal(links, True)
    least = np.arange(len(rows))
    while True:
        reached = np.where(links, least[None, :], len(rows)).min(axis=1)
        reached = reached[reached]
        if (reached == least).all():
            break
        least = reached
    hung = least != np.arange(len(rows))
    return rows[hung], rows[least[hung]]


def parity_sketch(grams: np.ndarray) -> bytes:
    """One bit per bucket: whether an odd number of grams falls into it.

    Two sketches differ in no more bits than the sets differ in grams. There are
    two to four buckets per gram; halves of a sketch combine into the next smaller one.
    """
    buckets = 1 << max(8, (2 * len(grams)).bit_length())
    return np.packbits((np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1).astype(bool)).tobytes()


def similar_sketches(sketches: list[bytes], sizes: np.ndarray, sides: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``linked_rows``, for pairs whose sketches leave room for a link."""
    width = min(map(len, sketches))
    bits = np.empty((len(sketches), 8 * width), np.float32)
    for row, sketch in enumerate(sketches):
        bits[row] = np.unpackbits(np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, width), axis=0))
    ones = bits.sum(axis=1)
    differ = ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
    links = differ * (100 + percent) <= (100 - percent) * (sizes[:, None] + sizes[None, :])
    return _hung(links, np.arange(len(sketches)), sides)


def _overlaps(owner: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """Product of the incidence matrix with its transpose, as counts per pair of rows.

    Columns with few rows add their pairs one by one; columns with many rows
    are multiplied as dense strips.
    """
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    _, first, counts = np.unique(columns, return_index=True, return_counts=True)
    product = np.zeros(n * n, np.float32)
    common = max(2, min(64, n // 8))
    for count in np.unique(counts[counts <= common]):
        at = first[counts == count]
        step = max(1, PAIRS_AT_ONCE // int(count) ** 2)
        for k in range(0, len(at), step):
            members = owner[at[k : k + step, None] + np.arange(count)]
            cells = (members[:, :, None] * n + members[:, None, :]).ravel()
            product += np.bincount(cells, minlength=n * n)
    product = product.reshape(n, n)
    many = np.flatnonzero(counts > common)
    width = max(1, PAIRS_AT_ONCE // n)
    for k in range(0, len(many), width):
        strip = np.zeros((n, min(width, len(many) - k)), np.float32)
        for j, column in enumerate(many[k : k + width]):
            strip[owner[first[column] : first[column] + counts[column]], j] = 1
        product += strip @ strip.T
    return product


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word ``n``-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per document: its id (long), ``n_shingles`` (size of its set)
    and ``component_id`` (the smallest id reachable by links, itself included).
    Rows that share an id, or have none, are judged each alone. Null and empty texts, and texts of white
    space, have no n-grams and link with nothing. An empty table gives an empty
    result.

    Documents with equal sets count as one from the first aggregation on. After
    that the work grows with the number of different near copies in a cluster,
    split over blocks of at most ``BLOCK_ROWS`` documents and about ``BLOCK_GRAMS``
    n-grams on each side, so no cluster has to fit into one task.
    """
    spark = docs.sparkSession
    source, given = with_unique_ids(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")))

    def measured(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column("body")):
                sets = gram_sets(data, offsets, n)
                prints = [int(s.sum()).to_bytes(8) + int(mix(s + np.uint64(1)).sum()).to_bytes(8) for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array(map(parity_sketch, sets), pa.binary())], ["id", "n_shingles", "print", "sketch"])

    def keyed(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column("body")):
                sets = gram_sets(data, offsets, n)
                keys = [range_keys(s, percent) if len(s) else s for s in sets]
                ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False)[row : row + len(sets)], [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids, pa.int64())], ["key", "id"])

    folder = job_dir(spark, "near-duplicates")
    source.mapInArrow(measured, "id long, n_shingles long, print binary, sketch binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    same = sets.where("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min("id").alias("first"))
    joined = sets.join(same, ["n_shingles", "print"], "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first"))
    joined.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    keys = source.mapInArrow(keyed, "key long, id long")
    keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key").write.parquet(f"{folder}/keys")
    shared = spark.read.parquet(f"{folder}/keys")
    hubs = shared.groupBy("key").agg(F.min("id").alias("hub"))
    candidates = shared.join(hubs, "key").where("id > hub").select("id", "hub").distinct()
    first_of = [members.select(F.col("id").alias(name), F.col("first").alias(end)) for name, end in (("id", "a"), ("hub", "b"))]
    clusters = connected_components(candidates.join(first_of[0], "id").join(first_of[1], "hub").select("a", "b"))

    def likely(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, sketches = table.column("id").to_numpy(), table.column("sketch").to_pylist()
        found, least = similar_sketches(sketches, table.column("n_shingles").to_numpy(), table.column("side").to_numpy(), percent)
        return pa.table({"a": ids[found], "b": ids[least]})

    sketched = _blocks(clusters.join(members, F.col("node") == F.col("id")).select("id", "component", "n_shingles"), percent, SKETCH_GRAMS)
    pairs = sketched.join(sets.select("id", "n_shingles", "sketch"), "id").select("id", "n_shingles", "sketch", F.inline("blocks")).groupBy("block").applyInArrow(likely, "a long, b long")
    clusters = connected_components(pairs)

    blocks = _blocks(clusters.join(members, F.col("node") == F.col("id")).select("id", "component", "n_shingles"), percent, BLOCK_GRAMS)

    def with_grams(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column("body")):
                made = [s.tobytes() for s in gram_sets(data, offsets, n)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(made)), batch.column("blocks").slice(row, len(made)), pa.array(made, pa.binary())], ["id", "blocks", "grams"])

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in table.column("grams")]
        found, least = linked_rows(grams, table.column("side").to_numpy(), percent)
        return pa.table({"a": ids[found], "b": ids[least]})

    compared = (
        source.join(blocks, "id")
        .select("id", "body", "blocks")
        .mapInArrow(with_grams, "id long, blocks array<struct<block:string,side:int>>, grams binary")
        .select("id", "grams", F.inline("blocks"))
        .groupBy("block")
        .applyInArrow(links, "a long, b long")
    )
    found = connected_components(compared)
    grouped = members.join(found, F.col("first") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return with_given_ids(grouped, given, "id", "component_id").withColumnRenamed("id", id_col)


def _blocks(clusters: DataFrame, percent: int, most_grams: int) -> DataFrame:
    """The blocks of the product that each candidate takes part in, as ``(block, side)`` pairs.

    A small cluster is one block. In a large one each size class is dealt into
    parts, and each pair of parts in the same or neighbouring classes is a block.
    """
    bounds = F.array(*(F.lit(b) for b in size_classes(percent)))
    rows = clusters.withColumn("class", F.size(F.filter(bounds, lambda b: b <= F.col("n_shingles"))))
    grams, count = F.sum("n_shingles"), F.count("*")
    parts = F.greatest(F.ceil(grams / most_grams), F.ceil(count / BLOCK_ROWS))
    large = rows.groupBy("component").agg(parts.alias("all")).where("all > 1").select("component")
    split = rows.join(large, "component").groupBy("component", "class").agg(parts.cast("int").alias("parts"))
    shifted = [split.select("component", (F.col("class") + by).alias("class"), F.col("parts").alias(name)) for by, name in ((0, "same"), (-1, "above"), (1, "below"))]
    for other in shifted:
        rows = rows.join(other, ["component", "class"], "left")

    part = F.pmod(F.xxhash64("id"), F.col("same")).cast("int")

    def pairs(count_col: str, small_class, own_first):
        """Blocks with every part of one class; ``own_first`` says on which side this row stands."""
        numbers = F.when(F.col(count_col).isNull(), F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.coalesce(count_col, F.lit(1)) - 1))

        def block(j):
            first = own_first(j)
            small, large_ = F.when(first, part).otherwise(j), F.when(first, j).otherwise(part)
            return F.struct(F.concat_ws("/", "component", small_class, F.lit(count_col == "same"), small, large_).alias("block"), F.when(first, 0).otherwise(1).alias("side"))

        return F.transform(numbers, block)

    split_blocks = F.concat(
        pairs("same", F.col("class"), lambda j: part <= j), pairs("above", F.col("class"), lambda j: F.lit(True)), pairs("below", F.col("class") - 1, lambda j: F.lit(False))
    )
    whole = F.array(F.struct(F.col("component").cast("string").alias("block"), F.lit(0).alias("side")))
    return rows.select("id", F.when(F.col("same").isNull(), whole).otherwise(split_blocks).alias("blocks"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id left of each group of near copies, columns unchanged."""
    keyed, key = with_row_key(docs)
    kept = near_duplicates(keyed, n, percent, key).where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(kept, key, "left_semi").select(docs.columns)
