"""Repeated substrings, found by external induced sorting of suffixes.

A byte is removed if a string of ``length`` bytes covers it that also starts
earlier, in the same document or in one before it.

The corpus is first cut into contexts: runs of string starts whose strings share
their least short gram. Equal strings have equal grams, so they fall under the
same gram, and only grams that occur twice matter. Of equal contexts all but the
first are repeats as a whole. What is left, different contexts around one gram, is
sorted: tasks take shards of contexts and put their suffixes in order by
induction, and neighbours in that order with a common prefix of ``length`` bytes are
equal strings.

A gram with more text around it than a shard holds is not sorted in one task.
Its strings are hashed one by one instead, and the earliest start of each is an
aggregate that combines before the shuffle.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.row_keys import with_given_ids, with_unique_ids
from cadence.llm.text_arrays import mix, utf8_slices, word_hashes
from cadence.storage import job_dir, stored

GRAM_BYTES = 24
PIECE_BYTES = 1 << 20
POSITION_BITS = np.uint64(21)
SHARD_BYTES = 1 << 22
#: Suffixes beyond this wait on disk. A full shard's queues hold about twice its text.
QUEUE_BYTES = 1 << 22


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; the end is padded."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data), 8), (1, 1)).copy().view(np.uint64).ravel()


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the string starts of each row into runs that share their least gram.

    Returns gram hash, context hash, row, first start within the row and number of starts.
    """
    found = []
    for at in range(0, max(1, len(data) - length + 1), PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES + length - 1]
        if len(piece) < length:
            break
        words = _words(piece)
        grams = mix(mix(mix(words[: len(words) - 16]) + words[8:-8]) + words[16:])[: len(piece) - GRAM_BYTES + 1]
        width = length - GRAM_BYTES + 1
        marked = (grams >> POSITION_BITS << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.concatenate((marked, np.full(-len(marked) % width, 2**64 - 1, np.uint64))).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.arange(len(piece) - length + 1)
        least = (np.minimum(behind[starts], ahead[starts + width - 1]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        rows = np.searchsorted(offsets, starts + at, "right") - 1
        inside = starts + at + length <= offsets[rows + 1]
        starts, least, rows = starts[inside], least[inside], rows[inside]
        if len(starts):
            first = np.flatnonzero(np.concatenate(([True], (np.diff(least) != 0) | (np.diff(rows) != 0))))
            counts = np.diff(np.append(first, len(starts)))
            begin = starts[first]
            found.append((grams[least[first]], word_hashes(piece, begin, begin + counts + length - 1), rows[first], begin + at - offsets[rows[first]], counts))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, int, int, int))


class Queues:
    """First-in-first-out queues of suffixes, one per first byte, that spill to disk.

    The byte is the priority and the order of arrival decides within it, so
    taking the queues in turn is taking from one external priority queue.
    """

    def __init__(self, file):
        self.parts: dict[int, deque] = defaultdict(deque)
        self.file, self.held = file, 0

    def push(self, symbols: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, suffixes = symbols[order], suffixes[order]
        cuts = [0, *(np.flatnonzero(np.diff(symbols)) + 1), len(symbols)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                part = suffixes[begin:end]
                if self.held + part.nbytes > QUEUE_BYTES:
                    at = self.file.seek(0, 2)
                    self.file.write(part.tobytes())
                    part = (at, part.nbytes)
                else:
                    self.held += part.nbytes
                self.parts[int(symbols[begin])].append(part)

    def take(self, symbol: int) -> Iterator[np.ndarray]:
        """The queue's suffixes, those pushed meanwhile included."""
        queue = self.parts[symbol]
        while queue:
            part = queue.popleft()
            if isinstance(part, tuple):
                self.file.seek(part[0])
                yield np.frombuffer(self.file.read(part[1]), np.int64)
            else:
                self.held -= part.nbytes
                yield part


def _induced(text: np.ndarray, rising: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """All suffixes but the separators' in order, given the sampled ones in order.

    Falling suffixes follow from the smaller suffixes after them, in ascending
    order; rising ones then follow from the larger ones, in descending order.
    """
    firsts = text[sample]
    grouped = sample[np.argsort(firsts, kind="stable")]
    bounds = np.searchsorted(np.sort(firsts), np.arange(257))
    with tempfile.TemporaryFile() as file:
        falling, up = [[] for _ in range(256)], Queues(file)
        for symbol in range(256):
            for part in chain(up.take(symbol), [None]):
                if part is None:
                    part = grouped[bounds[symbol] : bounds[symbol + 1]]
                else:
                    falling[symbol].append(part)
                before = part[part > 0] - 1
                before = before[~rising[before]]
                up.push(text[before], before)
        ordered, down = [], Queues(file)
        for symbol in range(255, 0, -1):
            for part in down.take(symbol):
                ordered.append(part)
                before = part[part > 0] - 1
                before = before[rising[before]]
                down.push(text[before], before)
            for part in reversed(falling[symbol]):
                part = part[::-1]
                ordered.append(part)
                before = part[part > 0] - 1
                before = before[rising[before]]
                down.push(text[before], before)
    return np.concatenate(ordered)[::-1] if ordered else np.zeros(0, np.int64)


def sorted_suffixes(text: np.ndarray, deepest: int) -> np.ndarray:
    """Suffixes of ``text`` in order, compared up to the separator (byte 0) that ends each part.

    ``text`` ends with a separator, and no part is longer than ``deepest``. The
    sample is every suffix that rises after a fall. A first induction sorts and
    names the stretches between sampled suffixes; ranks over runs of names, doubled until
    they span a part, put the sample in order; a second induction does the rest.
    """
    change = np.append(text[1:] != text[:-1], True)
    after = np.minimum.accumulate(np.where(change, np.arange(len(text)), len(text))[::-1])[::-1]
    rising = np.append(text, 255)[after + 1] > text
    sample = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(sample):
        return _induced(text, rising, np.array([len(text) - 1]))
    ends = np.append(sample[1:] + 1, len(text))
    stretches = word_hashes(text, sample, ends)
    is_sample = np.zeros(len(text), bool)
    is_sample[sample] = True
    order = _induced(text, rising, sample)
    order = order[is_sample[order]]
    place = np.searchsorted(sample, order)
    names = np.zeros(len(sample), np.int64)  # separators keep the least name
    names[place] = np.cumsum(np.concatenate(([True], stretches[place][1:] != stretches[place][:-1]))) if len(place) else 0
    span = 1
    while span < deepest and names.max() < len(sample):
        following = np.concatenate((names[span:], np.zeros(min(span, len(names)), np.int64)))[: len(names)]
        names = np.unique(names * (len(sample) + 1) + following, return_inverse=True)[1]
        span *= 2
    return _induced(text, rising, sample[np.argsort(names, kind="stable")])


def repeated_starts(parts: list[bytes], counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Part and offset of every string of ``length`` bytes that also starts earlier.

    Of each part the first ``counts`` starts are looked at. Parts come in the order that decides what is earlier.
    """
    text = np.frombuffer(b"\xff".join([*parts, b""]), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255, which becomes 0 here
    sizes = np.array([len(part) + 1 for part in parts])
    begins = np.cumsum(sizes) - sizes
    looked = np.zeros(len(text) + 1, np.int8)
    np.add.at(looked, begins, 1)
    np.add.at(looked, begins + counts, -1)
    order = sorted_suffixes(text, int(sizes.max()))
    order = order[np.cumsum(looked[:-1], dtype=np.int8)[order] > 0]
    words = _words(text)
    same = np.ones(max(0, len(order) - 1), bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        own = words[order + at]
        same &= own[1:] == own[:-1]
    groups = np.flatnonzero(np.concatenate(([True], ~same)))[: len(order)]
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order)))) if len(order) else order
    found = np.sort(order[order != earliest])
    part = np.searchsorted(begins, found, "right") - 1
    return part, found - begins[part]


def drop_repeated_substrings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Texts count as UTF-8 bytes; earlier means a smaller id, or an earlier start in
    the same document. All strings are judged on the input. Returns the id (long),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes left
    (binary: a cut may fall inside a character). Rows that share an id are
    judged one after the other, and rows without one come last. A null text counts as empty; an empty table gives an empty result. ``length`` must be 32 at least.
    """
    if length < GRAM_BYTES + 8:
        raise ValueError(f"length must be at least {GRAM_BYTES + 8}")
    spark = docs.sparkSession
    # the condition makes both joins below read one and the same shuffle of the texts
    rows, given = with_unique_ids(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")))
    source = rows.where("id is not null")

    def cut(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column("body")):
                gram, context, rows, start, count = contexts(data, offsets, length)
                ids = batch.column("id").to_numpy(zero_copy_only=False)[row + rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(context.view(np.int64)), pa.array(ids, pa.int64()), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["gram", "context", "id", "start", "count"],
                )

    runs = source.mapInArrow(cut, "gram long, context long, id long, start int, count int")
    path = job_dir(spark, "repeated-grams")
    runs.join(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "gram").write.parquet(path)
    shared = spark.read.parquet(path)

    context = ["gram", "context", "count"]
    firsts = shared.groupBy(context).agg(F.min(F.struct("id", "start")).alias("first"))
    later = shared.join(firsts, context).where(F.struct("id", "start") != F.col("first"))
    whole = later.select("id", F.col("start").alias("begin"), (F.col("start") + F.col("count") + length - 1).alias("end"))

    mixed = firsts.groupBy("gram").agg(F.count("*").alias("n"), F.sum(F.col("count") + length).alias("bytes")).where("n > 1")
    large = mixed.where(F.col("bytes") > SHARD_BYTES)

    def wanted_of(grams: DataFrame) -> DataFrame:
        """The different contexts of ``grams``, by the document that each is read from."""
        return firsts.join(grams.select("gram"), "gram").groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct("gram", F.col("first.start").alias("start"), "count")).alias("wanted"))

    def strings(batches):
        for batch in batches:
            for at in range(len(batch)):
                data, found = np.frombuffer(batch.column("body")[at].as_buffer(), np.uint8), batch.column("wanted")[at].values
                count = found.field("count").to_numpy()
                start = np.concatenate([np.arange(s, s + n) for s, n in zip(found.field("start").to_numpy(), count)])
                order = np.argsort(start)
                start, grams = start[order], np.repeat(found.field("gram").to_numpy(), count)[order]
                hashes = word_hashes(data, start, start + length).view(np.int64)
                ids = np.full(len(start), batch.column("id")[at].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(hashes), pa.array(ids), pa.array(start.astype(np.int32))], ["gram", "string", "id", "start"])

    if not large.isEmpty():
        single = stored(source.join(wanted_of(large), "id").select("id", "body", "wanted").mapInArrow(strings, "gram long, string long, id long, start int"), "frequent-strings")
        earliest = single.groupBy("gram", "string").agg(F.min(F.struct("id", "start")).alias("first"))
        again = single.join(earliest, ["gram", "string"]).where(F.struct("id", "start") != F.col("first"))
        whole = whole.unionByName(again.select("id", F.col("start").alias("begin"), (F.col("start") + length).alias("end")))
    wanted = wanted_of(mixed.where(F.col("bytes") <= SHARD_BYTES))

    def fetch(batches):
        for batch in batches:
            for at in range(len(batch)):
                text, found = batch.column("body")[at].as_buffer(), batch.column("wanted")[at].values
                start, count = found.field("start").to_numpy(), found.field("count").to_numpy()
                parts = [text[s : s + n + length - 1].to_pybytes() for s, n in zip(start.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [found.field("gram"), pa.array(np.full(len(parts), batch.column("id")[at].as_py())), found.field("start"), found.field("count"), pa.array(parts, pa.binary())],
                    ["gram", "id", "start", "count", "part"],
                )

    def shards(batches) -> Iterator[pa.Table]:
        """Tables of about ``SHARD_BYTES`` that never part the contexts of a gram."""
        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += batch.nbytes
            if size > SHARD_BYTES:
                table = pa.Table.from_batches(held)
                grams = table.column("gram").to_numpy()
                cut_at = int(np.searchsorted(grams, grams[-1]))
                if cut_at:
                    yield table.slice(0, cut_at)
                    held = table.slice(cut_at).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield pa.Table.from_batches(held)

    def search(batches):
        for shard in shards(batches):
            shard = shard.sort_by([("id", "ascending"), ("start", "ascending")])
            part, offset = repeated_starts([p.as_py() for p in shard.column("part")], shard.column("count").to_numpy(), length)
            fresh = np.flatnonzero(np.concatenate(([True], (np.diff(part) != 0) | (np.diff(offset) != 1))))[: len(part)]
            last = np.append(fresh[1:], len(part))[: len(fresh)] - 1
            begin = shard.column("start").to_numpy()[part[fresh]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.column("id").to_numpy()[part[fresh]]), pa.array((begin + offset[fresh]).astype(np.int32)), pa.array((begin + offset[last] + length).astype(np.int32))],
                ["id", "begin", "end"],
            )

    parts = source.join(wanted, "id").select("id", "body", "wanted").mapInArrow(fetch, "gram long, id long, start int, count int, part binary")
    found = parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(search, "id long, begin int, end int")
    spans = whole.unionByName(found).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def keep(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = []
                for text, found in zip(batch.column("body")[at : at + 64], batch.column("spans")[at : at + 64]):
                    data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                    cover = np.zeros(len(data) + 1, np.int64)
                    if found.is_valid:
                        np.add.at(cover, found.values.field("begin").to_numpy(), 1)
                        np.add.at(cover, found.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    rows.append((len(data), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(data) else 0, data[~gone].tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(rows)), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = source.join(spans, "id", "left").select("id", "body", "spans").mapInArrow(keep, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return with_given_ids(left, given, "id").withColumnRenamed("id", id_col)
