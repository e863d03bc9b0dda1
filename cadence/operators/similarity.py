"""Exact cosine search between query vectors and candidate vectors, with pruning.

``score = dot(x, y) / (|x| |y|)``, in double; a zero vector scores 0.

Candidates are dealt to cells: those nearest to the same pivot (one of some drawn
candidates), in a ring of similar angles around it, and of the same group. The
angle between a query and a pivot then bounds the angle between the query and
anything in a cell, so most cells are never scored:

1. Every query looks through the shard (see below) with its nearest cell. Its k-th
   best score there is a lower bound.
2. It then looks only into the cells that can hold a score reaching the bound, and
   takes only candidates that do. With ``min_score``, that is the bound from the start.
3. Spark ranks what is left: score rounded to 6 decimals descending, then
   candidate id ascending.

Neighbouring cells lie together in shards, and queries are dealt to blocks. Each shard
meets each block in one task. Shards and blocks grow with the tables up to a size that
fits a task, so that vectors are sent to a bounded number of tasks. Tasks score in
single precision and compute again in double what can reach the bound.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.storage import stored

log = logging.getLogger(__name__)

# Scores within this distance of the k-th best raw score may round to the
# same 6-decimal value and so are kept for the exact final ordering.
ROUND_BAND = 1.5e-6
# Bounds on angles are loosened by this much against rounding errors.
ANGLE_SLACK = 1e-6
RING = 0.2  # radians
MOST_PIVOTS = 8192
# Up to this many pairs, scoring all takes less time than finding out which to skip.
FEW_PAIRS = 5_000_000_000
# A block and a shard meet in one task. Both have at least these rows, more if there would
# be over MEETINGS tasks, and at most MOST_NUMBERS numbers in their vectors.
ROWS_PER_BLOCK, ROWS_PER_SHARD = 10_000, 10_000
MEETINGS = 64
MOST_NUMBERS = 4_000_000
# Stands for all groups. Spark takes long to hand rows with a null array to Python, so no array is null.
ANY = -(2**31)
# Numbers held at once: scores found, or angles between queries and cells.
CHUNK = 2_000_000
# Candidates scored at once, and scores, so that these stay in the processor's cache.
TILE, SCORES = 2_048, 500_000


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.sqrt((m * m).sum(axis=1))[:, None]
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)


def _units(column) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix of unit rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return _unit_rows(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)) if len(column) else np.zeros((0, 1))


def _angles(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ pivots.T, -1.0, 1.0))


def _rows_each(least: int, n: int, parts: int, width: int) -> int:
    return max(1, min(max(least, -(-n // parts)), max(least, MOST_NUMBERS // width)))


def _blocks_and_shards(n_asked: int, n: int) -> tuple[int, int]:
    """How many blocks and shards to make, so that few rows are sent.

    Every candidate goes to each block, and a query to about half of the shards."""
    blocks = min(MEETINGS, max(1, round(math.sqrt(MEETINGS / 2 * n_asked / max(1, n)))))
    return blocks, MEETINGS // blocks


def _neighbours_together(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The numbers ``at``, ordered by halving the points along their widest dimension."""
    if len(at) <= 2:
        return at
    at = at[np.argsort(points[at, points[at].var(axis=0).argmax()], kind="stable")]
    half = len(at) // 2
    return np.concatenate([_neighbours_together(points, at[:half]), _neighbours_together(points, at[half:])])


@dataclass(frozen=True)
class Cells:
    """What every task knows of the cells: one entry per cell, and the pivots."""

    pivots: np.ndarray
    pivot: np.ndarray
    nearest: np.ndarray  # least and greatest angle between the pivot and a candidate
    farthest: np.ndarray
    group: np.ndarray
    size: np.ndarray
    shard: np.ndarray  # the first of ``slices`` shards that hold the cell
    slices: np.ndarray

    def inside(self, shard: int) -> np.ndarray:
        """Cells with candidates in a shard."""
        return np.flatnonzero((self.shard <= shard) & (shard < self.shard + self.slices))

    def to_pivots(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Angles between queries and the pivots of some cells."""
        used, place = np.unique(self.pivot[cells], return_inverse=True)
        return _angles(x, self.pivots[used])[:, place]

    def allowed(self, groups: list, cells: np.ndarray) -> np.ndarray:
        """Which of the cells belong to the groups that each query allows."""
        kinds: dict[tuple, int] = {}
        number = [kinds.setdefault(tuple(own), len(kinds)) for own in groups]
        able = [np.full(len(cells), True) if ANY in own else np.isin(self.group[cells], [g for g in own if g is not None]) for own in kinds]
        return np.array(able).reshape(len(kinds), len(cells))[number]

    def reached(self, to_pivots: np.ndarray, cells: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Which of the cells can hold a candidate that reaches each query's floor."""
        # No candidate of a cell can be nearer to the query than this.
        least = np.maximum(self.nearest[cells] - to_pivots, to_pivots - self.farthest[cells])
        return least <= np.arccos(np.clip(floors - ROUND_BAND, -1.0, 1.0))[:, None] + ANGLE_SLACK


def _in_cells(candidates: DataFrame, pivots: np.ndarray, rows_per_shard: int) -> tuple[Cells, DataFrame]:
    """The cells of ``candidates`` (``_cid``, ``_x``, ``_group``), and these with ``_cell`` and ``_shard``."""
    id_kind = dict(candidates.dtypes)["_cid"]

    def place(batches):
        for batch in batches:
            near = _units(batch.column(1)) @ pivots.T
            pivot = near.argmax(axis=1)
            angle = np.arccos(np.clip(near[np.arange(len(pivot)), pivot], -1.0, 1.0))
            found = [pa.array(pivot.astype(np.int32)), pa.array((angle / RING).astype(np.int32)), pa.array(angle)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], ["_cid", "_x", "_group", "_pivot", "_ring", "_angle"])

    if len(pivots) > 1:
        placed = stored(candidates.mapInArrow(place, f"_cid {id_kind}, _x array<double>, _group int, _pivot int, _ring int, _angle double"), "placed-candidates")
        bounds = F.min("_angle"), F.max("_angle")
    else:
        placed = candidates.select("*", F.lit(0).alias("_pivot"), F.lit(0).alias("_ring"))
        bounds = F.lit(0.0), F.lit(math.pi)
    # A few rings and groups for each pivot: that many rows fit the driver.
    rows = placed.groupBy("_pivot", "_ring", "_group").agg(bounds[0].alias("a"), bounds[1].alias("b"), F.count("*").alias("n")).orderBy("_pivot", "_ring", "_group").collect()
    shards, slices, number, filled = [], [], 0, 0
    for row in rows:
        parts = -(-row["n"] // rows_per_shard)
        if filled and filled + row["n"] > rows_per_shard:
            number, filled = number + 1, 0
        shards.append(number)
        slices.append(parts)
        number, filled = (number + parts, 0) if parts > 1 else (number, filled + row["n"])
    columns = (np.array([row[c] for row in rows], kind) for c, kind in (("_pivot", int), ("a", float), ("b", float), ("_group", int), ("n", int)))
    numbers = [(row["_group"], row["_pivot"], row["_ring"], i, shards[i], slices[i]) for i, row in enumerate(rows)]
    table = candidates.sparkSession.createDataFrame(numbers, "_group int, _pivot int, _ring int, _cell int, _first int, _slices int")
    shard = F.col("_first") + F.pmod(F.xxhash64("_cid"), F.col("_slices")).cast("int")
    offered = placed.join(F.broadcast(table), ["_group", "_pivot", "_ring"]).select("_cid", "_x", "_cell", shard.alias("_shard"))
    return Cells(pivots, *columns, np.array(shards, int), np.array(slices, int)), offered


def _visits(asked: DataFrame, cells: Cells, first: bool) -> DataFrame:
    """A row for every query and ``_shard`` it looks into, with the number ``_n`` of candidates in the cells it can reach there.

    The ``first`` look goes to the shard with the nearest cell only."""
    every = np.arange(len(cells.pivot))

    def visit(batches):
        for whole in batches:
            for at in range(0, len(whole), max(1, CHUNK // max(1, len(every)))):
                batch = whole.slice(at, max(1, CHUNK // max(1, len(every))))
                able = cells.allowed(batch.column("_groups").to_pylist(), every)
                angles = cells.to_pivots(_units(batch.column("_x")), every)
                if first:
                    rows = np.flatnonzero(able.any(axis=1))
                    nearest = np.where(able, angles, np.inf)[rows].argmin(axis=1) if len(rows) else rows
                    shards, sizes = cells.shard[nearest], cells.size[nearest] // cells.slices[nearest]
                else:
                    floors = batch.column("_floor").fill_null(-1.0).to_numpy(zero_copy_only=False)
                    row, cell = np.nonzero(able & cells.reached(angles, every, floors))
                    parts = cells.slices[cell]
                    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    row, shard, size = np.repeat(row, parts), np.repeat(cells.shard[cell], parts) + part, np.repeat(cells.size[cell] // parts, parts)
                    # Cells are numbered along the shards, so those of one shard follow each other.
                    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0))
                    rows, shards = row[new], shard[new]
                    sizes = np.add.reduceat(size, new) if len(new) else new
                taken = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(shards, pa.int32()), pa.array(sizes, pa.int64())], [*batch.schema.names, "_shard", "_n"])

    return asked.mapInArrow(visit, f"{_columns(asked)}, _shard int, _n long")


def _columns(table: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in table.dtypes)


def best_of_rows(row: np.ndarray, at: np.ndarray, score: np.ndarray, ks: np.ndarray, by_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What may be among its row's top k, best first, and each row's k-th best score (-inf if it has fewer).

    Of equal scores only the k smallest ids can matter."""
    even = np.round(score, 12)
    order = np.lexsort((by_id[at], -even, row))
    row, at, score, even = row[order], at[order], score[order], even[order]
    place = np.arange(len(row))
    start = np.searchsorted(row, np.arange(len(ks) + 1))
    full = np.flatnonzero((np.diff(start) >= ks) & (ks > 0))
    lowest = np.full(len(ks), -np.inf)
    lowest[full] = even[start[full] + ks[full] - 1]
    first_equal = np.maximum.accumulate(np.where((np.diff(row, prepend=-1) != 0) | (np.diff(even, prepend=np.inf) != 0), place, 0))
    keep = (even >= lowest[row] - ROUND_BAND) & (place - first_equal < ks[row])
    return row[keep], at[keep], score[keep], lowest


def _score(q: np.ndarray, x: np.ndarray, starts: np.ndarray, reached: np.ndarray, ks: np.ndarray | None, floors: np.ndarray, skip_q: np.ndarray, skip_c: np.ndarray, by_id: np.ndarray):
    """Rows of ``q``, rows of ``x`` and their scores, where these reach the floor and, with ``ks``, may be among the top k.

    ``starts`` says where each cell begins in ``x``, ``reached`` which cells a query looks into.
    The pairs ``skip_q``, ``skip_c`` are left out; they are in the order of ``skip_c``."""
    floors, found, held = np.maximum(floors, -2.0), [], 0
    reached = np.ascontiguousarray(reached.T)
    rough_q, rough_x = q.astype(np.float32), x.astype(np.float32)
    # Scores in single precision are off by less than this.
    error = (q.shape[1] + 8) * 2.0**-24
    margin = error if ks is None else error + ROUND_BAND
    for number in np.flatnonzero(reached.any(axis=1)):
        here = np.flatnonzero(reached[number])
        for first in range(starts[number], starts[number + 1], TILE):
            last = min(first + TILE, starts[number + 1])
            out = slice(*np.searchsorted(skip_c, [first, last]))
            step = max(1, min(SCORES, CHUNK) // (last - first))
            for at in range(0, len(here), step):
                part = here[at : at + step]
                scores = rough_q[part] @ rough_x[first:last].T
                if out.start < out.stop:
                    place = np.minimum(np.searchsorted(part, skip_q[out]), len(part) - 1)
                    hit = part[place] == skip_q[out]
                    scores[place[hit], skip_c[out][hit] - first] = -np.inf
                hits = np.flatnonzero(scores >= (floors[part] - margin).astype(np.float32)[:, None])
                if not len(hits):
                    continue
                r, c = np.divmod(hits, last - first)
                if ks is not None:
                    many = np.flatnonzero(np.bincount(r, minlength=len(part)) > ks[part])
                    for k in np.unique(ks[part[many]]):
                        rows = many[ks[part[many]] == k]
                        lowest = np.partition(scores[rows], last - first - k, axis=1)[:, last - first - k] if k else np.inf
                        floors[part[rows]] = np.maximum(floors[part[rows]], lowest - error)
                    if len(many):
                        kept = scores[r, c] >= (floors[part] - margin)[r]
                        r, c = r[kept], c[kept]
                r, c = part[r], c + first
                found.append((r, c, np.clip(np.einsum("ij,ij->i", q[r], x[c]), -1.0, 1.0)))
                held += len(r)
                if ks is not None and held > CHUNK:
                    *best, lowest = best_of_rows(*map(np.concatenate, zip(*found)), ks, by_id)
                    found, held = [best], 0
                    floors = np.maximum(floors, lowest)
    r, c, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    if ks is not None:
        return best_of_rows(r, c, score, ks, by_id)
    kept = score >= floors[r]
    return r[kept], c[kept], score[kept], floors


def _search(visits: DataFrame, offered: DataFrame, skipped: DataFrame | None, cells: Cells, skip_self: bool, ranked: bool, first: bool) -> DataFrame:
    """Let the queries of ``visits`` meet the candidates ``offered`` in their shard; both have the number ``_blocks`` of the shard's blocks.

    ``skipped`` are pairs (``_qid``, ``_c``) with the same columns. The ``first`` look returns the queries with their ``_floor``, the
    other one the candidates found."""
    ctype = dict(offered.dtypes)["_cid"]
    block = F.pmod(F.xxhash64("_qid"), F.col("_blocks")).cast("int").alias("_block")
    rows = visits.select(*visits.columns, block, F.lit(None).cast(ctype).alias("_c"))
    if skipped is not None:
        empty = [F.array().cast(kind).alias(name) for name, kind in visits.dtypes if kind.startswith("array")]
        rows = rows.unionByName(skipped.select("_qid", "_shard", block, "_c", *empty), allowMissingColumns=True)
    met = offered.select("_cid", "_x", "_cell", "_shard", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    queries = visits.select("_qid", "_x", "_k", "_enough", "_groups", "_floor")
    names = queries.columns if first else ["_qid", "_cid", "score", "_k"]
    schema = _columns(queries) if first else f"_qid {dict(visits.dtypes)['_qid']}, _cid {ctype}, score double, _k int"

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        skips, own = wanted.filter(pc.is_valid(wanted["_c"])), wanted.filter(pc.is_null(wanted["_c"]))
        if not len(candidates) or not len(own):
            return own.select(names) if first else pa.Table.from_arrays([own["_qid"].slice(0, 0), candidates["_cid"].slice(0, 0), pa.array([], pa.float64()), own["_k"].slice(0, 0)], names)
        shard = candidates["_shard"][0].as_py()
        candidates = candidates.select(["_cell", "_cid", "_x"]).sort_by([("_cell", "ascending"), ("_cid", "ascending")])
        ids, x = candidates["_cid"].combine_chunks(), _units(candidates["_x"])
        by_id = np.empty(len(ids), np.int64)
        by_id[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        inside = cells.inside(shard)
        starts = np.searchsorted(candidates["_cell"].to_numpy(), np.append(inside, len(cells.pivot)))
        size = np.diff(starts)
        out_q, out_c = skips["_qid"], skips["_c"]
        if skip_self:
            out_q, out_c = (pa.chunked_array([*side.chunks, *own["_qid"].chunks]) for side in (out_q, out_c))
        skip_q = pc.index_in(out_q, own["_qid"].combine_chunks()).fill_null(-1).to_numpy()
        skip_c = pc.index_in(out_c, ids).fill_null(-1).to_numpy()
        order = np.argsort(skip_c, kind="stable")
        order = order[(skip_c[order] >= 0) & (skip_q[order] >= 0)]
        skip_q, skip_c = skip_q[order].astype(np.int64), skip_c[order].astype(np.int64)
        tables = []
        at_once = max(1, CHUNK // len(inside))
        for at in range(0, len(own), at_once):
            asking = own.slice(at, at_once)
            q, ks = _units(asking["_x"]), asking["_k"].to_numpy().astype(np.int64)
            floors = asking["_floor"].fill_null(-np.inf).to_numpy()
            able, angles = cells.allowed(asking["_groups"].to_pylist(), inside), cells.to_pivots(q, inside)
            here = (skip_q >= at) & (skip_q < at + len(asking))
            rest = skip_q[here] - at, skip_c[here], by_id
            if first:
                # The nearest cells that hold enough candidates tell which others are worth a look.
                near = np.argsort(np.where(able, angles, np.inf), axis=1, kind="stable")
                sizes = np.take_along_axis(able * size, near, axis=1)
                reached = np.zeros_like(able)
                np.put_along_axis(reached, near, np.cumsum(sizes, axis=1) - sizes < asking["_enough"].to_numpy()[:, None], axis=1)
                floors = _score(q, x, starts, able & reached, ks, floors, *rest)[3]
            r, c, score, lowest = _score(q, x, starts, able & cells.reached(angles, inside, floors), ks if ranked else None, floors, *rest)
            if first:
                floor = pa.array(lowest, mask=~np.isfinite(lowest))
                tables.append(asking.select(names[:-1]).append_column("_floor", floor))
            else:
                tables.append(pa.Table.from_arrays([asking["_qid"].take(pa.array(r)), candidates["_cid"].take(pa.array(c)), pa.array(score), asking["_k"].take(pa.array(r))], names))
        return pa.concat_tables(tables)

    return met.groupBy("_shard", "_block").cogroup(rows.groupBy("_shard", "_block")).applyInArrow(search, schema)


class Candidates:
    """Candidates made ready to be searched: counted and dealt to cells once, for any number of searches.

    ``rows`` are read more than once, so rows that take long to compute should be stored before."""

    def __init__(self, rows: DataFrame, vec_cols, cand_id: str, cand_group: str | None = None):
        group = F.lit(0) if cand_group is None else F.coalesce(F.col(cand_group), F.lit(-1))
        self.rows = rows.select(F.col(cand_id).alias("_cid"), _vector(vec_cols), group.cast("int").alias("_group"))
        self.n, self.width, self.dealt = self.rows.count(), len(vec_cols), {}

    def in_cells(self, prune: bool, shards: int) -> tuple[Cells, DataFrame]:
        """The cells, one per group unless they are to ``prune`` the search, and the candidates in them.

        Later searches use the ``shards`` of the first."""
        if prune not in self.dealt:
            drawn = min(MOST_PIVOTS, math.ceil(math.sqrt(self.n))) if prune else 0
            pivots = [row["_x"] for row in self.rows.orderBy(F.xxhash64("_cid"), "_cid").limit(drawn).collect()] if drawn else [[1.0] + [0.0] * (self.width - 1)]
            pivots = _unit_rows(np.array(pivots, np.float64))
            pivots = pivots[_neighbours_together(pivots, np.arange(len(pivots)))]
            self.dealt[prune] = _in_cells(self.rows, pivots, _rows_each(ROWS_PER_SHARD, self.n, shards, self.width))
        return self.dealt[prune]


def _vector(columns) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns]).alias("_x")


def top_k_cosine(
    queries: DataFrame,
    candidates: DataFrame | Candidates,
    k,
    vec_cols,
    query_id: str,
    cand_id: str,
    exclude: DataFrame | None = None,
    skip_self: bool = False,
    query_groups: str | None = None,
    cand_group: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Top-k candidates per query by cosine of the ``vec_cols`` vectors.

    ``queries``: ``query_id``, the vector columns, optionally an allowed-group
    array column ``query_groups`` and a per-query length column when ``k`` is
    a column name. ``candidates``: ``cand_id``, the vector columns,
    optionally the int group column ``cand_group``; or ``Candidates`` made of
    such a table, if it is searched several times. Never returned: the pairs
    ``(_q, _c)`` in ``exclude`` or, with ``skip_self``, a query's own id.
    Returns ``(query_id, rank, cand_id, score)`` with rank from 1 by score
    rounded to 6 decimals descending, then candidate id ascending. Shorter
    lists are never padded.

    With ``min_score``, ranking is skipped and every other pair with a score at
    least ``min_score`` is returned as ``(query_id, cand_id, score)``.
    """
    ranked = min_score is None
    wanted = (F.col(k) if isinstance(k, str) else F.lit(k)).cast("int")
    every = F.array(F.lit(ANY))
    groups = every if query_groups is None else F.coalesce(F.col(query_groups).cast("array<int>"), every)
    asked = stored(queries.select(F.col(query_id).alias("_qid"), _vector(vec_cols), wanted.alias("_k"), groups.alias("_groups")).where((F.col("_k") > 0) | F.lit(not ranked)), "query-vectors")
    known = candidates if isinstance(candidates, Candidates) else Candidates(candidates, vec_cols, cand_id, cand_group)

    n_asked = asked.count()
    pairs = n_asked * known.n
    prune = pairs > FEW_PAIRS
    n_blocks, n_shards = _blocks_and_shards(n_asked, known.n)
    cells, offered = known.in_cells(prune, n_shards)
    rows_per_block = _rows_each(ROWS_PER_BLOCK, n_asked, n_blocks, len(vec_cols))

    skipped, enough = None, F.col("_k") + F.lit(int(skip_self))
    if exclude is not None:
        pairs_out = exclude.select(F.col("_q").alias("_qid"), F.col("_c").alias("_cid")).join(asked.select("_qid"), "_qid", "left_semi")
        skipped = pairs_out.join(offered.select("_cid", "_shard"), "_cid").withColumnRenamed("_cid", "_c")
        if prune:
            skipped = stored(skipped, "skipped-pairs")
            asked = asked.join(skipped.groupBy("_qid").agg(F.count("*").alias("_out")), "_qid", "left")
            enough = enough + F.coalesce("_out", F.lit(0))
    asked = asked.select("_qid", "_x", "_k", enough.cast("long").alias("_enough"), "_groups", F.lit(min_score).cast("double").alias("_floor"))

    scored = []
    if prune and ranked:
        first = stored(_visits(asked, cells, first=True), "first-visits")
        scored.append(first)
        # One row per shard.
        blocks = F.broadcast(first.groupBy("_shard").agg(F.ceil(F.count("*") / F.lit(rows_per_block)).cast("int").alias("_blocks")))
        out = None if skipped is None else skipped.join(blocks, "_shard")
        asked = stored(_search(first.join(blocks, "_shard"), offered.join(blocks, "_shard"), out, cells, skip_self, ranked, first=True), "query-floors")
    visits = _visits(asked, cells, first=False)
    scored.append(visits)
    blocks = F.lit(max(1, -(-n_asked // rows_per_block))).alias("_blocks")
    out = None if skipped is None else skipped.select("*", blocks)
    found = _search(visits.select("*", blocks), offered.select("*", blocks), out, cells, skip_self, ranked, first=False)
    if prune and log.isEnabledFor(logging.INFO):
        n_scored = sum(looks.agg(F.sum("_n")).first()[0] or 0 for looks in scored)
        log.info("cosine search: %.1f %% of %d pairs scored", 100 * n_scored / pairs, pairs)

    if not ranked:
        return found.select(F.col("_qid").alias(query_id), F.col("_cid").alias(cand_id), "score")
    order = Window.partitionBy("_qid").orderBy(F.round("score", 6).desc(), F.col("_cid").asc())
    best = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.col("_k"))
    return best.select(F.col("_qid").alias(query_id), "rank", F.col("_cid").alias(cand_id), "score")


def cosine_expr(x_cols, y_cols):
    """Spark expression for the cosine of two vectors given as columns; a
    zero vector scores 0."""
    dot = None
    nx = None
    ny = None
    for a, b in zip(x_cols, y_cols):
        dot = a * b if dot is None else dot + a * b
        nx = a * a if nx is None else nx + a * a
        ny = b * b if ny is None else ny + b * b
    denom = F.sqrt(nx) * F.sqrt(ny)
    return F.when(denom > 0, dot / denom).otherwise(F.lit(0.0))
