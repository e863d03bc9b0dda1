"""Exact counting of item pairs that share many baskets.

A pair can only reach ``min_support`` baskets when each of its items does
(the Apriori bound), so items below the threshold are dropped first. That
removes most of the long tail before any pair is formed.

The first items of the pairs are dealt to groups, the second ones to parts, by a hash.
Each group meets each part in one task, which therefore sees every basket that two of
its items share: it counts its pairs to the end, and only rows of the baskets are
shuffled, never pairs. A huge basket or an item in most baskets is split like the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.similarity import best_of_rows
from cadence.storage import stored

# Groups and parts get more numerous from this many rows, to keep what a task holds bounded.
MOST_ROWS = 4_000_000
TASKS = 128
# Pairs held at once.
CHUNK = 4_000_000


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _counts(firsts: np.ndarray, starts: np.ndarray, sizes: np.ndarray, items: np.ndarray, n_items: int, least: int):
    """Pairs of ``firsts`` and ``items`` that meet ``least`` times, with their number.

    Row i says that the first item ``firsts[i]`` (ascending) meets ``sizes[i]`` items from ``starts[i]`` on."""
    ends = np.cumsum(sizes)
    bounds = np.append(np.flatnonzero(np.diff(firsts, prepend=-1)), len(firsts))
    at = 0
    while at < len(bounds) - 1:
        low = bounds[at]
        before = ends[low] - sizes[low]
        # As many whole first items as fit, at least one.
        after = max(at + 1, int(np.searchsorted(ends[bounds[1:] - 1], before + CHUNK, side="right")))
        high = bounds[after]
        if ends[high - 1] - before > CHUNK:  # a single item in very many baskets
            total = np.zeros(n_items, np.int64)
            for part in np.array_split(np.arange(low, high), -(-(ends[high - 1] - before) // CHUNK)):
                total += np.bincount(items[_ranges(starts[part], sizes[part])], minlength=n_items)
            found = np.flatnonzero(total >= least)
            yield np.full(len(found), firsts[low]), found, total[found]
        else:
            part = slice(low, high)
            keys = np.sort(np.repeat(firsts[part] * n_items, sizes[part]) + items[_ranges(starts[part], sizes[part])])
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            number = np.diff(np.append(new, len(keys)))
            keys, number = keys[new][number >= least], number[number >= least]
            yield keys // n_items, keys % n_items, number
        at = after


def _shared_baskets(firsts: DataFrame, seconds: DataFrame, least: int, ordered: bool, block: int, most: int | None = None) -> DataFrame:
    """``item_a`` of ``firsts``, ``item_b`` of ``seconds`` and how many baskets hold both, if at least ``least``.

    Both have distinct rows (``_b``, ``_i``) and the number ``_n`` of baskets with the item.
    Pairs are ``ordered`` (a < b) or only differ. With ``most``, only pairs are returned that may be
    among that many of their first item with the highest ``n_baskets / sqrt(n_a * n_b)``.
    Small tables are split into tasks of ``block`` rows."""
    n_firsts, n_seconds = firsts.count(), seconds.count()
    parts = max(1, math.ceil(n_seconds / MOST_ROWS))
    groups = max(math.ceil(n_firsts / MOST_ROWS), min(math.ceil(TASKS / parts), math.ceil(n_seconds / block)), 1)
    kind = dict(firsts.dtypes)["_i"]
    dealt = firsts.select("_b", "_i", "_n", F.pmod(F.xxhash64("_i"), F.lit(groups)).cast("int").alias("_group"))
    # A basket's rows go only to the groups that have an item in it.
    wanted = dealt.groupBy("_b").agg(F.collect_set("_group").alias("_groups"))
    right = seconds.join(wanted, "_b").select("_b", "_i", "_n", F.explode("_groups").alias("_group"), F.pmod(F.xxhash64("_i", F.lit(1)), F.lit(parts)).cast("int").alias("_part"))
    left = dealt.select("_b", "_i", "_n", "_group", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))

    def count(mine: pa.Table, others: pa.Table) -> pa.Table:
        a, b = (side["_i"].combine_chunks().dictionary_encode() for side in (mine, others))
        baskets = others["_b"].combine_chunks().dictionary_encode()
        number = baskets.indices.to_numpy().astype(np.int64)
        order = np.argsort(number, kind="stable")
        start = np.searchsorted(number[order], np.arange(len(baskets.dictionary) + 1))
        items = b.indices.to_numpy().astype(np.int64)[order]
        at = pc.index_in(mine["_b"].combine_chunks(), baskets.dictionary).fill_null(-1).to_numpy()
        first = a.indices.to_numpy().astype(np.int64)
        order = np.argsort(first, kind="stable")
        order = order[at[order] >= 0]
        first, at = first[order], at[order]
        n_a, n_b = np.zeros(len(a.dictionary)), np.zeros(len(b.dictionary))
        n_a[a.indices.to_numpy()], n_b[b.indices.to_numpy()] = mine["_n"].to_numpy(), others["_n"].to_numpy()
        same = pc.index_in(a.dictionary, b.dictionary).fill_null(-1).to_numpy()
        by_id = np.argsort(pc.sort_indices(b.dictionary).to_numpy())
        found = [pa.table({"item_a": a.dictionary.slice(0, 0), "item_b": b.dictionary.slice(0, 0), "n_baskets": pa.array([], pa.int64())})]
        for x, y, n in _counts(first, start[at], start[at + 1] - start[at], items, max(1, len(b.dictionary)), least):
            other = y != same[x]
            x, y, n = x[other], y[other], n[other]
            if most is not None and len(x):
                low = x[0]  # x ascends
                ks = np.full(x[-1] - low + 1, most)
                order = np.arange(len(x))
                x_, order, _, _ = best_of_rows(x - low, order, n / np.sqrt(n_a[x] * n_b[y]), ks, by_id[y])
                x, y, n = x_ + low, y[order], n[order]
            pairs = pa.table({"item_a": a.dictionary.take(pa.array(x)), "item_b": b.dictionary.take(pa.array(y)), "n_baskets": pa.array(n, pa.int64())})
            found.append(pairs.filter(pc.less(pairs["item_a"], pairs["item_b"])) if ordered else pairs)
        return pa.concat_tables(found)

    met = left.groupBy("_group", "_part").cogroup(right.groupBy("_group", "_part"))
    return met.applyInArrow(count, f"item_a {kind}, item_b {kind}, n_baskets long")


def _with_support(baskets: DataFrame, basket_col: str, item_col: str, least: int) -> DataFrame:
    """Rows (``_b``, ``_i``) of items in at least ``least`` baskets, with that number as ``_n``."""
    rows = baskets.select(F.col(basket_col).alias("_b"), F.col(item_col).alias("_i"))
    rows = stored(rows.where(F.col("_b").isNotNull() & F.col("_i").isNotNull()), "basket-items")
    support = rows.groupBy("_i").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    return stored(rows.join(support, "_i").select("_b", "_i", "_n"), "frequent-items")


def frequent_pairs(baskets: DataFrame, basket_col: str, item_col: str, min_support: int, block: int = 50_000) -> DataFrame:
    """``(item_a, item_b, n_baskets)`` with ``item_a < item_b`` for every pair
    held together by at least ``min_support`` baskets. ``baskets`` holds
    distinct (basket, item) rows."""
    kept = _with_support(baskets.select(basket_col, item_col).distinct(), basket_col, item_col, min_support)
    again = kept.select(*[F.col(c).alias(c) for c in kept.columns])
    return _shared_baskets(kept, again, min_support, ordered=True, block=block)


def pairs_with(baskets: DataFrame, items: DataFrame, basket_col: str, item_col: str, least: int = 1, most: int | None = None, block: int = 50_000) -> DataFrame:
    """``(item_a, item_b, n_baskets)`` for every ``item_a`` in ``items`` and each other item it
    shares at least ``least`` baskets with. ``baskets`` holds distinct (basket, item) rows.

    With ``most``, pairs are left out that can't be among that many of ``item_a`` with the
    highest ``n_baskets / sqrt(n_a * n_b)``, rounded to 6 decimals, then the smallest ``item_b``."""
    rows = _with_support(baskets, basket_col, item_col, least)
    asked = rows.join(items.select(F.col(item_col).alias("_i")).distinct(), "_i", "left_semi").select(*rows.columns)
    return _shared_baskets(stored(asked, "asked-items"), rows, least, ordered=False, block=block, most=most)
