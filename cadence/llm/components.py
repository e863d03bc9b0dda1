"""Connected components of a large graph, by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, on the
least node it sees. The number of rounds grows with the logarithm of the
longest path. No node's neighbours meet in one task: minima combine before the
shuffle, and adaptive execution can split the joins on a node with many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.storage import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, long).

    ``component`` is the least node reachable. Repeated links, links in both
    directions and links of a node to itself are allowed; nodes that only link
    to themselves are left out. Every round is written to the shared checkpoint
    folder, so a lost executor costs at most one round.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")
    edges = _stored(_oriented(links), f"{folder}/0")
    state, step = _state(edges), 0
    while True:
        step += 1
        edges = _stored(_small_star(_large_star(edges)), f"{folder}/{step}")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _stored(edges: DataFrame, path: str) -> DataFrame:
    edges.write.parquet(path)
    return edges.sparkSession.read.schema("a long, b long").parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a")
    hung = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
