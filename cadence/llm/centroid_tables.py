"""K-means on whole-number vectors, with distances read from lookup tables.

A component takes few different values once it is a whole number. Every block of
vectors therefore lists the values that occur in each dimension, and each vector
holds their places in that list. A round squares the difference between every
listed value and every centroid once; a distance is then a sum of table entries.
All arithmetic is on whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.storage import stored

BLOCK_ROWS = 1 << 14
#: Components up to this size keep squared distances of 64 dimensions within 64 bits.
LARGEST = 1 << 27


def complete_vectors(table: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has ``dimensions`` finite numbers."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = table.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size("vector") == dimensions) & finite)


def _whole(x: np.ndarray, scale: int) -> np.ndarray:
    x = np.floor(scale * x)
    if x.size and np.abs(x).max() > LARGEST:
        raise ValueError(f"a vector component times {scale} exceeds {LARGEST}")
    return x.astype(np.int64)


def coded_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors in blocks: per dimension the whole numbers that occur, and each vector's places among them.

    A component x becomes ``floor(scale * x)``. ``vectors`` comes from ``complete_vectors``.
    """

    def code(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                columns = _whole(part.column(1).flatten().to_numpy().reshape(-1, dimensions).T, scale)
                listed, places = zip(*(np.unique(column, return_inverse=True) for column in columns))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                        pa.array([np.array([len(values) for values in listed], np.int32).tobytes()]),
                        pa.array([np.concatenate(listed).tobytes()]),
                        pa.array([np.array(places, np.uint16).tobytes()]),
                    ],
                    ["ids", "sizes", "listed", "places"],
                )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(code, f"ids array<{kind}>, sizes binary, listed binary, places binary")


class Block:
    """One row of ``coded_blocks``."""

    def __init__(self, sizes: bytes, listed: bytes, places: bytes):
        sizes = np.frombuffer(sizes, np.int32)
        self.listed = np.split(np.frombuffer(listed, np.int64), np.cumsum(sizes)[:-1])
        self.places = np.frombuffer(places, np.uint16).reshape(len(sizes), -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smaller on ties) and the squared distance."""
        total = np.zeros((self.places.shape[1], len(centroids)), np.int64)
        found = np.empty_like(total)
        for values, places, middle in zip(self.listed, self.places, centroids.T):
            squares = (values[:, None] - middle) ** 2
            total += np.take(squares, places, axis=0, out=found, mode="clip")
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def add_members(self, cluster: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> None:
        """Add the block's vectors to the count and component sums of their clusters."""
        order = np.argsort(cluster, kind="stable")
        present, first = np.unique(cluster[order], return_index=True)
        for d, (values, places) in enumerate(zip(self.listed, self.places)):
            sums[present, d] += np.add.reduceat(values[places[order]], first)
        counts += np.bincount(cluster, minlength=len(counts))


def _blocks(batch: pa.RecordBatch):
    return (Block(*(column[row].as_py() for column in batch.columns[-3:])) for row in range(batch.num_rows))


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of their vectors' means; without vectors they stay.

    Every task returns one row per cluster, Spark adds them up, and only one row per
    cluster reaches the driver.
    """
    k, dimensions = centroids.shape
    sum_names = [f"s{d}" for d in range(dimensions)]

    def reduce(batches):
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for block in _blocks(batch):
                block.add_members(block.nearest(centroids)[0], counts, sums)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), *map(pa.array, sums[held].T)], ["cluster", "n", *sum_names])

    parts = blocks.select("sizes", "listed", "places").mapInArrow(reduce, "cluster long, n long, " + ", ".join(f"{s} long" for s in sum_names))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *sum_names)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(*exact).collect():
        moved[row["cluster"]] = [int(row[s]) // int(row["n"]) for s in sum_names]
    return moved


def centroid_clusters(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Put every complete vector of ``table`` into one of ``k`` clusters.

    Components become whole numbers, ``floor(scale * x)``. The vectors with the
    smallest SHA-256 of ``SEED:ID`` are the first centroids. Returns ``id_col``,
    ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all rows) and ``centroid``.

    Vectors of another length or with a null or infinite component are left out.
    Repeated rows each count; rows without an id are clustered too, but come last as
    first centroids. With fewer than ``k`` vectors there are fewer clusters; an empty
    table gives an empty result. Other columns don't matter. Components beyond
    2^27 after scaling are an error, as distances would not fit 64 bits.
    """
    spark = table.sparkSession
    vectors = complete_vectors(table, id_col, vector_col, dimensions)
    blocks = stored(coded_blocks(vectors, dimensions, scale), "vector-blocks")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    centroids = _whole(np.array([row["vector"] for row in first], np.float64).reshape(-1, dimensions), scale)
    for _ in range(rounds if len(first) else 0):
        centroids = moved_centroids(blocks, centroids)

    def assign(batches):
        for batch in batches:
            for ids, block in zip(batch.column(0), _blocks(batch)):
                cluster, distance = block.nearest(centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    assigned = stored(blocks.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned-vectors")
    inertia = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    summary = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    clusters = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = assigned.join(F.broadcast(clusters), "cluster")  # one row per cluster
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
