"""K-means clustering of feature columns.

Two modes:

* ``fit_lowest_id`` - reproducible Lloyd iterations. Start centroids are the
  vectors of the k rows with the lowest ids (cluster numbers follow that
  order). Each update assigns every row to the centroid at least squared
  Euclidean distance, comparing distances rounded to 9 decimals and breaking
  ties towards the lower cluster number, then moves each centroid to its
  members' mean; an empty cluster keeps its centroid. Several values of k are
  fitted in the same scans: every update is one job in which each task
  reduces its rows with numpy to k x (d + 3) partial sums (MLlib's own
  per-partition aggregation pattern), Spark merges those tiny rows, and only
  the centroids reach the driver.
* ``fit_mllib`` - MLlib's ``KMeans`` with its default ``k-means||``
  initialisation and a fixed seed (its result depends on partitioning).

The final assignment of a fitted model is a SQL expression with the
centroids as literals, kept in generated code. Lineage never grows across
updates: each update reads the same cached vectors with new broadcast
centroids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIST_DECIMALS = 9
ROUND_SCALE = float(10**DIST_DECIMALS)


@dataclass(frozen=True)
class KMeansModel:
    k: int
    columns: tuple[str, ...]
    centroids: tuple[tuple[float, ...], ...]

    def sq_distance_sql(self, j: int) -> str:
        return " + ".join(
            f"(`{c}` - ({float(v)!r}D)) * (`{c}` - ({float(v)!r}D))" for c, v in zip(self.columns, self.centroids[j])
        )

    def sq_distance(self, j: int) -> Column:
        return F.expr(self.sq_distance_sql(j))

    def nearest_sql(self) -> str:
        cands = []
        for j in range(self.k):
            d = self.sq_distance_sql(j)
            # Half-up rounding to DIST_DECIMALS places as plain arithmetic
            # (distances are non-negative), kept inside generated code.
            cands.append(
                f"named_struct('rd', floor(({d}) * {ROUND_SCALE!r}D + 0.5D), 'cluster', {j}, 'distance', {d})"
            )
        return cands[0] if self.k == 1 else f"least({', '.join(cands)})"

    def nearest(self) -> Column:
        """struct(rounded distance, cluster, distance) of the nearest centroid.

        Built as SQL text: one parse on the JVM instead of thousands of
        Python-to-JVM calls per expression node."""
        return F.expr(self.nearest_sql())

    def assign(self, df: DataFrame, keep=None) -> DataFrame:
        """``keep`` columns (default: all) plus ``cluster`` and ``distance``."""
        keep = list(df.columns) if keep is None else list(keep)
        near = self.nearest()
        return df.select(*keep, near["cluster"].cast("int").alias("cluster"), near["distance"].alias("distance"))


def _validate_k(vectors: DataFrame, columns, ks) -> None:
    kmax = max(ks)
    if min(ks) < 1:
        raise ValueError("k must be at least 1")
    n_distinct = vectors.select(*columns).distinct().limit(kmax).count()
    for k in ks:
        if n_distinct < k:
            raise ValueError(f"k={k} exceeds the number of distinct vectors ({n_distinct})")


def _start_centroids(vectors: DataFrame, id_col: str, columns, kmax: int) -> list[tuple[float, ...]]:
    rows = vectors.select(id_col, *columns).orderBy(id_col).limit(kmax).collect()
    return [tuple(float(r[c]) for c in columns) for r in rows]


def _nearest_np(x: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid per row: distances compared after half-up rounding
    to DIST_DECIMALS places, ties to the lower cluster number."""
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    rd = np.floor(d * ROUND_SCALE + 0.5)
    c = np.argmin(rd, axis=1)
    return c, d[np.arange(len(x)), c]


def _per_cluster_sums(vectors: DataFrame, columns, models: dict[int, "KMeansModel"]) -> list:
    """One job: per (k, cluster) count, coordinate sums, sum of squared norms
    and sum of distances of the nearest-centroid assignment under every model.

    Each task reduces its rows to k x (d + 3) numbers with numpy before the
    tiny shuffle; rows never leave their task.
    """
    spark = vectors.sparkSession
    ks = sorted(models)
    cents = {k: np.array(models[k].centroids, dtype=np.float64) for k in ks}
    bc = spark.sparkContext.broadcast(cents)
    cols = list(columns)
    d = len(cols)
    schema = "k int, c int, n bigint, sq double, cost double, " + ", ".join(f"s{i} double" for i in range(d))

    def partial(batches, _bc=bc):
        cs = _bc.value
        acc = {k: (np.zeros(len(cs[k])), np.zeros((len(cs[k]), d)), np.zeros(len(cs[k])), np.zeros(len(cs[k]))) for k in cs}
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            if len(x) == 0:
                continue
            sq = (x * x).sum(axis=1)
            for k, c_k in cs.items():
                lab, dist = _nearest_np(x, c_k)
                n, sums, sqs, cost = acc[k]
                n += np.bincount(lab, minlength=len(c_k))
                for i in range(d):
                    sums[:, i] += np.bincount(lab, weights=x[:, i], minlength=len(c_k))
                sqs += np.bincount(lab, weights=sq, minlength=len(c_k))
                cost += np.bincount(lab, weights=dist, minlength=len(c_k))
        rows = []
        for k, (n, sums, sqs, cost) in acc.items():
            for c in np.nonzero(n)[0]:
                rows.append([k, int(c), int(n[c]), float(sqs[c]), float(cost[c]), *map(float, sums[c])])
        yield pd.DataFrame(rows, columns=["k", "c", "n", "sq", "cost", *[f"s{i}" for i in range(d)]])

    parts = vectors.select(*cols).mapInPandas(partial, schema)
    return (
        parts.groupBy("k", "c")
        .agg(F.sum("n").alias("n"), F.sum("sq").alias("sq"), F.sum("cost").alias("cost"),
             *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)])
        .collect()
    )


def fit_lowest_id(vectors: DataFrame, id_col: str, columns, ks, max_iter: int = 20) -> dict[int, KMeansModel]:
    """Fit the reproducible k-means for every k in ``ks`` over the same rows.

    ``vectors`` should be cached or checkpointed by the caller: it is scanned
    once per update. Returns the models after ``max_iter`` updates.
    """
    columns = tuple(columns)
    ks = sorted(set(int(k) for k in ks))
    start = _start_centroids(vectors, id_col, columns, max(ks))
    if len(set(start)) < max(ks):
        # The lowest-id vectors repeat: count distinct vectors to validate k.
        _validate_k(vectors, columns, ks)
    models = {k: KMeansModel(k, columns, tuple(start[:k])) for k in ks}
    for _ in range(max_iter):
        moved = {k: list(models[k].centroids) for k in ks}
        for r in _per_cluster_sums(vectors, columns, models):
            moved[r["k"]][r["c"]] = tuple(float(r[f"s{i}"]) / r["n"] for i in range(len(columns)))
        models = {k: KMeansModel(k, columns, tuple(moved[k])) for k in ks}
    return models


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster count, coordinate sums and sum of squared norms."""

    n: dict[int, int]
    sums: dict[int, tuple[float, ...]]
    sq: dict[int, float]
    cost: float


def sq_norm(columns) -> Column:
    return F.expr(" + ".join(f"`{c}` * `{c}`" for c in columns))


def cluster_stats_multi(vectors: DataFrame, models: dict[int, KMeansModel]) -> dict[int, ClusterStats]:
    """Stats of the final assignment of every model, in one job."""
    ks = sorted(models)
    columns = models[ks[0]].columns
    rows = _per_cluster_sums(vectors, columns, models)
    n = {k: {} for k in ks}
    sums = {k: {} for k in ks}
    sq = {k: {} for k in ks}
    cost = {k: 0.0 for k in ks}
    for r in rows:
        k, c = r["k"], r["c"]
        n[k][c] = int(r["n"])
        sums[k][c] = tuple(float(r[f"s{i}"]) for i in range(len(columns)))
        sq[k][c] = float(r["sq"])
        cost[k] += float(r["cost"])
    return {k: ClusterStats(n[k], sums[k], sq[k], cost[k]) for k in ks}


def silhouette_multi(vectors: DataFrame, models: dict[int, KMeansModel], stats: dict[int, ClusterStats]) -> list:
    """Per (k, cluster): points and summed silhouette of the nearest-centroid
    assignment under every model, in one pass (see ``operators.silhouette``
    for the closed form)."""
    spark = vectors.sparkSession
    ks = sorted(models)
    cols = list(models[ks[0]].columns)
    packed = {}
    for k in ks:
        st = stats[k]
        kk = models[k].k
        n = np.array([st.n.get(c, 0) for c in range(kk)], dtype=np.float64)
        sums = np.array([st.sums.get(c, (0.0,) * len(cols)) for c in range(kk)], dtype=np.float64)
        sqs = np.array([st.sq.get(c, 0.0) for c in range(kk)], dtype=np.float64)
        packed[k] = (np.array(models[k].centroids, dtype=np.float64), n, sums, sqs)
    bc = spark.sparkContext.broadcast(packed)

    def score(batches, _bc=bc):
        pk = _bc.value
        tot = {k: (np.zeros(len(v[1])), np.zeros(len(v[1]))) for k, v in pk.items()}
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            if len(x) == 0:
                continue
            xsq = (x * x).sum(axis=1)
            for k, (cents, n, sums, sqs) in pk.items():
                lab, _ = _nearest_np(x, cents)
                total = n[None, :] * xsq[:, None] - 2.0 * (x @ sums.T) + sqs[None, :]
                rows = np.arange(len(x))
                own_n = n[lab]
                with np.errstate(divide="ignore", invalid="ignore"):
                    a = np.maximum(total[rows, lab] / (own_n - 1.0), 0.0)
                    means = total / n[None, :]
                means[:, n == 0] = np.inf
                means[rows, lab] = np.inf
                b = np.maximum(means.min(axis=1), 0.0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    s = np.where(a < b, 1.0 - a / b, np.where(a > b, b / a - 1.0, 0.0))
                s = np.where(own_n <= 1, 0.0, s)
                cnt, ssum = tot[k]
                cnt += np.bincount(lab, minlength=len(n))
                ssum += np.bincount(lab, weights=s, minlength=len(n))
        out = [[k, int(c), int(cnt[c]), float(ssum[c])] for k, (cnt, ssum) in tot.items() for c in np.nonzero(cnt)[0]]
        yield pd.DataFrame(out, columns=["k", "c", "n", "s"])

    parts = vectors.select(*cols).mapInPandas(score, "k int, c int, n bigint, s double")
    return parts.groupBy("k", "c").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()


def fit_mllib(vectors: DataFrame, id_col: str, columns, k: int, seed: int = 42, max_iter: int = 20):
    """MLlib k-means (``k-means||`` initialisation) on the feature columns.

    Returns ``(assignments, centers)``: ``id_col``, ``cluster`` and the
    squared ``distance`` to the assigned centre, and the fitted centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    columns = tuple(columns)
    _validate_k(vectors, columns, [k])
    assembled = VectorAssembler(inputCols=list(columns), outputCol="_features").transform(vectors.select(id_col, *columns))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster", initMode="k-means||").fit(assembled)
    centers = tuple(tuple(float(v) for v in c) for c in model.clusterCenters())
    km = KMeansModel(k, columns, centers)
    pred = model.transform(assembled).drop("_features")
    dist = F.lit(None).cast("double")
    for j in range(k):
        dist = F.when(F.col("cluster") == j, km.sq_distance(j)).otherwise(dist)
    return pred.select(id_col, F.col("cluster").cast("int").alias("cluster"), dist.alias("distance")), km
