"""Silhouette of a clustering on squared Euclidean distance.

For a point x in cluster A, ``a`` is the mean squared distance to the other
points of A and ``b`` the smallest mean squared distance to the points of
another cluster; ``s = (b - a) / max(a, b)``, and a point alone in its
cluster scores 0 (Rousseeuw, 1987).

Sums of squared distances to all points of a cluster C expand to
``n_C * |x|^2 - 2 x . S_C + Q_C`` with ``S_C`` the coordinate sums and
``Q_C`` the sum of squared norms. One aggregate job gathers those per-cluster
numbers (k x (d + 2) values), and one more pass scores every point in
generated code: linear in the rows, never pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.kmeans import ClusterStats, sq_norm


def _sum_sq_to(columns, stats: ClusterStats, c: int) -> Column:
    dot = F.col(columns[0]) * F.lit(stats.sums[c][0])
    for i, col in enumerate(columns[1:], start=1):
        dot = dot + F.col(col) * F.lit(stats.sums[c][i])
    return F.lit(float(stats.n[c])) * F.col("_sq") - F.lit(2.0) * dot + F.lit(stats.sq[c])


def silhouette_column(columns, stats: ClusterStats, cluster_col: str = "cluster") -> Column:
    """Per-point silhouette ``s``; expects a ``_sq`` column (squared norm)."""
    clusters = sorted(c for c, n in stats.n.items() if n > 0)
    if len(clusters) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    own = F.col(cluster_col)
    a = F.lit(None).cast("double")
    for c in clusters:
        if stats.n[c] > 1:
            a = F.when(own == c, _sum_sq_to(columns, stats, c) / F.lit(float(stats.n[c] - 1))).otherwise(a)
    b = None
    for c in clusters:
        mean_c = F.when(own != c, _sum_sq_to(columns, stats, c) / F.lit(float(stats.n[c])))
        b = mean_c if b is None else F.least(b, mean_c)
    single = F.lit(False)
    for c in clusters:
        if stats.n[c] == 1:
            single = single | (own == c)
    a = F.greatest(a, F.lit(0.0))
    b = F.greatest(b, F.lit(0.0))
    s = F.when(a < b, F.lit(1.0) - a / b).when(a > b, b / a - F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(single, F.lit(0.0)).otherwise(s)


def with_silhouette(assigned: DataFrame, columns, stats: ClusterStats, keep, cluster_col: str = "cluster") -> DataFrame:
    """``keep`` columns plus the per-point silhouette ``s``."""
    pre = assigned.select(*keep, *[c for c in columns if c not in keep], sq_norm(columns).alias("_sq"))
    return pre.select(*keep, silhouette_column(columns, stats, cluster_col).alias("s"))


def stats_of(assigned: DataFrame, columns, cluster_col: str = "cluster") -> ClusterStats:
    """Per-cluster stats of an existing assignment (one aggregate job)."""
    rows = (
        assigned.groupBy(F.col(cluster_col).alias("c"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(sq_norm(columns)).alias("sq"), *[F.sum(c).alias(c) for c in columns])
        .collect()
    )
    return ClusterStats(
        {r["c"]: int(r["n"]) for r in rows},
        {r["c"]: tuple(float(r[c]) for c in columns) for r in rows},
        {r["c"]: float(r["sq"]) for r in rows},
        0.0,
    )
