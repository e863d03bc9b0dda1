"""Clustering jobs over the scaled catalog vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence import storage
from cadence.functions.features import AUDIO_FEATURES, Z_COLUMNS
from cadence.operators.kmeans import cluster_stats_multi, fit_lowest_id, fit_mllib, silhouette_multi
from cadence.plans.building_blocks import N_CLUSTERS, N_UPDATES, clustering, scaled_catalog

log = logging.getLogger(__name__)


def track_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 8-cluster k-means of the scaled catalog: writes the
    assignments and centroids, logs the silhouette, and returns
    ``(track_id, cluster, distance)`` read back from the written table."""
    cl = clustering(spark, tables_dir)
    out = storage.job_dir(spark, "track_clustering")
    cl.assigned.select("track_id", "cluster", "distance").write.mode("overwrite").parquet(f"{out}/assignments")
    centroids_df(spark, cl).write.mode("overwrite").parquet(f"{out}/centroids")
    assigned = spark.read.parquet(f"{out}/assignments")
    sil = silhouette_of(cl).first()
    log.info("track_clustering silhouette %.6f over %d points", sil["silhouette"], sil["n_points"])
    return assigned


def centroids_df(spark: SparkSession, cl) -> DataFrame:
    sizes = cl.assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    cents = spark.createDataFrame(
        [(j, [float(v) for v in c]) for j, c in enumerate(cl.model.centroids)], "cluster int, centroid array<double>"
    )
    return cents.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "centroid"
    )


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 fitted centroids (scaled coordinates in feature order) with the
    size of each cluster in the final assignment."""
    return centroids_df(spark, clustering(spark, tables_dir))


def kmeans_cluster_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLlib k-means (k-means|| initialisation, seed 42) of the scaled
    catalog: ``(track_id, cluster, distance)``."""
    scaled = scaled_catalog(spark, tables_dir)
    assigned, _ = fit_mllib(scaled.vectors, "track_id", Z_COLUMNS, N_CLUSTERS, seed=42, max_iter=N_UPDATES)
    return assigned


def _silhouette_rows(cl) -> list:
    k = cl.model.k
    stats = cluster_stats_multi(cl.scaled.vectors, {k: cl.model})
    return silhouette_multi(cl.scaled.vectors, {k: cl.model}, stats)


def silhouette_of(cl) -> DataFrame:
    rows = _silhouette_rows(cl)
    n = sum(r["n"] for r in rows)
    clusters = [r for r in rows if r["n"] > 0]
    if len(clusters) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    spark = cl.scaled.vectors.sparkSession
    return spark.createDataFrame([(sum(r["s"] for r in rows) / n, n)], "silhouette double, n_points bigint")


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the reproducible clustering."""
    return silhouette_of(clustering(spark, tables_dir))


def silhouette_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean silhouette of each non-empty cluster."""
    cl = clustering(spark, tables_dir)
    rows = _silhouette_rows(cl)
    if len(rows) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    return spark.createDataFrame(
        [(r["c"], r["n"], r["s"] / r["n"]) for r in rows], "cluster int, n_points bigint, avg_silhouette double"
    )


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and rounded (4 decimals, half away from zero) mean raw features
    of each cluster's members."""
    cl = clustering(spark, tables_dir)
    members = cl.assigned.select("track_id", "cluster").join(cl.scaled.raw, "track_id")
    return members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        *[F.round(F.avg(f), 4).alias(f"avg_{f}") for f in AUDIO_FEATURES],
    )


def cluster_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five members nearest each centroid (distance, then track_id)."""
    cl = clustering(spark, tables_dir)
    w = Window.partitionBy("cluster").orderBy(F.col("distance").asc(), F.col("track_id").asc())
    ranked = cl.assigned.select("cluster", "track_id", "distance").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 5).select("cluster", F.col("rank").cast("int"), "track_id", "distance")


def choose_k(spark: SparkSession, tables_dir: str, ks=range(2, 13)) -> DataFrame:
    """Fit the reproducible k-means for every k in ``ks`` (all in the same
    scans), with cost and silhouette per k; ``is_best`` flags the highest
    silhouette, ties to the smaller k."""
    scaled = scaled_catalog(spark, tables_dir)
    ks = sorted(ks)
    models = fit_lowest_id(scaled.vectors, "track_id", Z_COLUMNS, ks, N_UPDATES)
    stats = cluster_stats_multi(scaled.vectors, models)
    sil = silhouette_multi(scaled.vectors, models, stats)
    rows = []
    for k in ks:
        per = [r for r in sil if r["k"] == k]
        if len([r for r in per if r["n"] > 0]) < 2:
            raise ValueError(f"k={k}: silhouette needs at least two non-empty clusters")
        rows.append({"k": k, "silhouette": sum(r["s"] for r in per) / sum(r["n"] for r in per)})
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))["k"]
    return spark.createDataFrame(
        [(r["k"], stats[r["k"]].cost, float(r["silhouette"]), r["k"] == best) for r in rows],
        "k int, cost double, silhouette double, is_best boolean",
    )
