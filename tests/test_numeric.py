"""Scaling, k-means, silhouette and cosine ranking on small exact cases."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators.kmeans import cluster_stats_multi, fit_lowest_id, silhouette_multi
from cadence.operators.scaling import fit_scaler
from cadence.operators import similarity
from cadence.operators.similarity import top_k_cosine


def test_scaler_default_and_centred(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0, 5.0), (2, 2.0, 20.0, 5.0), (3, 3.0, 30.0, 5.0)], "id int, a double, b double, c double")
    plain = fit_scaler(df, ["a", "b", "c"], with_mean=False)
    rows = sorted(plain.transform(df, keep=("id",), suffix="").collect())
    assert [tuple(r)[1:] for r in rows] == [(1.0, 1.0, 0.0), (2.0, 2.0, 0.0), (3.0, 3.0, 0.0)]
    centred = fit_scaler(df, ["a", "b", "c"], with_mean=True)
    rows = sorted(centred.transform(df, keep=("id",), suffix="").collect())
    assert [tuple(r)[1:] for r in rows] == [(-1.0, -1.0, 0.0), (0.0, 0.0, 0.0), (1.0, 1.0, 0.0)]


def _points(spark):
    return spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 0.0), (3, 0.0, 1.0), (4, 10.0, 1.0)], "id int, x double, y double")


def test_lowest_id_kmeans_two_groups(spark):
    pts = _points(spark)
    models = fit_lowest_id(pts, "id", ["x", "y"], [2], max_iter=3)
    cents = sorted(models[2].centroids)
    assert cents == [(0.0, 0.5), (10.0, 0.5)]
    stats = cluster_stats_multi(pts, models)
    assert stats[2].cost == pytest.approx(1.0)
    sil = silhouette_multi(pts, models, stats)
    mean = sum(r["s"] for r in sil) / sum(r["n"] for r in sil)
    assert mean == pytest.approx(0.990050, abs=1e-6)
    assigned = {r.id: r.cluster for r in models[2].assign(pts).collect()}
    assert assigned[1] == assigned[3] != assigned[2] == assigned[4]


def test_kmeans_rejects_k_above_distinct_points(spark):
    with pytest.raises(ValueError):
        fit_lowest_id(_points(spark), "id", ["x", "y"], [5], max_iter=1)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3))
    pts[:20] += 4
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    models = fit_lowest_id(df, "id", ["a", "b", "c"], [3], max_iter=5)
    stats = cluster_stats_multi(df, models)
    got = silhouette_multi(df, models, stats)
    lab = {r.id: r.cluster for r in models[3].assign(df).collect()}
    labels = np.array([lab[i] for i in range(len(pts))])
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    assert sum(r["s"] for r in got) / len(pts) == pytest.approx(np.mean(s), abs=1e-9)


RANK_ROWS = [(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 1.0, 1.0), (4, 0.0, 1.0), (5, 0.0, 0.0), (6, -1.0, 0.0)]


def test_ranking_rules(spark):
    cands = spark.createDataFrame(RANK_ROWS, "id int, x double, y double")
    seeds = cands.where("id = 1")
    excl = seeds.select(F.col("id").alias("_q"), F.col("id").alias("_c"))
    out = top_k_cosine(seeds, cands, 10, ["x", "y"], "id", "id", exclude=excl).orderBy("rank").collect()
    assert [r[2] for r in out] == [2, 3, 4, 5, 6]
    assert [round(r.score, 6) for r in out] == [1.0, 0.707107, 0.0, 0.0, -1.0]
    assert [r.rank for r in out] == [1, 2, 3, 4, 5]


def test_playlist_mean_ranking(spark):
    cands = spark.createDataFrame(RANK_ROWS, "id int, x double, y double")
    mean = spark.createDataFrame([(100, 0.5, 0.5)], "pid int, x double, y double")
    excl = spark.createDataFrame([(100, 1), (100, 4)], "_q int, _c int")
    out = top_k_cosine(mean, cands, 10, ["x", "y"], "pid", "id", exclude=excl).orderBy("rank").collect()
    assert [r.id for r in out] == [3, 2, 5, 6]
    assert [round(r.score, 6) for r in out] == [1.0, 0.707107, 0.0, -0.707107]


def test_top_k_matches_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_SHARD", 50)
    rng = np.random.default_rng(7)
    base = rng.integers(-2, 3, size=(400, 3)).astype(float)  # many exact ties
    rows = [(i, *map(float, v)) for i, v in enumerate(base)]
    cands = spark.createDataFrame(rows, "id long, a double, b double, c double")
    seeds = cands.where("id < 40")
    excl = seeds.select(F.col("id").alias("_q"), F.col("id").alias("_c"))
    got = {(r[0], r.rank): r[2] for r in top_k_cosine(seeds, cands, 7, ["a", "b", "c"], "id", "id", exclude=excl).collect()}
    unit = base / np.where(np.linalg.norm(base, axis=1, keepdims=True) > 0, np.linalg.norm(base, axis=1, keepdims=True), 1)
    want = {}
    for q in range(40):
        sc = unit @ unit[q]
        order = sorted((c for c in range(400) if c != q), key=lambda c: (-round(float(sc[c]), 6), c))
        for r, c in enumerate(order[:7], 1):
            want[(q, r)] = c
    assert got == want
