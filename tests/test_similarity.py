"""The cosine search against brute force, with and without pruning."""

import logging
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import similarity
from cadence.operators.similarity import top_k_cosine
from cadence.plans import building_blocks, recommend
from cadence.storage import stored


@pytest.fixture(params=["all pairs", "pruned"])
def small_parts(request, monkeypatch):
    """Many small blocks, shards and chunks, so that every way of splitting is taken."""
    monkeypatch.setattr(similarity, "FEW_PAIRS", 0 if request.param == "pruned" else 10**9)
    monkeypatch.setattr(similarity, "ROWS_PER_BLOCK", 30)
    monkeypatch.setattr(similarity, "ROWS_PER_SHARD", 40)
    monkeypatch.setattr(similarity, "CHUNK", 300)
    return request.param


def clustered(draw, n):
    """Points around a few centres, with exact ties and zero vectors."""
    centres = [[draw.gauss(0, 1) for _ in range(3)] for _ in range(6)]
    points = [[c + draw.gauss(0, 0.1) for c in draw.choice(centres)] for _ in range(n - 40)]
    return points + [[0.0] * 3] * 5 + [[1.0, 2.0, 0.0]] * 20 + [[2.0, 4.0, 0.0]] * 15


def ranked_by_hand(queries, candidates, out):
    """``queries``: id, vector, k, groups; ``candidates``: id, vector, group."""
    unit = lambda v: np.array(v) / (np.linalg.norm(v) or 1.0)
    found = {}
    for q, x, k, groups in queries:
        scores = [(-round(float(np.clip(unit(x) @ unit(y), -1, 1)), 6) + 0.0, c) for c, y, g in candidates if (q, c) not in out and (groups is None or g in groups)]
        for rank, (_, c) in enumerate(sorted(scores)[:k], 1):
            found[q, rank] = c
    return found


@pytest.mark.parametrize("names", [int, "name-{:03}".format])
@pytest.mark.parametrize("with_groups", [False, True])
def test_search_equals_brute_force(spark, small_parts, names, with_groups):
    draw = random.Random(11)
    points = clustered(draw, 400)
    candidates = [(names(i), x, draw.choice([0, 0, 0, 1, 2, None])) for i, x in enumerate(points)]
    queries = [(names(i), points[i * 3], draw.choice([0, 1, 5, 60]), draw.choice([[0], [1, 2], [2], []]) if with_groups else None) for i in range(100)]
    out = {(names(i), names(draw.choice([7, draw.randrange(400)]))) for i in range(100) for _ in range(4)}
    kind = "long" if names is int else "string"
    found = top_k_cosine(
        spark.createDataFrame([(q, *x, k, g) for q, x, k, g in queries], f"q {kind}, a double, b double, c double, k int, allowed array<int>").repartition(3),
        spark.createDataFrame([(c, *x, g) for c, x, g in candidates], f"id {kind}, a double, b double, c double, g int").repartition(3),
        "k", ["a", "b", "c"], "q", "id", exclude=spark.createDataFrame(sorted(out), f"_q {kind}, _c {kind}"),
        query_groups="allowed" if with_groups else None, cand_group="g" if with_groups else None,
    )
    assert found.columns == ["q", "rank", "id", "score"]
    assert {(r["q"], r["rank"]): r["id"] for r in found.collect()} == ranked_by_hand(queries, candidates, out)


def test_every_pair_above_a_score(spark, small_parts):
    points = clustered(random.Random(12), 300)
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(points)], "id long, a double, b double, c double")
    found = top_k_cosine(table, table.withColumnRenamed("id", "other"), 0, ["a", "b", "c"], "id", "other", skip_self=True, min_score=0.97).collect()
    x = similarity._unit_rows(np.array(points))
    want = {(i, j) for i, j in zip(*np.nonzero(x @ x.T >= 0.97)) if i != j}
    assert {(r["id"], r["other"]) for r in found} == want and len(found) == len(want) > 1000


def test_pruning_skips_most_pairs(spark, monkeypatch, caplog):
    monkeypatch.setattr(similarity, "FEW_PAIRS", 0)
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(clustered(random.Random(13), 3000))], "id long, a double, b double, c double")
    with caplog.at_level(logging.INFO, "cadence.operators.similarity"):
        assert top_k_cosine(table, table, 5, ["a", "b", "c"], "id", "id", skip_self=True).count() == 15_000
    assert float(re.search(r"([\d.]+) % of 9000000 pairs", caplog.text)[1]) < 20


def test_empty_sides(spark):
    table = spark.createDataFrame([(1, 1.0)], "id long, a double")
    for queries, candidates in ((table.limit(0), table), (table, table.limit(0))):
        assert top_k_cosine(queries, candidates, 5, ["a"], "id", "id").count() == 0


def test_seeds_get_ten_approximate_neighbours(spark, sf001):
    """Further cells are searched where the nearest ones hold too few tracks."""
    seeds = recommend.request_id_seeds(spark, sf001).join(building_blocks.scaled_catalog(spark, sf001).vectors, "track_id")
    found = recommend.approx_similar_items(spark, sf001, n=600, n_probe=1)
    assert found.groupBy("seed_id").count().where("count = 600").count() == seeds.count()


def test_cosine_pairs_of_the_catalog(spark, sf001):
    vectors = building_blocks.scaled_catalog(spark, sf001).vectors.orderBy("track_id").toPandas()
    seeds = {r["track_id"] for r in recommend.request_id_seeds(spark, sf001).collect()}
    x = similarity._unit_rows(vectors.drop(columns="track_id").to_numpy())
    ids = vectors["track_id"].to_numpy()
    want = {(int(ids[i]), int(ids[j])) for i, j in zip(*np.nonzero(x @ x.T >= 0.99)) if i != j and int(ids[i]) in seeds}
    found = recommend.cosine_similarity(spark, sf001)
    assert found.columns == ["left_id", "right_id", "score"]
    assert {(r["left_id"], r["right_id"]) for r in found.collect()} == want


def test_generated_playlists_equal_brute_force(spark, sf001):
    """Playlists take their tracks only from the clusters of their seeds."""
    rows = building_blocks.clustering(spark, sf001).assigned.collect()
    vector = {r["track_id"]: np.array(r[1:10]) for r in rows}
    cluster = {r["track_id"]: r["cluster"] for r in rows}
    seeds = {}
    for r in building_blocks.request_seed_ids(spark, sf001, with_text=False).collect():
        if r["track_id"] in vector:
            seeds.setdefault(r["request_id"], set()).add(r["track_id"])
    ids = np.array(sorted(vector))
    x = similarity._unit_rows(np.array([vector[i] for i in ids]))
    groups = np.array([cluster[i] for i in ids])
    want = {}
    for request, own in seeds.items():
        mean = np.mean([vector[i] for i in own], axis=0)
        scores = np.round(x @ (mean / np.linalg.norm(mean)), 6)
        able = np.isin(groups, [cluster[i] for i in own]) & ~np.isin(ids, list(own))
        for position, at in enumerate(np.flatnonzero(able)[np.lexsort((ids[able], -scores[able]))][:20], 1):
            want[request, position] = scores[at]
    found = recommend.generate_playlist(spark, sf001)
    got = {(r["request_id"], r["position"]): r["score"] for r in found.collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=2e-6) for k in want)
    assert found.where(F.col("position") == 1).count() == len(seeds)


def test_stored_rows_grow_with_the_tables(spark, monkeypatch):
    """No step keeps a row for every query and part of the candidates."""
    monkeypatch.setattr(similarity, "FEW_PAIRS", 0)
    monkeypatch.setattr(similarity, "ROWS_PER_SHARD", 20)
    sizes = []

    def counted(table, name):
        kept = stored(table, name)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(similarity, "stored", counted)
    draw = random.Random(14)
    table = spark.createDataFrame([(i, *[draw.gauss(0, 1) for _ in range(6)]) for i in range(2000)], "id long, " + ", ".join(f"x{j} double" for j in range(6)))
    assert top_k_cosine(table, table, 5, table.columns[1:], "id", "id", skip_self=True).count() == 10_000
    assert sum(sizes) <= 6 * 2000


def test_few_candidates_leave_their_tasks(spark, monkeypatch):
    """Every query knows a good bound before it visits other parts of the candidates."""
    monkeypatch.setattr(similarity, "FEW_PAIRS", 0)
    monkeypatch.setattr(similarity, "ROWS_PER_SHARD", 250)
    found, search = [], similarity._search

    def kept(*args, first, **more):
        rows = search(*args, first=first, **more)
        found.extend([] if first else [rows])
        return rows

    monkeypatch.setattr(similarity, "_search", kept)
    draw = random.Random(15)
    table = spark.createDataFrame([(i, *[draw.gauss(0, 1) for _ in range(6)]) for i in range(4000)], "id long, " + ", ".join(f"x{j} double" for j in range(6)))
    assert top_k_cosine(table, table, 5, table.columns[1:], "id", "id", skip_self=True).count() == 20_000
    assert found[0].count() < 3.5 * 20_000


def test_candidates_made_ready_once_serve_many_searches(spark, small_parts, monkeypatch):
    draw = random.Random(5)
    points = clustered(draw, 300)
    candidates = spark.createDataFrame([(i, *x, i % 3) for i, x in enumerate(points)], "id long, a double, b double, c double, g int")
    queries = spark.createDataFrame([(i, *points[i * 2], [i % 3, 1]) for i in range(90)], "q long, a double, b double, c double, allowed array<int>")
    dealt = []
    deal = similarity._in_cells
    monkeypatch.setattr(similarity, "_in_cells", lambda *given: dealt.append(1) or deal(*given))

    def search(some, known):
        return {tuple(row) for row in top_k_cosine(some, known, 7, ["a", "b", "c"], "q", "id", query_groups="allowed", cand_group="g").collect()}

    ready = similarity.Candidates(candidates, ["a", "b", "c"], "id", "g")
    found = [search(queries.where(F.col("q") % 3 == part), ready) for part in range(3)]
    assert len(dealt) == 1
    assert set.union(*found) == search(queries, candidates) and len(set.union(*found)) == 90 * 7


def test_few_rows_are_sent_and_tasks_stay_small():
    """With few queries, candidates go to few blocks; a task's vectors don't grow with the tables."""
    assert similarity._blocks_and_shards(264_000, 3_000_000)[0] <= 2
    for n in (400_000, 2_400_000, 24_000_000):
        blocks, shards = similarity._blocks_and_shards(n, n)
        assert max(similarity._rows_each(10_000, n, parts, 9) for parts in (blocks, shards)) * 9 <= 4_000_000
