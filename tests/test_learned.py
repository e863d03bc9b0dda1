"""Learned jobs: quality on held-out rows, and what must not influence a result."""

import random

import pytest
from pyspark.sql import functions as F

from cadence.functions.features import Z_COLUMNS
from cadence.operators.factorization import factorize, numbered, recommend
from cadence.plans import learned
from cadence.sources import tables


def test_numbers_are_whole_and_gapless(spark):
    rows = spark.createDataFrame([(f"k{i % 700}",) for i in range(2000)], "k string")
    assert sorted(r["n"] for r in numbered(rows, "k").collect()) == list(range(700))


def test_recommendations_find_hidden_items_of_a_taste(spark):
    """Made-up users like one of four kinds of items; a few items are popular with all."""
    draw = random.Random(5)
    held = set()
    for user in range(200):
        liked = [f"{user % 4}-{draw.randrange(40)}" for _ in range(25)]
        held |= {(user, item) for item in liked + [f"all-{draw.randrange(8)}" for _ in range(5)]}
    shown = {pair for pair in held if draw.random() < 0.8}
    hidden = held - shown
    table = spark.createDataFrame([(*pair, 1) for pair in sorted(shown)], "user int, item string, weight int")
    found = recommend(factorize(table, rank=8), table, 10).collect()
    assert not {(r["user"], r["item"]) for r in found} & shown
    assert all(1 <= r["rank"] <= 10 for r in found) and len(found) == 2000
    counts = {}
    for _, item in shown:
        counts[item] = counts.get(item, 0) + 1
    order = sorted(counts, key=lambda item: (-counts[item], item))
    popular = {(user, item) for user in range(200) for item in [i for i in order if (user, i) not in shown][:10]}
    assert len(hidden & {(r["user"], r["item"]) for r in found}) > 1.5 * len(hidden & popular)


def test_owner_recommendations_offer_nothing_owned(spark, sf001):
    found = learned.owner_recommendations(spark, sf001)
    assert found.columns == ["owner_id", "rank", "track_id", "score"]
    owned = learned.owner_tracks(spark, sf001).toDF("owner_id", "track_id", "weight")
    assert found.count() == 10 * owned.select("owner_id").distinct().count()
    assert found.join(owned, ["owner_id", "track_id"]).count() == 0
    assert found.join(tables.tracks(spark, sf001), "track_id", "left_anti").count() == 0


def test_families_from_audio_beat_the_commonest_family(spark, sf001):
    found = learned.genre_family_from_audio(spark, sf001)
    known = learned.known_families(spark, sf001).withColumnRenamed("family", "own")
    both = found.join(known, "track_id").cache()
    commonest = both.groupBy("own").count().agg(F.max("count")).first()[0]
    assert both.where("own <> family").count() <= 0.75 * (both.count() - commonest)
    assert found.count() == found.select("track_id").distinct().count() > both.count()


def test_own_label_does_not_reach_its_prediction(spark):
    """Changing the labels of one fold leaves that fold's predictions as they were."""
    draw = random.Random(1)
    rows = [(i, *[(i % 3) + draw.gauss(0, 0.6) for _ in Z_COLUMNS]) for i in range(600)]
    vectors = spark.createDataFrame(rows, ["id", *Z_COLUMNS])
    fold = F.pmod(F.xxhash64("id"), F.lit(3))
    known = vectors.where("id % 10 > 0").select("id", F.concat(F.lit("kind"), F.col("id") % 3).alias("label"), fold.alias("fold"))
    wrong = known.withColumn("label", F.when(F.col("fold") == 0, "kind0").otherwise(F.col("label")))

    def predictions(labels):
        found = learned.predicted_labels(vectors, labels, "id", "label", Z_COLUMNS, folds=3, trees=10)
        return {r["id"]: r["label"] for r in found.where(fold == 0).collect()}

    first = predictions(known)
    assert first == predictions(wrong)
    assert sum(label == f"kind{i % 3}" for i, label in first.items()) > 0.9 * len(first)


def test_few_or_no_known_labels(spark):
    vectors = spark.createDataFrame([(i, *[0.0] * 9) for i in range(9)], ["id", *Z_COLUMNS])
    one = spark.createDataFrame([(1, "kind")], "id long, label string")
    assert {r["label"] for r in learned.predicted_labels(vectors, one, "id", "label", Z_COLUMNS).collect()} == {"kind"}
    nothing = spark.createDataFrame([], "id long, label string")
    assert learned.predicted_labels(vectors, nothing, "id", "label", Z_COLUMNS).count() == 0


@pytest.mark.parametrize(("genres", "family"), [(["Rock", " hard  ROCK"], "rock"), (["rock", "jazz"], None), (["rock", None, "unknown-x"], "rock"), ([None], None)])
def test_known_families(spark, tmp_path, genres, family):
    spark.createDataFrame([(1, "rock", "rock"), (2, "hard-rock", "rock"), (3, "jazz", "jazz")], "genre_id int, name string, family string").write.parquet(str(tmp_path / "genres.parquet"))
    rows = [(7, 2, g) for g in genres] + [(7, 1, "jazz")]  # an older version counts for nothing
    listed = spark.createDataFrame(rows, "track_id long, at int, genre string").select("track_id", F.timestamp_seconds("at").alias("ingested_at"), "genre")
    listed.write.parquet(str(tmp_path / "tracks.parquet"))
    assert [r["family"] for r in learned.known_families(spark, str(tmp_path)).collect()] == ([family] if family else [])
