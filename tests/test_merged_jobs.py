"""Songs under several ids, and the recommender run from delivered files."""

from pyspark.sql import functions as F

from cadence.functions.features import AUDIO_FEATURES
from cadence.plans import feed_jobs, merged_jobs, recommend
from cadence.sources import tables
from cadence.sources.feed_schema import FEED_NAMES


def test_songs(spark):
    rows = [
        (5, "Blue  Moon", "A;b"), (3, " blue moon", "B ; a; ;B"), (9, "BLUE MOON", "b;a"),  # one song
        (1, "Blue Moon (Live)", "a;b"), (2, "Blue Moon", "a"), (4, "Blüe Moon", "a;b"),
        (6, " ", "a"), (7, "", "a"), (8, None, "a"), (10, None, "a"), (11, "x", " ; "), (12, "x", None), (13, "x", None),
    ]
    found = merged_jobs.songs(spark.createDataFrame(rows, "track_id long, title string, artists string"))
    assert {tuple(r) for r in found.collect()} == {(5, 3, 3), (3, 3, 3), (9, 3, 3)}


def test_same_song_groups_job(spark, sf001):
    found = merged_jobs.same_song_groups(spark, sf001)
    ids = found.select("track_id").distinct()
    assert found.count() == ids.count() > 0
    assert found.select(F.col("song_id").alias("track_id")).join(ids, "track_id", "left_anti").count() == 0
    assert found.groupBy("song_id").agg(F.count("*").alias("n"), F.max("n_tracks").alias("m"), F.min("track_id").alias("first")).where("n <> m or first <> song_id").count() == 0


def test_delivered_tracks_are_seeds_and_results(spark, sf001, tmp_path):
    """A made-up delivery adds a track that is asked for, and one that sounds just like it."""
    tracks = tables.tracks(spark, sf001)
    values = {c: "0.9" for c in AUDIO_FEATURES} | {"loudness": "-3", "tempo": "200"}
    records = [",".join({"track_id": str(i), "title": f"new {i}", "artists": "x", **values}.get(name, "") for name in FEED_NAMES) for i in (77, 78)]
    feed = [(1, "f.csv", "\n".join([",".join(FEED_NAMES), *records, "79,too,short"]))]
    spark.createDataFrame(feed, "file_id long, file_name string, content string").withColumn("delivered_at", F.timestamp_seconds(F.lit(1_700_000_000))).write.parquet(str(tmp_path / "track_feed.parquet"))
    tracks.write.parquet(str(tmp_path / "tracks.parquet"))
    requests = tables.seed_requests(spark, sf001).limit(1).drop("request_id", "seed_pos", "track_id", "seed_text", "n_items").withColumn("same_cluster", F.lit(False))
    asked = spark.createDataFrame([(1, 1, 77, None, 5), (1, 1, 77, None, 5), (2, 1, None, "NEW 78", 5), (3, 1, 79, None, 5)], "request_id long, seed_pos int, track_id long, seed_text string, n_items int")
    asked.crossJoin(requests).write.parquet(str(tmp_path / "seed_requests.parquet"))  # one row gives the other columns

    out = str(tmp_path / "out")
    found = {(r["request_id"], r["position"]): (r["track_id"], r["source"]) for r in merged_jobs.playlists_from_deliveries(spark, str(tmp_path), out).collect()}
    assert found.keys() == {(request, position) for request in (1, 2) for position in range(1, 6)}
    assert found[1, 1] == (78, "feed") and found[2, 1] == (77, "feed")
    assert [r["record_no"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]
    assert spark.read.parquet(f"{out}/centroids").count() == 8


def test_without_deliveries_playlists_stay_the_same(spark, sf001, tmp_path):
    for name in ("tracks", "seed_requests"):
        tables.read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    tables.track_feed(spark, sf001).limit(0).write.parquet(str(tmp_path / "track_feed.parquet"))
    found = merged_jobs.playlists_from_deliveries(spark, str(tmp_path)).withColumn("score", F.round("score", 9))
    want = recommend.playlist_requests_batch(spark, sf001).withColumn("score", F.round("score", 9)).withColumn("source", F.lit("catalog"))
    want = want.select(*found.columns)
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    assert feed_jobs.merged_catalog(spark, str(tmp_path)).where("source = 'feed'").count() == 0
