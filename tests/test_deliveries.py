"""Odd fields in delivered files, later deliveries, and pairs that every query skips. All rows are made up."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from cadence.operators import catalog, similarity
from cadence.operators.similarity import top_k_cosine
from cadence.plans import feed_jobs
from cadence.sources.feed_csv import feed_records
from cadence.sources.feed_schema import FEED_NAMES, bind_by_header


def test_quoted_empty_fields_count_as_empty(spark):
    feed = spark.createDataFrame([(1, 'a,"",c\n"",x,""\n7,y,true\n')], "file_id long, content string")
    assert sorted(tuple(r)[1:] for r in feed_jobs.first_look(feed).collect()) == [(1, "a", "int", None), (2, "_c1", "string", "x"), (3, "c", "boolean", None)]


def test_quoted_empty_numbers_are_valid(spark):
    record = ",".join("5" if name == "track_id" else '""' for name in FEED_NAMES)
    feed = spark.createDataFrame([(1, ",".join(FEED_NAMES) + "\n" + record)], "file_id long, content string")
    row = bind_by_header(feed_records(feed, keep=(), header_lookup=FEED_NAMES)).first()
    assert (row["reason"], row["tempo"], row["title"]) == (None, None, "")


def test_album_follows_the_catalog(spark, data_root):
    tracks = spark.read.parquet(os.path.join(data_root, "sf0.001", "tracks.parquet")).limit(1)
    at = lambda day, album: tracks.withColumn("ingested_at", F.lit(datetime(2024, 1, day))).withColumn("album_id", F.lit(album).cast("long"))
    feed = tracks.select("*", F.lit(datetime(2024, 1, 9)).alias("delivered_at"), F.lit(1).cast("long").alias("file_id"), F.lit(1).alias("record_no"))
    table = catalog.upsert(at(1, 1), feed)
    row = catalog.merge_into(table, at(2, 2), feed.limit(0)).first()
    assert (row["source"], row["album_id"]) == ("feed", 2)


def test_candidate_that_every_query_skips(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_BLOCK", 7)
    monkeypatch.setattr(similarity, "ROWS_PER_SHARD", 11)
    vectors = spark.range(60).selectExpr("id", "cast(id + 1 as double) x", "1D y")
    skip = vectors.select(F.col("id").alias("_q"), F.lit(59).alias("_c"))
    found = top_k_cosine(vectors, vectors, 60, ["x", "y"], "id", "id", exclude=skip)
    assert found.toDF("query", "rank", "found", "score").where("found < 59").count() == found.count() == 60 * 59
