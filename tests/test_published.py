"""Tables that are replaced by key, documents of playlists, additions after a
request, and deliveries merged in turn."""

import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadence import storage
from cadence.plans import building_blocks, recommend, request_results
from cadence.sources import tables


def rows_of(table):
    return sorted(map(tuple, table.read().collect()))


def files_in(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names}


def test_relative_checkpoint_setting_is_rejected(spark, monkeypatch):
    for given in ("relative-folder", "~/folder"):
        monkeypatch.setattr(type(spark.sparkContext.getConf()), "get", lambda self, key, default=None, given=given: given)
        with pytest.raises(ValueError):
            storage.checkpoint_root(spark)


def test_documents_keep_texts_exactly(spark, tmp_path):
    """Odd characters, nulls and artist lists come back from JSON; a second run replaces documents."""
    title = 'say "hi",\n\ttwo\\ lines   😀 é\r'
    tracks = spark.createDataFrame(
        [(1, "u1", title, " B ;A;; B", "alb", 5, 1), (1, "u1", "older", "x", "alb", 5, 0), (2, "u2", None, None, "", None, 1)],
        "track_id long, track_uri string, title string, artists string, album_name string, duration_ms long, at int",
    ).withColumn("ingested_at", F.timestamp_seconds("at"))
    lists = spark.createDataFrame([(7, 2, 1), (7, 1, 2), (8, 1, 1)], "request_id long, position int, track_id long")
    published = request_results.document_table(spark, str(tmp_path / "documents"))
    made = request_results.documents(lists, tracks)
    published.put(made)
    first, second = (1, "u2", None, [], "", None), (1, "u1", title, ["B", "A", "B"], "alb", 5)
    assert {r["request_id"]: [tuple(t) for t in r["tracks"]] for r in published.read().collect()} == {7: [first, (2, *second[1:])], 8: [second]}
    published.put(request_results.documents(lists.where("request_id = 8 or position = 1"), tracks))
    assert {r["request_id"]: [tuple(t) for t in r["tracks"]] for r in published.read().collect()} == {7: [first], 8: [second]}
    (path,) = {f for folder in published.current().values() for f in files_in(folder.removeprefix("file:")) if "/part-" in f and '"request_id":8' in open(f).read()}
    assert json.loads(next(line for line in open(path, newline="\n") if '"request_id":8' in line))["tracks"][0]["title"] == title


def test_playlist_documents_job(spark, sf001):
    found = {r["request_id"]: [(t["position"], t["track_uri"]) for t in r["tracks"]] for r in request_results.playlist_documents(spark, sf001).collect()}
    uris = {r["track_id"]: r["track_uri"] for r in tables.tracks(spark, sf001).select("track_id", "track_uri").distinct().collect()}
    want = defaultdict(list)
    for r in recommend.playlist_requests_batch(spark, sf001).collect():
        want[r["request_id"]].append((r["position"], uris[r["track_id"]]))
    assert found == {request: sorted(entries) for request, entries in want.items()}


def quality_by_hand(lists, seeds, times, items):
    held = defaultdict(dict)
    for playlist, track, at in items:
        held[playlist][track] = at
    by_request, seed_sets = defaultdict(set), defaultdict(set)
    for request, track in lists:
        by_request[request].add(track)
    for request, track in seeds:
        seed_sets[request].add(track)
    found = set()
    for request, made in by_request.items():
        at = times[request]
        sharing = [tracks for tracks in held.values() if any(s in tracks and tracks[s] <= at for s in seed_sets[request])]
        hits = sum(any(t in tracks and tracks[t] > at for tracks in sharing) for t in made)
        found.add((request, len(made), hits, hits / len(made)))
    return found


def test_later_additions_equal_brute_force(spark):
    """Made-up requests and playlists, one track in all of them, ties in time among them."""
    draw = random.Random(4)
    items = [(p, t, draw.randrange(20)) for p in range(60) for t in {0, *draw.sample(range(40), 8)}]
    seeds = {(r, draw.choice([0, 0, *range(40)])) for r in range(50) for _ in range(3)}
    lists = {(r, t) for r in range(50) for t in draw.sample(range(45), 6) if (r, t) not in seeds}
    times = {r: draw.randrange(20) for r in range(51)}
    found = request_results.later_additions(
        spark.createDataFrame(sorted(lists), "request_id long, track_id long"), spark.createDataFrame(sorted(seeds), "request_id long, track_id long"),
        spark.createDataFrame(sorted(times.items()), "request_id long, asked_at int"), spark.createDataFrame(items, "playlist_id long, track_id long, added_at int"),
    )
    want = quality_by_hand(lists, seeds, times, items)
    assert {tuple(r) for r in found.collect()} == want and 0 < sum(r[2] for r in want) < sum(r[1] for r in want)


def test_playlist_requests_quality_job(spark, sf001):
    found = request_results.playlist_requests_quality(spark, sf001)
    lists = [(r["request_id"], r["track_id"]) for r in recommend.playlist_requests_batch(spark, sf001).collect()]
    vectors = building_blocks.complete_features(spark, sf001).select("track_id")
    seeds = [(r["request_id"], r["track_id"]) for r in building_blocks.request_seed_ids(spark, sf001).join(vectors, "track_id").collect()]
    times = {r["request_id"]: r["at"] for r in tables.seed_requests(spark, sf001).groupBy("request_id").agg(F.min("requested_at").alias("at")).collect()}
    items = [(r["playlist_id"], r["track_id"], r["added_at"]) for r in building_blocks.kept_items(spark, sf001).collect()]
    assert {tuple(r) for r in found.collect()} == quality_by_hand(lists, seeds, times, items)


def version(r):
    """A row of the merged catalog, comparable also where numbers are NaN."""
    return tuple("nan" if v != v else tuple(v) if isinstance(v, list) else v for v in r)
