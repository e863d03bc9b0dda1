"""What becomes of generated playlists: documents for the web app, and how well
they foresee what people add later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import storage
from cadence.functions.features import AUDIO_FEATURES, all_numbers
from cadence.functions.text import strip_ws
from cadence.operators import catalog as cat
from cadence.operators.keyed_table import KeyedTable
from cadence.plans.building_blocks import current_features, kept_items, request_seed_ids
from cadence.plans.recommend import playlist_requests_batch
from cadence.sources import tables
from cadence.storage import stored

ENTRY = "struct<position:int,track_uri:string,title:string,artists:array<string>,album_name:string,duration_ms:bigint>"
DOCUMENT = f"request_id bigint, tracks array<{ENTRY}>"


def playlist_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One JSON document per generated playlist, with all that is needed to show it.

    Documents lie in ``folder`` (by default a new one). Publishing there again replaces
    the documents of requests that are served again. Returns the documents read back."""
    playlists = playlist_requests_batch(spark, tables_dir)
    published = document_table(spark, folder or storage.job_dir(spark, "playlist-documents"))
    published.put(stored(documents(playlists, tables.tracks(spark, tables_dir)), "new-documents"))
    return published.read()


def document_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ("request_id",), T.StructType.fromDDL(DOCUMENT), kind="json")


def documents(playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """A row per request with its tracks in playlist order, described by their current catalog version.

    A playlist has at most a thousand tracks, so each fits one row."""
    current = cat.current_tracks(tracks, columns=["track_uri", "title", "artists", "album_name", "duration_ms"])
    names = F.filter(F.transform(F.split("artists", ";", -1), strip_ws), lambda name: name != "")
    entry = F.struct(
        F.col("position").cast("int").alias("position"), "track_uri", "title",
        F.coalesce(names, F.array().cast("array<string>")).alias("artists"), "album_name", "duration_ms",
    )
    entries = playlists.select("request_id", "position", "track_id").join(current, "track_id").select("request_id", entry.alias("entry"))
    return entries.groupBy("request_id").agg(F.array_sort(F.collect_list("entry")).alias("tracks"))


def playlist_requests_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many generated tracks people later added to playlists that held the request's seeds."""
    playlists = playlist_requests_batch(spark, tables_dir)
    usable = current_features(spark, tables_dir).where(all_numbers(AUDIO_FEATURES)).select("track_id")
    seeds = request_seed_ids(spark, tables_dir).join(usable, "track_id", "left_semi")
    times = tables.seed_requests(spark, tables_dir).groupBy("request_id").agg(F.min("requested_at").alias("asked_at"))
    return later_additions(playlists, seeds, times, kept_items(spark, tables_dir))


def later_additions(playlists: DataFrame, seeds: DataFrame, times: DataFrame, items: DataFrame) -> DataFrame:
    """Per request of ``playlists``: ``n_items``, ``hits`` and ``hit_rate``.

    A generated track is a hit if some playlist of ``items`` got it after the request's
    time (``times.asked_at``) and one of the request's ``seeds`` not after it. Of a seed
    and a generated track, only the rarer one's playlists are looked through, so a track
    that sits in most playlists costs no more than the others.
    """
    held = stored(items.select("playlist_id", "track_id", "added_at"), "held-tracks")
    counts = stored(held.groupBy("track_id").agg(F.count("*").alias("n")), "held-counts")
    generated = playlists.select("request_id", "track_id").join(counts, "track_id").select("request_id", F.col("track_id").alias("result"), F.col("n").alias("n_result"))
    known = seeds.join(counts, "track_id").select("request_id", F.col("track_id").alias("seed"), F.col("n").alias("n_seed"))
    pairs = generated.join(known, "request_id").join(times, "request_id")
    by_seed = F.col("n_seed") <= F.col("n_result")
    pairs = pairs.select(
        "request_id", "result", "asked_at", by_seed.alias("by_seed"),
        F.when(by_seed, F.col("seed")).otherwise(F.col("result")).alias("rarer"),
        F.when(by_seed, F.col("result")).otherwise(F.col("seed")).alias("other"),
    )

    def in_time(added, is_seed):
        return F.when(is_seed, F.col(added) <= F.col("asked_at")).otherwise(F.col(added) > F.col("asked_at"))

    first = held.select("playlist_id", F.col("track_id").alias("rarer"), F.col("added_at").alias("rarer_at"))
    second = held.select("playlist_id", F.col("track_id").alias("other"), F.col("added_at").alias("other_at"))
    met = pairs.join(first, "rarer").where(in_time("rarer_at", F.col("by_seed")))
    met = met.join(second, ["playlist_id", "other"]).where(in_time("other_at", ~F.col("by_seed")))
    hits = met.select("request_id", "result").distinct().groupBy("request_id").agg(F.count("*").alias("n_hits"))
    sizes = playlists.groupBy("request_id").agg(F.count("*").cast("int").alias("n_items"))
    found = F.coalesce(F.col("n_hits"), F.lit(0)).cast("int")
    return sizes.join(hits, "request_id", "left").select("request_id", "n_items", found.alias("hits"), (found / F.col("n_items")).alias("hit_rate"))
