"""Jobs on the catalog with its deliveries merged in."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import storage
from cadence.functions.text import norm_text
from cadence.operators import catalog as cat
from cadence.plans.building_blocks import clustering, distinct_requests
from cadence.plans.clusters import centroids_df, silhouette_of
from cadence.plans.feed_jobs import ingest, merged_catalog
from cadence.plans.recommend import serve_requests
from cadence.sources import tables
from cadence.storage import stored

log = logging.getLogger(__name__)


def same_song_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks whose song the merged catalog lists under several ids.

    Returns ``track_id``, ``song_id`` (the song's smallest id) and ``n_tracks``."""
    return songs(stored(merged_catalog(spark, tables_dir).select("track_id", "title", "artists"), "merged-titles"))


def songs(tracks: DataFrame) -> DataFrame:
    """Two tracks are one song if title and set of artists are equal but for case and white space.

    Tracks without a title or an artist belong to no song."""
    names = F.filter(F.transform(F.split("artists", ";", -1), norm_text), lambda name: name != "")
    rows = tracks.select("track_id", norm_text(F.col("title")).alias("song_title"), F.array_sort(F.array_distinct(names)).alias("credits"))
    rows = rows.where((F.col("song_title") != "") & (F.size("credits") > 0))
    found = rows.groupBy("song_title", "credits").agg(F.min("track_id").alias("song_id"), F.count("*").alias("n_tracks")).where(F.col("n_tracks") > 1)
    return rows.join(found, ["song_title", "credits"]).select("track_id", "song_id", "n_tracks")


def playlists_from_deliveries(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole recommender, from delivered files to playlists.

    Deliveries are checked and merged into the catalog, scaler and clusters are fitted
    anew on the result, and every request is served from it. Writes to ``output`` (by
    default a new folder): ``quarantine`` with the reason for each rejected record,
    ``tracks.parquet`` with the merged catalog, ``scaler``, ``centroids`` and
    ``playlists``. Returns the playlists with the source of every track."""
    out = output or storage.job_dir(spark, "recommender")
    valid, rejected = ingest(tables.track_feed(spark, tables_dir))
    rejected.write.parquet(f"{out}/quarantine")
    merged = cat.upsert(tables.tracks(spark, tables_dir), valid)
    # Written as a catalog of its own, so that all later steps read it like any other.
    merged.withColumn("ingested_at", F.col("version_at")).write.parquet(f"{out}/tracks.parquet")

    fitted = clustering(spark, out)
    fitted.scaled.scaler.save(spark, f"{out}/scaler")
    centroids_df(spark, fitted).write.parquet(f"{out}/centroids")
    score = silhouette_of(fitted).first()
    log.info("playlists_from_deliveries: silhouette %.6f over %d tracks", score["silhouette"], score["n_points"])

    playlists = serve_requests(spark, out, distinct_requests(spark, tables_dir), fitted)
    sources = tables.tracks(spark, out).select("track_id", "source")
    playlists.join(sources, "track_id").select("request_id", "position", "track_id", "score", "source").write.parquet(f"{out}/playlists")
    return spark.read.parquet(f"{out}/playlists")
