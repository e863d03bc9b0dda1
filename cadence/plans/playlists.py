"""Playlist jobs: cleaning items, playlist profiles, continuation and its
evaluation, playlist similarity, placement counts and co-occurrence.

Placement data is heavily skewed: one track fills about a tenth of all rows
and a few playlists hold thousands of tracks. Every aggregation here first
reduces on a key that spreads the hot track (usually (playlist_id,
track_id)), combines map-side, and only then groups by track.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence import storage
from cadence.functions.features import AUDIO_FEATURES, Z_COLUMNS
from cadence.operators.cooccurrence import frequent_pairs
from cadence.operators.ordinal import number_within
from cadence.operators.similarity import cosine_expr, top_k_cosine
from cadence.plans.building_blocks import POSITION_RANGE, clean_items, clustering, kept_items, mean_vectors, scaled_catalog
from cadence.sources import tables
from cadence.storage import stored

log = logging.getLogger(__name__)


def playlist_items_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean playlist items; writes the cleaned table and logs how many rows
    were exact repeats, local files (null track) and unknown tracks."""
    items = tables.playlist_items(spark, tables_dir)
    known = tables.tracks(spark, tables_dir).select("track_id").distinct().withColumn("_known", F.lit(True))
    distinct_rows = items.distinct()
    report = distinct_rows.join(known, "track_id", "left").agg(
        F.count(F.when(F.col("track_id").isNull(), 1)).alias("local_files"),
        F.count(F.when(F.col("track_id").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown_tracks"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    out = storage.job_dir(spark, "playlist_items_clean")
    clean_items(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/items")
    r = report.first()
    log.info(
        "playlist_items_clean: %d repeats, %d local files, %d unknown tracks",
        items.count() - r["distinct_rows"], r["local_files"], r["unknown_tracks"],
    )
    return spark.read.parquet(f"{out}/items")


def _members_with_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = scaled_catalog(spark, tables_dir)
    return kept_items(spark, tables_dir).select("playlist_id", "track_id").join(scaled.vectors, "track_id")


def playlist_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw audio features of each playlist over its clean tracks that
    have a scaled vector."""
    scaled = scaled_catalog(spark, tables_dir)
    members = kept_items(spark, tables_dir).select("playlist_id", "track_id").join(scaled.raw, "track_id")
    return members.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), *[F.avg(f).alias(f"avg_{f}") for f in AUDIO_FEATURES]
    )


def playlist_cohesion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cosine of each playlist track to the playlist's mean scaled
    vector, for playlists with at least two vector-bearing tracks."""
    members = _members_with_vectors(spark, tables_dir)
    means = members.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), *[F.avg(c).alias(f"_m_{c}") for c in Z_COLUMNS]
    ).where(F.col("n_tracks") >= 2)
    joined = members.join(means, "playlist_id")
    cos = cosine_expr([F.col(c) for c in Z_COLUMNS], [F.col(f"_m_{c}") for c in Z_COLUMNS])
    return joined.groupBy("playlist_id").agg(F.first("n_tracks").alias("n_tracks"), F.avg(cos).alias("cohesion"))


def continuation(seeds: DataFrame, excluded: DataFrame, vectors: DataFrame, n) -> DataFrame:
    """Top ``n`` tracks per playlist against the mean of its seed vectors.

    ``seeds``: (playlist_id, track_id) with vectors; ``excluded``:
    (playlist_id, track_id) never recommended."""
    means = mean_vectors(seeds.select("playlist_id", "track_id"), "playlist_id", vectors)
    exclude = excluded.select(F.col("playlist_id").alias("_q"), F.col("track_id").alias("_c"))
    return top_k_cosine(means, vectors, n, Z_COLUMNS, "playlist_id", "track_id", exclude=exclude)


def playlist_continuation(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The next ``n`` tracks for every playlist: nearest by cosine to the
    mean of its clean vector-bearing tracks, never a track already in it."""
    scaled = scaled_catalog(spark, tables_dir)
    # Items give the means and the exclusions; mean_vectors leaves out those without a vector.
    items = stored(kept_items(spark, tables_dir).select("playlist_id", "track_id"), "playlist-tracks")
    return continuation(items, items, scaled.vectors, n)


def playlist_holdout_eval(spark: SparkSession, tables_dir: str, n: int = 20, min_tracks: int = 10) -> DataFrame:
    """Hide the last fifth of each playlist (at least ``min_tracks``
    vector-bearing tracks), recommend ``n`` from the rest, and count how many
    hidden tracks come back."""
    scaled = scaled_catalog(spark, tables_dir)
    known = scaled.raw.select("track_id")
    members = stored(kept_items(spark, tables_dir).join(known, "track_id"), "playlist-members")
    # Both the numbering and the playlist sizes avoid one window over a whole
    # playlist, so a very long playlist is split over many tasks.
    numbered = number_within(
        members, "playlist_id", [F.col("position"), F.col("added_at"), F.col("track_id")],
        F.floor(F.col("position") / F.lit(POSITION_RANGE)), "_i0",
    )
    counts = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_tracks)
    n_kept = F.col("_n") - F.floor(F.col("_n") / 5)
    # Means, exclusions, hits and sizes are all taken from the split.
    split = stored(
        numbered.join(counts, "playlist_id").select("playlist_id", "track_id", (F.col("_i0") >= n_kept).alias("_held")), "split-playlists"
    )
    kept = split.where(~F.col("_held")).select("playlist_id", "track_id")
    held = split.where(F.col("_held")).select("playlist_id", "track_id")
    recs = continuation(kept, kept, scaled.vectors, n)
    hits = recs.join(held, ["playlist_id", "track_id"]).groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_hits"))
    sizes = split.groupBy("playlist_id").agg(
        F.count(F.when(~F.col("_held"), 1)).cast("int").alias("n_kept"),
        F.count(F.when(F.col("_held"), 1)).cast("int").alias("n_held"),
    )
    out = sizes.join(hits, "playlist_id", "left").select(
        "playlist_id", "n_kept", "n_held", F.coalesce("_hits", F.lit(0)).cast("int").alias("hits")
    )
    return out.withColumn("hit_rate", F.col("hits") / F.col("n_held"))


def similar_playlists(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` playlists whose mean scaled vectors are most similar to
    each playlist's."""
    items = kept_items(spark, tables_dir).select("playlist_id", "track_id")
    # Each playlist is both a query and a candidate: its mean is computed once.
    means = stored(mean_vectors(items, "playlist_id", scaled_catalog(spark, tables_dir).vectors), "playlist-means")
    ranked = top_k_cosine(means, means, n, Z_COLUMNS, "playlist_id", "playlist_id", skip_self=True)
    return ranked.toDF("playlist_id", "rank", "other_id", "score")


def playlist_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sound cluster among a playlist's clustered tracks."""
    cl = clustering(spark, tables_dir)
    items = kept_items(spark, tables_dir).select("playlist_id", "track_id")
    per = items.join(cl.assigned.select("track_id", "cluster"), "track_id").groupBy("playlist_id", "cluster").agg(
        F.count(F.lit(1)).alias("n_tracks")
    )
    total = F.sum("n_tracks").over(Window.partitionBy("playlist_id"))
    return per.select("playlist_id", "cluster", "n_tracks", (F.col("n_tracks") / total).alias("share"))


def track_playlist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct playlists and first placement per track. The first
    aggregation is keyed on (track, playlist), so the hot track's rows spread
    over many tasks; the second sees at most one row per playlist."""
    items = tables.playlist_items(spark, tables_dir).where(F.col("track_id").isNotNull())
    per_pair = items.groupBy("track_id", "playlist_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("added_at").alias("_first")
    )
    return per_pair.groupBy("track_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_playlists"),
        F.min("_first").alias("first_added_at"),
    )


def track_cooccurrence(spark: SparkSession, tables_dir: str, min_playlists: int = 20) -> DataFrame:
    """Pairs of tracks held together by at least ``min_playlists`` clean
    playlists."""
    items = kept_items(spark, tables_dir).select("playlist_id", "track_id")
    return frequent_pairs(items, "playlist_id", "track_id", min_playlists).toDF("track_a", "track_b", "n_playlists")


def _misra_gries(batches, counters: int):
    """Per task: a Misra-Gries summary of track ids with at most
    ``counters`` entries (each count under-estimated by at most the task's
    rows / (counters + 1)), plus the task's row count under id null."""
    totals = None
    n = 0
    for pdf in batches:
        vc = pdf["track_id"].value_counts()
        n += int(vc.sum())
        totals = vc if totals is None else totals.add(vc, fill_value=0)
        if len(totals) > 4 * counters:
            cut = totals.nlargest(counters + 1).iloc[-1]
            totals = totals[totals > cut] - cut
    rows = [(None, n)]
    if totals is not None and len(totals):
        if len(totals) > counters:
            cut = totals.nlargest(counters + 1).iloc[-1]
            totals = totals[totals > cut] - cut
        rows += [(int(k), int(v)) for k, v in totals.items()]
    ids, counts = zip(*rows)
    yield pd.DataFrame({"track_id": pd.array(ids, dtype="Int64"), "n": np.array(counts, np.int64)})


def approx_top_tracks(spark: SparkSession, tables_dir: str, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Heavy-hitter tracks of playlist placements (share of rows at least
    ``min_share``) with approximate counts from mergeable Misra-Gries
    summaries: each task keeps ``counters`` counters, so every count is low
    by at most N / (counters + 1) and memory per task is bounded however
    skewed the data."""
    items = tables.playlist_items(spark, tables_dir).where(F.col("track_id").isNotNull()).select("track_id")
    summaries = items.mapInPandas(lambda it: _misra_gries(it, counters), "track_id bigint, n bigint")
    merged = stored(summaries.groupBy("track_id").agg(F.sum("n").alias("n")), "track_counts")
    total = merged.where(F.col("track_id").isNull()).first()["n"] or 0
    slack = 1.0 / (counters + 1)
    picked = merged.where(F.col("track_id").isNotNull() & (F.col("n") >= (min_share - slack) * total))
    return picked.select("track_id", F.col("n").alias("n_rows_approx"))


def request_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests per client (UTC day of requested_at) with the late
    ones (received more than an hour after) and the largest delay."""
    req = tables.seed_requests(spark, tables_dir)
    one = req.groupBy("request_id").agg(
        F.first("client").alias("client"), F.min("requested_at").alias("requested_at"), F.min("received_at").alias("received_at")
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    return one.groupBy(day.alias("day"), "client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(delay_us > 3_600_000_000, 1)).alias("n_late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_s"),
    )


# Reference SQL (DuckDB) for the placement counts, used to test the job.
TRACK_PLAYLIST_COUNTS_SQL = """
SELECT track_id, count(*) AS n_rows, count(DISTINCT playlist_id) AS n_playlists, min(added_at) AS first_added_at
FROM playlist_items WHERE track_id IS NOT NULL GROUP BY track_id
"""

# Reference SQL (DuckDB) for the cleaned playlist items.
PLAYLIST_ITEMS_CLEAN_SQL = """
WITH kept AS (
  SELECT DISTINCT i.playlist_id, i.track_id, i.position, i.added_at
  FROM playlist_items i WHERE i.track_id IS NOT NULL AND i.track_id IN (SELECT track_id FROM tracks)
), firsts AS (
  SELECT playlist_id, track_id, position, added_at,
         row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY position, added_at) AS rn
  FROM kept
)
SELECT playlist_id, track_id, position,
       CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY position, added_at, track_id) - 1 AS INTEGER) AS new_position,
       added_at
FROM firsts WHERE rn = 1
"""

# Reference SQL (DuckDB) for the daily request report.
REQUEST_DELAY_REPORT_SQL = """
WITH r AS (
  SELECT request_id, first(client) AS client, min(requested_at) AS requested_at, min(received_at) AS received_at
  FROM seed_requests GROUP BY request_id
)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, client, count(*) AS n_requests,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS n_late,
       max(CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT)) AS max_delay_s
FROM r GROUP BY ALL
"""
