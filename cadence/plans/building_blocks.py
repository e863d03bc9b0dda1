"""Shared stages of the jobs: scaled catalog vectors, the reproducible
clustering, clean playlist items and resolved seeds.

Each stage is a plain function of the session and the tables folder, so jobs
compose them declaratively and Catalyst sees one plan per job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.features import AUDIO_FEATURES, Z_COLUMNS, all_numbers
from cadence.functions.text import norm_text
from cadence.operators import catalog as cat
from cadence.operators.kmeans import KMeansModel, fit_lowest_id
from cadence.operators.ordinal import number_within
from cadence.operators.scaling import ScalerModel, fit_scaler
from cadence.sources import tables
from cadence.storage import stored

N_CLUSTERS = 8
N_UPDATES = 20


def current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every track with its nine raw features."""
    return cat.current_tracks(tables.tracks(spark, tables_dir), columns=list(AUDIO_FEATURES))


def complete_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tracks whose nine features are all neither null nor NaN."""
    return current_features(spark, tables_dir).where(all_numbers(AUDIO_FEATURES)).select("track_id", *AUDIO_FEATURES)


@dataclass
class ScaledCatalog:
    raw: DataFrame  # track_id + nine raw features (complete rows only)
    vectors: DataFrame  # track_id + nine _z columns
    scaler: ScalerModel


def scaled_catalog(spark: SparkSession, tables_dir: str) -> ScaledCatalog:
    """Fit the scaler on complete current tracks and scale them.

    The raw features are stored for this run, so that the catalog is deduplicated
    once. Scaling them takes less than reading a second table.
    """
    raw = stored(complete_features(spark, tables_dir), "complete_features")
    scaler = fit_scaler(raw, AUDIO_FEATURES)
    return ScaledCatalog(raw, scaler.transform(raw, keep=("track_id",), suffix="_z"), scaler)


@dataclass
class Clustering:
    scaled: ScaledCatalog
    model: KMeansModel
    assigned: DataFrame  # track_id, _z columns, cluster, distance


def clustering(spark: SparkSession, tables_dir: str, k: int = N_CLUSTERS, max_iter: int = N_UPDATES) -> Clustering:
    """The reproducible k-means of the scaled catalog (lowest-id start)."""
    scaled = scaled_catalog(spark, tables_dir)
    model = fit_lowest_id(scaled.vectors, "track_id", Z_COLUMNS, [k], max_iter)[k]
    assigned = model.assign(scaled.vectors, keep=["track_id", *Z_COLUMNS])
    return Clustering(scaled, model, assigned)


# Playlist positions per numbering task when a playlist is very long.
POSITION_RANGE = 4096


def kept_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist items without repeats, local files or unknown tracks; each
    track once per playlist with its lowest position, then earliest
    added_at. Jobs that need no renumbering start here."""
    items = tables.playlist_items(spark, tables_dir).select("playlist_id", "track_id", "position", "added_at")
    known = tables.tracks(spark, tables_dir).select("track_id").distinct()
    # Collapse repeats per (playlist, track) first: that shuffle is keyed on
    # both columns, so a hot track is spread over many tasks; the semi-join
    # on track_id then sees at most one row per playlist for it.
    first = items.where(F.col("track_id").isNotNull()).groupBy("playlist_id", "track_id").agg(
        F.min(F.struct("position", "added_at")).alias("_first")
    )
    first = first.join(known, "track_id", "left_semi")
    return first.select(
        "playlist_id", "track_id", F.col("_first.position").alias("position"), F.col("_first.added_at").alias("added_at")
    )


def clean_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept playlist items with ``new_position`` numbering each
    playlist's rows from 0 by position (then added_at, then track_id)."""
    # Numbered per range of positions, so a huge playlist spreads over many tasks.
    numbered = number_within(
        kept_items(spark, tables_dir), "playlist_id", [F.col("position"), F.col("added_at"), F.col("track_id")],
        F.floor(F.col("position") / F.lit(POSITION_RANGE)), "new_position",
    )
    return numbered.select("playlist_id", "track_id", "position", F.col("new_position").cast("int"), "added_at")


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed request rows with exact repeats removed."""
    return tables.seed_requests(spark, tables_dir).dropDuplicates()


@dataclass(frozen=True)
class TitleLookup:
    """The smallest id of the current tracks with a normalised title, and with a title and artist."""

    by_title: DataFrame  # _t, _id
    by_pair: DataFrame  # _t, _a, _id


def title_lookup(spark: SparkSession, tables_dir: str) -> TitleLookup:
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=["title", "artists"])
    by_title = cur.select("track_id", norm_text(F.col("title")).alias("_t")).where(F.col("_t").isNotNull())
    by_pair = cur.select(
        "track_id",
        norm_text(F.col("title")).alias("_t"),
        F.explode(F.array_distinct(F.transform(F.split("artists", ";", -1), norm_text))).alias("_a"),
    )
    return TitleLookup(
        by_title.groupBy("_t").agg(F.min("track_id").alias("_id")),
        by_pair.groupBy("_t", "_a").agg(F.min("track_id").alias("_id")),
    )


def text_seed_matches(
    spark: SparkSession, tables_dir: str, requests: DataFrame | None = None, lookup: TitleLookup | None = None
) -> DataFrame:
    """Resolve text seeds: one row per distinct (request_id, seed_pos) with
    null track_id and non-null seed_text; ``track_id`` is the smallest
    matching catalog id or null.

    A track matches when its normalised current title equals the normalised
    text, or equals the part before the text's last ' - ' while one of its
    normalised ';'-separated artists equals the part after. Both match kinds
    are equi-joins on normalised keys, so no pairs are enumerated.
    ``requests`` limits the work to those request rows (default: the whole
    seed_requests table); ``lookup`` is the catalog's, if it is at hand.
    """
    source = tables.seed_requests(spark, tables_dir) if requests is None else requests
    seeds = (
        source.where(F.col("track_id").isNull() & F.col("seed_text").isNotNull())
        .select("request_id", "seed_pos", "seed_text")
        .dropDuplicates(["request_id", "seed_pos", "seed_text"])
    )
    seeds = seeds.withColumn("_whole", norm_text(F.col("seed_text")))
    whole = F.col("_whole")
    from_end = F.locate(" - ", F.reverse(whole))  # 1-based start of the last ' - ', counted from the end
    cut = F.length(whole) - from_end - 2  # characters before the last ' - '
    seeds = seeds.select(
        "request_id",
        "seed_pos",
        "seed_text",
        "_whole",
        F.when(from_end > 0, F.substring(whole, F.lit(1), cut)).alias("_title"),
        F.when(from_end > 0, F.substring(whole, cut + 4, F.length(whole))).alias("_artist"),
    )
    lookup = lookup or title_lookup(spark, tables_dir)
    title_best, pair_best = lookup.by_title, lookup.by_pair
    m1 = seeds.join(title_best, seeds["_whole"] == title_best["_t"], "left").select(
        "request_id", "seed_pos", "seed_text", F.col("_id").alias("_id1"), "_title", "_artist"
    )
    m2 = m1.join(
        pair_best, (m1["_title"] == pair_best["_t"]) & (m1["_artist"] == pair_best["_a"]), "left"
    ).select("request_id", "seed_pos", "seed_text", F.least("_id1", "_id").alias("track_id"))
    return m2.select(
        "request_id", "seed_pos", "seed_text", F.col("track_id").isNotNull().alias("matched"), "track_id"
    )


def request_seed_ids(spark: SparkSession, tables_dir: str, with_text: bool = True) -> DataFrame:
    """Distinct (request_id, track_id) seeds of every request: ids given
    directly plus, when ``with_text``, the tracks text seeds resolve to."""
    req = tables.seed_requests(spark, tables_dir)
    by_id = req.where(F.col("track_id").isNotNull()).select("request_id", "track_id")
    if with_text:
        by_text = text_seed_matches(spark, tables_dir).where("matched").select("request_id", "track_id")
        by_id = by_id.unionByName(by_text)
    return by_id.distinct()


def request_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with its playlist length and cluster option."""
    req = tables.seed_requests(spark, tables_dir)
    return req.groupBy("request_id").agg(
        F.max("n_items").alias("n_items"),
        F.bool_or("same_cluster").alias("same_cluster"),
    )


def mean_vectors(members: DataFrame, group_col: str, vectors: DataFrame) -> DataFrame:
    """Mean scaled vector per group over its members that have a vector;
    ``members`` holds distinct (group, track_id) rows."""
    joined = members.join(vectors, "track_id")
    n = F.count(F.lit(1))
    # Vectors are complete, so one count serves all means. Fewer numbers are shuffled than with avg.
    return joined.groupBy(group_col).agg(n.alias("n_tracks"), *[(F.sum(c) / n).alias(c) for c in Z_COLUMNS])
