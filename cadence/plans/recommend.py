"""Recommendation jobs: seed resolution, similar items, playlists from
seed requests, and artist similarity.

All rankings go through ``operators.similarity.top_k_cosine``: seeds, requests
or artists meet the catalog block by block, and only candidates that can reach a top-k list leave their task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import storage
from cadence.functions.features import Z_COLUMNS
from cadence.functions.text import lead_artist
from cadence.operators import catalog as cat
from cadence.operators.similarity import Candidates, top_k_cosine
from cadence.plans.building_blocks import (
    Clustering,
    TitleLookup,
    clustering,
    distinct_requests,
    mean_vectors,
    request_seed_ids,
    scaled_catalog,
    text_seed_matches,
    title_lookup,
)
from cadence.plans.catalog_reports import current_artists
from cadence.sources import tables
from cadence.storage import stored

log = logging.getLogger(__name__)

DEFAULT_LENGTH = 20
MAX_LENGTH = 1000


def seed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog details of every id seed of the requests (repeats once)."""
    seeds = (
        tables.seed_requests(spark, tables_dir)
        .where(F.col("track_id").isNotNull())
        .select("request_id", "seed_pos", "track_id")
        .dropDuplicates(["request_id", "seed_pos"])
    )
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=["title", "artists"]).select(
        "track_id", "title", "artists", F.lit(True).alias("_found")
    )
    joined = seeds.join(cur, "track_id", "left")
    return joined.select(
        "request_id", "seed_pos", "track_id", F.coalesce("_found", F.lit(False)).alias("found"), "title", "artists"
    )


def seed_text_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text seeds resolved to catalog tracks by normalised title and artist."""
    return text_seed_matches(spark, tables_dir)


def seed_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: seeds, found by id, matched by text, unknown, whether any
    resolved seed has a vector, and whether the wanted length is valid."""
    req = tables.seed_requests(spark, tables_dir)
    seeds = req.select("request_id", "seed_pos", "track_id", "n_items").dropDuplicates(["request_id", "seed_pos"])
    known = tables.tracks(spark, tables_dir).select("track_id").distinct().withColumn("_known", F.lit(True))
    by_text = text_seed_matches(spark, tables_dir).where("matched").select(
        "request_id", "seed_pos", F.col("track_id").alias("_text_id")
    )
    vectors = scaled_catalog(spark, tables_dir).vectors.select(F.col("track_id").alias("_vid")).withColumn("_has_vec", F.lit(True))
    s = seeds.join(known, "track_id", "left").join(by_text, ["request_id", "seed_pos"], "left")
    by_id = F.col("track_id").isNotNull() & F.coalesce("_known", F.lit(False))
    by_txt = F.col("track_id").isNull() & F.col("_text_id").isNotNull()
    resolved = F.when(by_id, F.col("track_id")).when(by_txt, F.col("_text_id"))
    s = s.select("request_id", "n_items", by_id.alias("_by_id"), by_txt.alias("_by_text"), resolved.alias("_rid"))
    s = s.join(vectors, s["_rid"] == vectors["_vid"], "left")
    agg = s.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_seeds"),
        F.count(F.when(F.col("_by_id"), 1)).cast("int").alias("n_by_id"),
        F.count(F.when(F.col("_by_text"), 1)).cast("int").alias("n_by_text"),
        F.coalesce(F.bool_or(F.coalesce("_has_vec", F.lit(False))), F.lit(False)).alias("usable"),
        F.max("n_items").alias("_n_items"),
    )
    n = F.col("_n_items")
    return agg.select(
        "request_id",
        "n_seeds",
        "n_by_id",
        "n_by_text",
        (F.col("n_seeds") - F.col("n_by_id") - F.col("n_by_text")).cast("int").alias("n_unknown"),
        "usable",
        (n.isNull() | ((n >= 1) & (n <= MAX_LENGTH))).alias("valid_length"),
    )


def request_id_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null seed track ids of the requests."""
    return tables.seed_requests(spark, tables_dir).where(F.col("track_id").isNotNull()).select("track_id").distinct()


def cosine_similarity(spark: SparkSession, tables_dir: str, min_score: float = 0.99) -> DataFrame:
    """Every (seed, catalog track) pair with cosine of scaled vectors at
    least ``min_score``; both sides need a vector, and a track is never
    paired with itself."""
    vectors = scaled_catalog(spark, tables_dir).vectors
    seeds = request_id_seeds(spark, tables_dir).join(vectors, "track_id")
    found = top_k_cosine(
        seeds, vectors, 0, Z_COLUMNS, "track_id", "track_id", skip_self=True, min_score=min_score
    )
    return found.toDF("left_id", "right_id", "score")


def similar_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` catalog tracks most similar to each seed track."""
    vectors = scaled_catalog(spark, tables_dir).vectors
    seeds = request_id_seeds(spark, tables_dir).join(vectors, "track_id")
    ranked = top_k_cosine(seeds, vectors, n, Z_COLUMNS, "track_id", "track_id", skip_self=True)
    return ranked.toDF("seed_id", "rank", "track_id", "score")


def embeddings_similar_items(spark: SparkSession, tables_dir: str, n: int = 10, size: int = 64) -> DataFrame:
    """The ``n`` most similar other vectors for every vector of the embeddings
    table. Vectors of another length or with a missing or infinite number are
    left out; of rows that share an id, the smallest vector counts."""
    x = F.col("embedding")
    whole = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = tables.read_table(spark, tables_dir, "embeddings").where(F.col("vec_id").isNotNull() & whole)
    names = [f"x{i}" for i in range(size)]
    vectors = stored(
        rows.groupBy("vec_id").agg(F.min(x).alias("embedding")).select("vec_id", *[x[i].cast("double").alias(c) for i, c in enumerate(names)]),
        "vectors",
    )
    ranked = top_k_cosine(vectors, vectors, n, names, "vec_id", "vec_id", skip_self=True)
    return ranked.toDF("vec_id", "rank", "neighbour_id", "score")


def similar_items_in_cluster(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most similar tracks to each seed from the seed's own
    cluster of the reproducible clustering."""
    cl = clustering(spark, tables_dir)
    assigned = cl.assigned.select("track_id", *Z_COLUMNS, "cluster")
    seeds = request_id_seeds(spark, tables_dir).join(assigned, "track_id").withColumn("_groups", F.array("cluster"))
    ranked = top_k_cosine(
        seeds, assigned, n, Z_COLUMNS, "track_id", "track_id", skip_self=True,
        query_groups="_groups", cand_group="cluster",
    )
    return ranked.toDF("seed_id", "rank", "track_id", "score")


def approx_similar_items(spark: SparkSession, tables_dir: str, n: int = 10, n_probe: int = 4) -> DataFrame:
    """Approximate ``n`` nearest tracks per seed with an inverted-file
    search: the reproducible clustering partitions the catalog into cells,
    each seed is scored only against the ``n_probe`` cells whose centroids
    are most similar to it, and further ones while those hold fewer than ``n``
    other tracks; scores within those cells are exact."""
    import numpy as np

    cl = clustering(spark, tables_dir)
    assigned = cl.assigned.select("track_id", *Z_COLUMNS, "cluster")
    seeds = request_id_seeds(spark, tables_dir).join(cl.scaled.vectors, "track_id")
    cents = np.array(cl.model.centroids, dtype=np.float64)
    norms = np.sqrt((cents * cents).sum(axis=1))
    unit = np.where(norms[:, None] > 0, cents / np.where(norms > 0, norms, 1.0)[:, None], 0.0)
    # Cosine of each seed to every centroid, as SQL over the seed row.
    sims = [
        F.expr(" + ".join(f"`{c}` * ({float(u)!r}D)" for c, u in zip(Z_COLUMNS, unit[j])))
        for j in range(cl.model.k)
    ]
    ranked_cells = F.array_sort(
        F.array(*[F.struct((-sims[j]).alias("neg"), F.lit(j).alias("cell")) for j in range(cl.model.k)])
    )
    sizes = {row["cluster"]: row["count"] for row in assigned.groupBy("cluster").count().collect()}
    size_of = F.array(*[F.lit(sizes.get(j, 0)).cast("long") for j in range(cl.model.k)])
    # The seed is in one of the cells itself, hence more than n tracks are needed.
    probes = F.aggregate(
        ranked_cells,
        F.struct(F.array().cast("array<int>").alias("cells"), F.lit(0).cast("long").alias("tracks")),
        lambda probed, x: F.when((F.size(probed["cells"]) >= n_probe) & (probed["tracks"] > n), probed).otherwise(
            F.struct(F.concat(probed["cells"], F.array(x["cell"])).alias("cells"), (probed["tracks"] + size_of[x["cell"]]).alias("tracks"))
        ),
        lambda probed: probed["cells"],
    )
    seeds = seeds.withColumn("_groups", probes)
    ranked = top_k_cosine(
        seeds, assigned, n, Z_COLUMNS, "track_id", "track_id", skip_self=True,
        query_groups="_groups", cand_group="cluster",
    )
    return ranked.toDF("seed_id", "rank", "track_id", "score")


@dataclass(frozen=True)
class ServingCatalog:
    """What serving requests needs of the catalog."""

    k: int
    tracks: DataFrame  # track_id, _z columns, cluster
    candidates: DataFrame | Candidates
    titles: TitleLookup


def serving_catalog(spark: SparkSession, tables_dir: str, cl: Clustering) -> ServingCatalog:
    """The catalog made ready once, to serve requests that come in many batches."""
    tracks = stored(cl.assigned.select("track_id", *Z_COLUMNS, "cluster"), "clustered-tracks")
    titles = title_lookup(spark, tables_dir)
    titles = TitleLookup(stored(titles.by_title, "titles"), stored(titles.by_pair, "titles-with-artists"))
    return ServingCatalog(cl.model.k, tracks, Candidates(tracks, Z_COLUMNS, "track_id", "cluster"), titles)


def _unprepared(spark: SparkSession, tables_dir: str, cl: Clustering) -> ServingCatalog:
    """The catalog for serving a single time: each step reads what it needs itself."""
    tracks = cl.assigned.select("track_id", *Z_COLUMNS, "cluster")
    return ServingCatalog(cl.model.k, tracks, tracks, title_lookup(spark, tables_dir))


def _playlists(seeds: DataFrame, settings: DataFrame, catalog: ServingCatalog, cluster_filter) -> DataFrame:
    """Rank candidates for each request against the mean of its seeds.

    ``seeds``: distinct (request_id, track_id) with vectors; ``settings``:
    request_id, ``_len`` (wanted length) and ``_same`` (restrict to the
    seeds' clusters)."""
    # Seeds feed both the query means and the exclusions: resolve them once.
    with_vec = stored(seeds.join(catalog.tracks, "track_id"), "request_seeds")
    means = with_vec.groupBy("request_id").agg(
        *[F.avg(c).alias(c) for c in Z_COLUMNS], F.collect_set("cluster").alias("_seed_clusters")
    )
    q = means.join(settings, "request_id")
    all_cells = F.array(*[F.lit(j) for j in range(catalog.k)])
    q = q.withColumn("_groups", F.when(cluster_filter, F.col("_seed_clusters")).otherwise(all_cells))
    exclude = with_vec.select(F.col("request_id").alias("_q"), F.col("track_id").alias("_c"))
    ranked = top_k_cosine(
        q, catalog.candidates, "_len", Z_COLUMNS, "request_id", "track_id", exclude=exclude,
        query_groups="_groups", cand_group="cluster",
    )
    return ranked.toDF("request_id", "position", "track_id", "score")


def generate_playlist(spark: SparkSession, tables_dir: str, n: int = DEFAULT_LENGTH) -> DataFrame:
    """A ``n``-track playlist per request from its id seeds, with candidates
    only from clusters that hold one of the seeds."""
    cl = clustering(spark, tables_dir)
    seeds = request_seed_ids(spark, tables_dir, with_text=False)
    settings = seeds.select("request_id").distinct().withColumn("_len", F.lit(n))
    return _playlists(seeds, settings, _unprepared(spark, tables_dir, cl), F.lit(True))


def playlist_requests_batch(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Serve every seed request: seeds by id and by resolved text, scored
    against the catalog's fitted scaler (never refitted on seeds); length
    ``n_items`` (20 when null), requests outside 1 to 1000 or without a usable
    seed get no rows. Writes the playlists table and a table of requests that
    got no playlist."""
    cl = clustering(spark, tables_dir)
    playlists = serve_requests(spark, tables_dir, distinct_requests(spark, tables_dir), cl)
    out = output or storage.job_dir(spark, "playlists")
    playlists.write.mode("overwrite").parquet(f"{out}/playlists")
    written = spark.read.parquet(f"{out}/playlists")
    all_req = tables.seed_requests(spark, tables_dir).select("request_id").distinct()
    missing = all_req.join(written.select("request_id").distinct(), "request_id", "left_anti")
    missing.write.mode("overwrite").parquet(f"{out}/no_playlist")
    log.info("playlist_requests_batch: %d requests got no playlist", spark.read.parquet(f"{out}/no_playlist").count())
    return written


def serve_requests(
    spark: SparkSession, tables_dir: str, requests: DataFrame, cl: Clustering, catalog: ServingCatalog | None = None
) -> DataFrame:
    """Playlists for the given seed request rows (any subset of the
    requests table, e.g. one micro-batch of a stream, which then gives the
    ``catalog`` that it made ready before)."""
    catalog = catalog or _unprepared(spark, tables_dir, cl)
    rows = requests.select("request_id", "seed_pos", "track_id", "seed_text", "n_items", "same_cluster")
    by_id = rows.where(F.col("track_id").isNotNull()).select("request_id", "track_id")
    texts = text_seed_matches_for(spark, tables_dir, rows, catalog.titles)
    seeds = by_id.unionByName(texts).distinct()
    # Request-level values repeat on every row; max and bool_or keep the
    # choice deterministic should two rows of one id ever disagree.
    settings = rows.groupBy("request_id").agg(F.max("n_items").alias("_n"), F.bool_or("same_cluster").alias("_same"))
    length = F.coalesce(F.col("_n"), F.lit(DEFAULT_LENGTH))
    settings = settings.where((length >= 1) & (length <= MAX_LENGTH)).select(
        "request_id", length.cast("int").alias("_len"), "_same"
    )
    return _playlists(seeds, settings, catalog, F.coalesce(F.col("_same"), F.lit(False)))


def text_seed_matches_for(spark: SparkSession, tables_dir: str, rows: DataFrame, titles: TitleLookup) -> DataFrame:
    """(request_id, track_id) of the text seeds among ``rows`` that resolve."""
    matched = text_seed_matches(spark, tables_dir, requests=rows, lookup=titles).where("matched")
    return matched.select("request_id", "track_id")


def playlist_artist_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served request: playlist length, distinct lead artists and the
    largest single-lead-artist share."""
    cl = clustering(spark, tables_dir)
    playlists = serve_requests(spark, tables_dir, distinct_requests(spark, tables_dir), cl)
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=["artists"])
    leads = playlists.join(cur.select("track_id", lead_artist(F.col("artists")).alias("lead")), "track_id", "left")
    per_artist = leads.groupBy("request_id", "lead").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_artist.groupBy("request_id").agg(
        F.sum("_n").cast("int").alias("n_items"),
        F.count(F.when(F.col("lead").isNotNull(), 1)).cast("int").alias("n_artists"),
        F.max(F.when(F.col("lead").isNotNull(), F.col("_n"))).alias("_top"),
    )
    return agg.select("request_id", "n_items", "n_artists", (F.col("_top") / F.col("n_items")).alias("max_share"))


def artist_similarity(spark: SparkSession, tables_dir: str, n: int = 5, min_tracks: int = 3) -> DataFrame:
    """For each artist with at least ``min_tracks`` vector-bearing tracks,
    the ``n`` artists whose mean scaled vectors are most similar (ties by
    name in code-point order)."""
    vectors = scaled_catalog(spark, tables_dir).vectors
    credits = current_artists(spark, tables_dir).select("artist", "track_id").distinct()
    means = stored(mean_vectors(credits, "artist", vectors).where(F.col("n_tracks") >= min_tracks), "artist-means")
    ranked = top_k_cosine(means, means, n, Z_COLUMNS, "artist", "artist", skip_self=True)
    return ranked.toDF("artist", "rank", "other_artist", "score")


# Reference SQL (DuckDB) for the ten most similar tracks per seed: the
# scaler fitted over complete current tracks, cosine of scaled vectors.
SIMILAR_ITEMS_SQL = """
WITH cur AS (
  SELECT * FROM tracks QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ingested_at DESC) = 1
), complete_rows AS (
  SELECT track_id, danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo
  FROM cur WHERE NOT (isnan(danceability) OR isnan(energy) OR isnan(loudness) OR isnan(speechiness) OR isnan(acousticness)
    OR isnan(instrumentalness) OR isnan(liveness) OR isnan(valence) OR isnan(tempo))
), st AS (
  SELECT avg(danceability) m1, stddev_samp(danceability) s1, avg(energy) m2, stddev_samp(energy) s2,
         avg(loudness) m3, stddev_samp(loudness) s3, avg(speechiness) m4, stddev_samp(speechiness) s4,
         avg(acousticness) m5, stddev_samp(acousticness) s5, avg(instrumentalness) m6, stddev_samp(instrumentalness) s6,
         avg(liveness) m7, stddev_samp(liveness) s7, avg(valence) m8, stddev_samp(valence) s8, avg(tempo) m9, stddev_samp(tempo) s9
  FROM complete_rows
), v AS (
  SELECT track_id, [(danceability - m1) / s1, (energy - m2) / s2, (loudness - m3) / s3, (speechiness - m4) / s4,
                    (acousticness - m5) / s5, (instrumentalness - m6) / s6, (liveness - m7) / s7, (valence - m8) / s8,
                    (tempo - m9) / s9] AS x
  FROM complete_rows, st
), seeds AS (
  SELECT DISTINCT track_id FROM seed_requests WHERE track_id IS NOT NULL AND track_id IN (SELECT track_id FROM v)
), scored AS (
  SELECT s.track_id AS seed_id, c.track_id, list_cosine_similarity(q.x, c.x) AS score
  FROM seeds s JOIN v q ON q.track_id = s.track_id JOIN v c ON c.track_id <> s.track_id
)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, track_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 6) DESC, track_id) AS rank FROM scored
) WHERE rank <= 10
"""
