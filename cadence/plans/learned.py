"""Jobs that learn from data: recommendations from what owners hold, and genre
families from how tracks sound."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.features import Z_COLUMNS
from cadence.functions.text import genre_canonical
from cadence.operators import catalog as cat
from cadence.operators.factorization import factorize, recommend
from cadence.plans.building_blocks import kept_items, scaled_catalog
from cadence.sources import tables
from cadence.storage import stored

log = logging.getLogger(__name__)


def owner_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks that each owner holds: ``user``, ``item``, and ``weight``, the number of the owner's playlists with it."""
    owners = tables.playlists(spark, tables_dir).select("playlist_id", F.col("owner_id").alias("user"))
    items = kept_items(spark, tables_dir).select("playlist_id", F.col("track_id").alias("item"))
    return items.join(owners, "playlist_id").groupBy("user", "item").agg(F.count("*").alias("weight"))


def owner_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` tracks that each playlist owner most probably likes but has in no playlist.

    Learned from which owners hold which tracks. Returns ``owner_id``, ``rank`` (from 1),
    ``track_id`` and ``score``; owners without a known track get no rows."""
    held = stored(owner_tracks(spark, tables_dir), "owner-tracks")
    return recommend(factorize(held), held, n).toDF("owner_id", "rank", "track_id", "score")


def known_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``track_id`` and ``family`` of tracks whose current genres all belong to one family of the genre list."""
    genres = tables.genres(spark, tables_dir).select(F.col("name").alias("genre"), "family")
    current = cat.current_rows(tables.tracks(spark, tables_dir).select("track_id", "ingested_at", "genre"))
    listed = current.select("track_id", genre_canonical(F.col("genre")).alias("genre")).join(F.broadcast(genres), "genre")  # a fixed, short list
    families = listed.groupBy("track_id").agg(F.min("family").alias("family"), F.max("family").alias("_last"))
    return families.where(F.col("family") == F.col("_last")).select("track_id", "family")


def genre_family_from_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A genre family for every track with a feature vector, by how it sounds.

    Logs how often known families are predicted right."""
    vectors = scaled_catalog(spark, tables_dir).vectors
    known = known_families(spark, tables_dir)
    found = stored(predicted_labels(vectors, known, "track_id", "family", Z_COLUMNS), "families")
    total, right = found.join(known.withColumnRenamed("family", "own"), "track_id").agg(F.count("*"), F.count(F.when(F.col("own") == F.col("family"), 1))).first()
    log.info("genre_family_from_audio: %d of %d known families predicted right", right, total)
    return found


def predicted_labels(rows: DataFrame, known: DataFrame, id_col: str, label_col: str, columns, folds: int = 3, trees: int = 24, depth: int = 8, seed: int = 42) -> DataFrame:
    """A label for every row of ``rows``, learned from the ``known`` labels of other rows.

    Rows are dealt to ``folds`` by a hash of their id. The forest that labels a fold never
    saw that fold, so a row's own label can't reach its prediction. Returns ``id_col`` and
    ``label_col``; without any known label, no rows. Where all known labels lie in one
    fold, its rows get the first label by name."""
    names = [row[0] for row in known.select(label_col).distinct().orderBy(label_col).collect()]  # one row per label
    if not names:
        return rows.select(id_col, F.lit(None).cast("string").alias(label_col)).limit(0)
    number = F.array_position(F.array(*map(F.lit, names)), F.col(label_col)) - 1
    fold = F.pmod(F.xxhash64(id_col), F.lit(folds)).cast("int")
    labelled = rows.join(known.select(id_col, number.cast("double").alias("label")), id_col, "left")
    table = stored(labelled.select(id_col, fold.alias("fold"), "label", F.array(*[F.col(c) for c in columns]).alias("x")), "fold-rows")
    table = table.withColumn("features", array_to_vector("x"))

    def labelled_fold(number: int) -> DataFrame:
        others = table.where(F.col("label").isNotNull() & (F.col("fold") != number))
        if others.isEmpty():
            return table.where(F.col("fold") == number).select(id_col, F.lit(0.0).alias("prediction"))
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(others)
        return model.transform(table.where(F.col("fold") == number)).select(id_col, "prediction")

    found = reduce(DataFrame.unionByName, map(labelled_fold, range(folds)))
    return found.select(id_col, F.array(*map(F.lit, names))[F.col("prediction").cast("int")].alias(label_col))
