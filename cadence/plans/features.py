"""Feature jobs: assembling, fitting the scaler and scaling audio vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import storage
from cadence.functions.features import AUDIO_FEATURES, Z_COLUMNS, all_numbers
from cadence.operators.scaling import fit_scaler
from cadence.plans.building_blocks import current_features, scaled_catalog

log = logging.getLogger(__name__)


def assemble_vectors(current: DataFrame, features=AUDIO_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Pack features into one ``array<double>`` per row with MLlib's
    ``VectorAssembler`` (``handleInvalid="skip"`` drops rows with a null or
    NaN feature). Returns ``(vectors, skipped)``; ``skipped`` is a one-row
    count of the dropped rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    src = current.select("track_id", *[F.col(f).cast("double").alias(f) for f in features])
    assembler = VectorAssembler(inputCols=list(features), outputCol="_vec", handleInvalid="skip")
    vectors = assembler.transform(src).select("track_id", vector_to_array("_vec").alias("features"))
    skipped = src.agg(F.count(F.when(~all_numbers(features), F.lit(1))).alias("n_skipped"))
    return vectors, skipped


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine audio features of each current track as one vector, in the
    fixed feature order; incomplete tracks are skipped and counted."""
    vectors, skipped = assemble_vectors(current_features(spark, tables_dir))
    log.info("assemble_features skipped %d incomplete tracks", skipped.first()["n_skipped"])
    return vectors


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled vectors divided per dimension by the sample deviation
    (no centring) with MLlib's ``StandardScaler``; the fitted model, with its
    means and deviations, is saved for scaling new rows."""
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vectors, _ = assemble_vectors(current_features(spark, tables_dir))
    vec = vectors.select("track_id", array_to_vector("features").alias("_vec"))
    model = StandardScaler(inputCol="_vec", outputCol="_scaled", withMean=False, withStd=True).fit(vec)
    model.write().overwrite().save(storage.job_dir(spark, "scale_features_model"))
    return model.transform(vec).select("track_id", vector_to_array("_scaled").alias("features_scaled"))


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over complete current
    tracks, saved as the fitted scaler for reuse on new rows."""
    from cadence.plans.building_blocks import complete_features

    model = fit_scaler(complete_features(spark, tables_dir), AUDIO_FEATURES)
    model.save(spark, storage.job_dir(spark, "scaler"))
    return model.as_dataframe(spark)


def catalog_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete current track's features centred and scaled to unit
    sample deviation; writes the fitted scaler and the scaled table."""
    scaled = scaled_catalog(spark, tables_dir)
    out = storage.job_dir(spark, "catalog_scaled_features")
    scaled.scaler.save(spark, f"{out}/scaler")
    scaled.vectors.write.mode("overwrite").parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors").select("track_id", *Z_COLUMNS)
