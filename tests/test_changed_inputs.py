"""Jobs see the tables as they are at each run, and edge values have defined results."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cadence import storage
from cadence.functions.text import lower
from cadence.plans import building_blocks, feed_jobs
from cadence.plans.catalog_reports import feature_correlation


@pytest.fixture
def small_catalog(spark, data_root, tmp_path):
    """A tracks table of several files in a folder of its own."""
    tracks = spark.read.parquet(os.path.join(data_root, "sf0.001", "tracks.parquet"))
    tracks.where("track_id % 2 = 0").coalesce(1).write.parquet(str(tmp_path / "tracks.parquet"))
    return tracks, str(tmp_path)


def test_new_files_count_in_the_next_run(small_catalog):
    tracks, folder = small_catalog
    before = building_blocks.scaled_catalog(tracks.sparkSession, folder).vectors.count()
    tracks.where("track_id % 2 = 1").coalesce(1).write.parquet(f"{folder}/delivery")
    shutil.copy(glob.glob(f"{folder}/delivery/*.parquet")[0], f"{folder}/tracks.parquet/later.parquet")  # unseen by Spark
    assert building_blocks.scaled_catalog(tracks.sparkSession, folder).vectors.count() > before


def test_constant_feature_has_no_correlation(small_catalog, tmp_path_factory):
    tracks, _ = small_catalog
    folder = str(tmp_path_factory.mktemp("constant"))
    tracks.withColumn("energy", F.lit(0.5)).write.parquet(f"{folder}/tracks.parquet")
    rows = feature_correlation(tracks.sparkSession, folder).collect()
    assert len(rows) == 81
    assert all((r["corr"] is None) == ("energy" in (r["feature_a"], r["feature_b"])) for r in rows)


def test_year_without_rows_loses_its_folder(spark, tmp_path):
    rows = spark.createDataFrame([(1, "1999"), (2, "2001")], "track_id long, release_year string")
    feed_jobs.write_by_year(rows, str(tmp_path / "years"))
    feed_jobs.write_by_year(rows.withColumn("release_year", F.lit("2001")), str(tmp_path / "years"))
    assert spark.read.parquet(str(tmp_path / "years")).count() == 2


def test_sigma_has_one_lower_case(spark):
    row = spark.range(1).select(lower(F.lit("ΟΔΟΣ")).alias("a"), lower(F.lit("οδοσ")).alias("b"), lower(F.lit("οδος")).alias("c")).first()
    assert row["a"] == row["b"] == row["c"]


def test_unexpanded_home_folder_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: "file:/work/~/ckpt")
    with pytest.raises(ValueError):
        storage.checkpoint_root(spark)
