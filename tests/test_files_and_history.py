"""CSV files on disk, and the history table merged in turn. All rows are made up."""

import os

from pyspark.sql import functions as F

from cadence.operators import catalog
from cadence.plans import feed_jobs

FILES = [
    '﻿a,"b ""x""\n1",,d\n1,2,"",x\n\n2,5" disc,3,"y\nz"\n',
    "a,b\r\n007,2020-01-01\r\n8,2020-01-02 10:00\r\n",
    "",
    "h1,h2",
    '"one, only"\n1\n',
]


def test_files_on_disk_look_like_texts(spark, tmp_path):
    for number, text in enumerate(FILES):
        folder = tmp_path / f"file_id={number}"
        folder.mkdir()
        (folder / "delivery.csv").write_bytes(text.encode())
    found = sorted(map(tuple, feed_jobs.first_look_at_files(spark, str(tmp_path)).collect()))
    assert found == [
        (0, 1, "a", "int", "1"),
        (0, 2, 'b "x"\n1', "string", "2"),
        (0, 3, "_c2", "int", None),
        (0, 4, "d", "string", "x"),
        (1, 1, "a", "int", "007"),
        (1, 2, "b", "string", "2020-01-01"),
        (3, 1, "h1", "string", None),
        (3, 2, "h2", "string", None),
        (4, 1, "one, only", "int", "1"),
    ]


def test_history_merged_in_turn_equals_history_at_once(spark, tmp_path):
    """Versions that come late, in between and with equal times."""
    rows = [(1, 10, "catalog", None, None, 5), (1, 30, "feed", 2, 1, 6), (2, 10, "catalog", None, None, 7), (1, 20, "feed", 1, 4, 8), (1, 30, "feed", 2, 3, 9), (3, 30, "feed", 2, 2, 1), (1, 30, "catalog", None, None, 2)]
    made = spark.createDataFrame(rows, "track_id long, at long, source string, file_id long, record_no int, popularity int")
    versions = made.withColumn("version_at", F.timestamp_seconds("at")).select("track_id", "version_at", "source", "file_id", "record_no", "popularity")
    path = str(tmp_path / "history")
    feed_jobs.merge_history(spark, path, versions.where("unix_seconds(version_at) <= 10 OR record_no = 1"))
    first = sorted(os.listdir(path))
    merged = feed_jobs.merge_history(spark, path, versions)
    content = sorted(map(str, merged.select(*catalog.HISTORY_COLUMNS).collect()))
    assert content == sorted(map(str, catalog.numbered_versions(versions).select(*catalog.HISTORY_COLUMNS).collect()))
    assert merged.where("track_id = 1").orderBy("version_no").select("popularity").toPandas()["popularity"].tolist() == [5, 8, 2, 6, 9]
    assert merged.where("is_current").count() == 3
    folders = sorted(os.listdir(path))
    assert len(folders) > len(first)
    again = feed_jobs.merge_history(spark, path, versions)
    assert sorted(os.listdir(path)) == folders and again.count() == len(rows)
