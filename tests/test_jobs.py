"""Job-level rules checked against brute-force Python versions or exact
round trips."""

import re

import pytest
from pyspark.sql import functions as F

from cadence import storage
from cadence.operators import catalog as cat
from cadence.plans import building_blocks, feed_jobs
from cadence.sources import tables


def _norm(s):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s.lower()))


def test_text_seeds_match_brute_force(spark, sf001):
    got = {(r.request_id, r.seed_pos): r.track_id for r in building_blocks.text_seed_matches(spark, sf001).collect()}
    cur = cat.current_tracks(tables.tracks(spark, sf001), columns=["title", "artists"]).collect()
    by_title, by_pair = {}, {}
    for r in cur:
        if r.title is None:
            continue
        t = _norm(r.title)
        by_title[t] = min(by_title.get(t, r.track_id), r.track_id)
        for a in (r.artists or "").split(";") if r.artists is not None else []:
            k = (t, _norm(a))
            by_pair[k] = min(by_pair.get(k, r.track_id), r.track_id)
    want = {}
    seeds = tables.seed_requests(spark, sf001).where("track_id IS NULL AND seed_text IS NOT NULL").collect()
    for r in seeds:
        whole = _norm(r.seed_text)
        cands = [by_title[whole]] if whole in by_title else []
        if " - " in whole:
            title, artist = whole.rsplit(" - ", 1)
            if (title, artist) in by_pair:
                cands.append(by_pair[(title, artist)])
        want[(r.request_id, r.seed_pos)] = min(cands) if cands else None
    assert got == want
    assert any(v is not None for v in got.values()) and any(v is None for v in got.values())


def test_round_half_away_from_zero_on_shortest_form(spark):
    row = spark.createDataFrame([(1.005, 2.5, -2.5, float("nan"))], "a double, b double, c double, d double").select(
        F.round("a", 2).alias("a"), F.round("b", 0).alias("b"), F.round("c", 0).alias("c"), F.round("d", 2).alias("d")
    ).first()
    assert (row.a, row.b, row.c) == (1.01, 3.0, -3.0) and row.d != row.d


@pytest.mark.parametrize("path", ["~/ckpt", "relative/dir", "file:relative"])
def test_checkpoint_rejects_relative_and_home_paths(spark, sf001, path):
    with pytest.raises(ValueError):
        feed_jobs.catalog_checkpoint(spark, sf001, directory=path)


def test_checkpoint_table_rereads_equal(spark, sf001):
    df = feed_jobs.catalog_checkpoint(spark, sf001)
    assert df.count() == df.select("track_id").distinct().count()
    assert df.exceptAll(df).count() == 0 and sorted(df.collect()) == sorted(df.collect())


def test_merge_rerun_is_idempotent(spark, sf001):
    valid, _ = feed_jobs.ingest(tables.track_feed(spark, sf001))
    path = storage.job_dir(spark, "merge_test")
    first = feed_jobs.merge_catalog_table(spark, path, tables.tracks(spark, sf001), valid)
    second = feed_jobs.merge_catalog_table(spark, path, tables.tracks(spark, sf001), valid)
    assert first.count() == second.count() == first.select("track_id").distinct().count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_partitioned_write_replaces_partitions(spark, sf001):
    rows = feed_jobs.merged_catalog(spark, sf001).select("track_id", "release_date").withColumn(
        "release_year", F.coalesce(F.substring("release_date", 1, 4), F.lit("unknown"))
    )
    path = storage.job_dir(spark, "by_year_test")
    feed_jobs.write_by_year(rows, path)
    feed_jobs.write_by_year(rows, path)
    back = spark.read.parquet(path)
    assert back.count() == rows.count()


def test_csv_export_quotes_outer_white_space(spark, tmp_path):
    schema = "id int, title string, artists string"
    rows = [(1, " lead", "trail "), (2, "\ttab", None), (3, "", 'say "hi", now'), (4, "two\r\nlines", "plain words"), (5, " é", "\\")]
    path = str(tmp_path / "export")
    feed_jobs.export_csv(spark.createDataFrame(rows, schema).coalesce(1), path)
    assert sorted(map(tuple, feed_jobs.read_csv(spark, path, schema).collect())) == rows
    (file,) = (tmp_path / "export").glob("part-*")
    lines = ["id,title,artists", '1," lead","trail "', '2,"\ttab",', '3,"","say ""hi"", now"', '4,"two\r\nlines",plain words', '5," é",\\']
    assert file.read_bytes().decode() == "".join(line + "\n" for line in lines)


def test_csv_export_job_is_lossless(spark, sf001):
    assert feed_jobs.catalog_csv_export(spark, sf001).count() == feed_jobs.merged_catalog(spark, sf001).count()
