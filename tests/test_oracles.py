"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from cadence.plans import catalog_reports, playlists, recommend

TABLES = ("tracks", "track_feed", "playlists", "playlist_items", "seed_requests", "genres")

CASES = [
    (playlists.track_playlist_counts, playlists.TRACK_PLAYLIST_COUNTS_SQL, ["track_id"]),
    (playlists.playlist_items_clean, playlists.PLAYLIST_ITEMS_CLEAN_SQL, ["playlist_id", "track_id"]),
    (playlists.request_delay_report, playlists.REQUEST_DELAY_REPORT_SQL, ["day", "client"]),
    (catalog_reports.key_mode_distribution, catalog_reports.KEY_MODE_DISTRIBUTION_SQL, ["key", "mode"]),
    (catalog_reports.feature_histogram, catalog_reports.FEATURE_HISTOGRAM_SQL, ["feature", "bin"]),
    (catalog_reports.release_year_trends, catalog_reports.RELEASE_YEAR_TRENDS_SQL, ["release_year"]),
    (catalog_reports.genre_normalize, catalog_reports.GENRE_NORMALIZE_SQL, ["raw_genre"]),
    (recommend.similar_items, recommend.SIMILAR_ITEMS_SQL, ["seed_id", "rank"]),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, key):
    got_df = job(spark, sf001)
    cols = got_df.columns
    got = {tuple(_norm(r[k]) for k in key): r for r in got_df.collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = {}
    for row in res.fetchall():
        d = dict(zip(names, row))
        want[tuple(_norm(d[k]) for k in key)] = d
    assert set(got) == set(want)
    for k, r in got.items():
        for c in cols:
            assert _same(r[c], want[k][c]), (k, c, r[c], want[k][c])
