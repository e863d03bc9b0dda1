"""Searches for playlists: what they hide, exclude and compute once."""

import pytest
from pyspark.sql import functions as F

from cadence.plans import building_blocks, playlists


@pytest.fixture
def searches(monkeypatch):
    """The queries and exclusions given to each search."""
    seen = []
    search = playlists.top_k_cosine

    def kept(queries, *given, exclude=None, **more):
        seen.append((queries, exclude))
        return search(queries, *given, exclude=exclude, **more)

    monkeypatch.setattr(playlists, "top_k_cosine", kept)
    return seen


@pytest.mark.parametrize("job", [playlists.playlist_holdout_eval, playlists.playlist_continuation, playlists.similar_playlists])
def test_items_are_cleaned_once(spark, sf001, searches, job):
    """The search reads what was cleaned before, rather than cleaning the items again for each of its steps."""
    job(spark, sf001)
    for table in searches[0]:
        assert table is None or not any("playlist_items" in file for file in table.inputFiles())


def test_last_fifth_of_each_playlist_is_hidden(spark, sf001, searches):
    found = {r["playlist_id"]: (r["n_kept"], r["n_held"]) for r in playlists.playlist_holdout_eval(spark, sf001).collect()}
    known = {r["track_id"] for r in building_blocks.scaled_catalog(spark, sf001).vectors.select("track_id").collect()}
    tracks = {}
    for row in building_blocks.clean_items(spark, sf001).orderBy("playlist_id", "new_position").collect():
        if row["track_id"] in known:
            tracks.setdefault(row["playlist_id"], []).append(row["track_id"])
    tracks = {p: own for p, own in tracks.items() if len(own) >= 10}
    assert found == {p: (len(own) - len(own) // 5, len(own) // 5) for p, own in tracks.items()}
    excluded = {tuple(r) for r in searches[0][1].select(F.col("_q"), F.col("_c")).collect()}
    assert excluded == {(p, t) for p, own in tracks.items() for t in own[: len(own) - len(own) // 5]}
