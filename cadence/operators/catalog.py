"""The current catalog and the merge of feed versions into it.

The raw catalog holds one row per (track version, genre listing): rows of a
track that share ``ingested_at`` form one version and differ only in genre,
and a few rows are exact copies. The *current* version of a track is the one
with the greatest ``ingested_at``.

Both helpers below need one shuffle on ``track_id``; the one-row-per-track
form aggregates map-side first (``max_by`` is a partial aggregate), so only
one row per track and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import genre_norm
from cadence.operators.ordinal import number_within

VERSION_COLUMNS = (
    "track_uri",
    "title",
    "artists",
    "album_name",
    "release_date",
    "duration_ms",
    "popularity",
    "explicit",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
)


def current_rows(tracks: DataFrame) -> DataFrame:
    """All rows of each track's current version (one per genre listing,
    exact copies included)."""
    # The max is combined map-side, so a track with very many copies never
    # sits in one task; the semi-join on (track_id, ingested_at) is a plain
    # shuffle join that adaptive execution can split when one key is hot.
    latest = tracks.groupBy("track_id").agg(F.max("ingested_at").alias("ingested_at"))
    return tracks.join(latest, ["track_id", "ingested_at"], "left_semi").select(*tracks.columns)


def current_tracks(tracks: DataFrame, columns=None) -> DataFrame:
    """One row per track_id with the current version's values (without genre).

    ``columns`` limits the carried columns, so the scan reads only those.
    """
    cols = [c for c in (columns or [c for c in tracks.columns if c not in ("track_id", "genre")])
            if c not in ("track_id", "genre", "ingested_at")]
    packed = F.struct(F.col("ingested_at"), *[F.col(c) for c in cols])
    picked = tracks.groupBy("track_id").agg(F.max_by(packed, F.col("ingested_at")).alias("_v"))
    return picked.select("track_id", *[F.col(f"_v.{c}").alias(c) for c in cols], F.col("_v.ingested_at").alias("ingested_at"))


def catalog_versions(tracks: DataFrame) -> DataFrame:
    """One row per (track_id, ingested_at) version of the raw catalog, with
    ``genres``: the sorted distinct normalised genres of the version's rows."""
    packed = F.struct(*[F.col(c) for c in VERSION_COLUMNS + ("album_id",)])
    agg = tracks.groupBy("track_id", "ingested_at").agg(
        F.any_value(packed).alias("_v"),
        F.array_sort(F.collect_set(genre_norm(F.col("genre")))).alias("genres"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "track_id",
        "ingested_at",
        *[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS + ("album_id",)],
        "genres",
        "n_rows",
    )


def dedup_catalog(tracks: DataFrame) -> DataFrame:
    """One row per track: current title, artists, popularity and ingested_at,
    its current genre list, and how many versions and rows it had."""
    versions = catalog_versions(tracks.select("track_id", "ingested_at", "genre", *VERSION_COLUMNS, "album_id"))
    packed = F.struct("ingested_at", "title", "artists", "popularity", "genres")
    agg = versions.groupBy("track_id").agg(
        F.max_by(packed, F.col("ingested_at")).alias("_v"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.sum("n_rows").cast("int").alias("n_rows"),
    )
    return agg.select(
        "track_id",
        F.col("_v.title").alias("title"),
        F.col("_v.artists").alias("artists"),
        F.col("_v.popularity").alias("popularity"),
        F.col("_v.ingested_at").alias("ingested_at"),
        F.col("_v.genres").alias("genres"),
        "n_versions",
        "n_rows",
    )


UPSERT_COLUMNS = (
    "track_id",
    "track_uri",
    "title",
    "artists",
    "album_id",
    "album_name",
    "release_date",
    "duration_ms",
    "popularity",
    "explicit",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
    "genres",
    "version_at",
    "source",
)

# What a merged table carries besides, so that later deliveries can be merged into it:
# the winning feed record, and the time of the catalog version that gave ``album_id``.
MERGE_COLUMNS = ("file_id", "record_no", "album_at")

# Tie order among versions with the same time: catalog before feed.
SOURCE_RANK = {"catalog": 0, "feed": 1}


def all_versions(tracks: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Every version of every track from both inputs, with ordering columns
    ``version_at``, ``source``, ``_src_rank``, ``file_id``, ``record_no``."""
    cat = catalog_versions(tracks).select(
        "track_id",
        *VERSION_COLUMNS,
        "album_id",
        "genres",
        F.col("ingested_at").alias("version_at"),
        F.lit("catalog").alias("source"),
        F.lit(SOURCE_RANK["catalog"]).alias("_src_rank"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("int").alias("record_no"),
    )
    g = genre_norm(F.col("genre"))
    feed = feed_valid.select(
        "track_id",
        *VERSION_COLUMNS,
        F.lit(None).cast("bigint").alias("album_id"),
        F.when(g.isNull(), F.array().cast("array<string>")).otherwise(F.array(g)).alias("genres"),
        F.col("delivered_at").alias("version_at"),
        F.lit("feed").alias("source"),
        F.lit(SOURCE_RANK["feed"]).alias("_src_rank"),
        "file_id",
        "record_no",
    )
    return cat.unionByName(feed)


def upsert(tracks: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Merge feed versions into the catalog: one row per track_id with the
    newest version's values (ties: feed over catalog, then higher file_id,
    then higher record_no). ``album_id`` is the catalog's latest value.

    Also carries ``file_id`` and ``record_no`` of the winning feed record
    (null for catalog versions) so that re-merging a written result with the
    same feed is a fixed point.
    """
    versions = all_versions(tracks, feed_valid)
    order = F.struct(
        "version_at",
        "_src_rank",
        F.coalesce("file_id", F.lit(-1)).alias("_f"),
        F.coalesce("record_no", F.lit(-1)).alias("_r"),
    )
    payload = F.struct(*[F.col(c) for c in UPSERT_COLUMNS if c not in ("track_id", "album_id")], "file_id", "record_no")
    album = F.when(F.col("source") == "catalog", F.struct("version_at", "album_id"))
    agg = versions.groupBy("track_id").agg(
        F.max_by(payload, order).alias("_v"),
        F.max(album).alias("_album"),
    )
    out = agg.select(
        "track_id",
        *[F.col(f"_v.{c}").alias(c) for c in UPSERT_COLUMNS if c not in ("track_id", "album_id")],
        F.col("_album.album_id").alias("album_id"),
        F.col("_v.file_id").alias("file_id"),
        F.col("_v.record_no").alias("record_no"),
        F.col("_album.version_at").alias("album_at"),
    )
    return out.select(*UPSERT_COLUMNS, *MERGE_COLUMNS)


def merge_into(existing: DataFrame, tracks: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Re-merge a previously written upsert result with new inputs.

    Existing rows count as versions of their own source, so merging the same
    inputs again returns the same rows.
    """
    fresh = upsert(tracks, feed_valid)
    both = existing.select(*UPSERT_COLUMNS, *MERGE_COLUMNS).unionByName(fresh)
    order = F.struct(
        "version_at",
        F.when(F.col("source") == "feed", 1).otherwise(0),
        F.coalesce("file_id", F.lit(-1)),
        F.coalesce("record_no", F.lit(-1)),
    )
    # The album comes from the catalog alone, so it is merged by its own time.
    carried = [c for c in (*UPSERT_COLUMNS, "file_id", "record_no") if c not in ("track_id", "album_id")]
    album = F.when(F.col("album_at").isNotNull(), F.struct("album_at", "album_id"))
    agg = both.groupBy("track_id").agg(F.max_by(F.struct(*carried), order).alias("_v"), F.max(album).alias("_album"))
    return agg.select("track_id", "_v.*", "_album.*").select(*UPSERT_COLUMNS, *MERGE_COLUMNS)


HISTORY_COLUMNS = ("track_id", "version_no", "valid_from", "valid_to", "is_current", "source", "popularity")


def history_versions(tracks: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Every version of every track, with what the history keeps of it."""
    versions = all_versions(tracks.select("track_id", "ingested_at", "genre", *VERSION_COLUMNS, "album_id"), feed_valid)
    return versions.select("track_id", "version_at", "source", "file_id", "record_no", "popularity")


def numbered_versions(versions: DataFrame) -> DataFrame:
    """One row per version with ``version_no``, ``valid_from``, ``valid_to``
    and ``is_current``; ordering within a track is by time, then catalog
    before feed, then lower file_id, then lower record_no."""
    # Versions are numbered per (track, hour of version_at) and linked to the
    # next version by a join on (track, number), so a track with very many
    # versions is spread over many tasks instead of one window.
    order = [F.col("version_at"), F.col("source"), F.coalesce("file_id", F.lit(-1)), F.coalesce("record_no", F.lit(-1))]
    numbered = number_within(versions, "track_id", order, F.floor(F.unix_seconds("version_at") / F.lit(3600)), "_no")
    nxt = numbered.select(F.col("track_id").alias("_t"), (F.col("_no") - 1).alias("_prev"), F.col("version_at").alias("valid_to"))
    linked = numbered.join(nxt, numbered["track_id"].eqNullSafe(nxt["_t"]) & (numbered["_no"] == nxt["_prev"]), "left")
    return linked.select(
        "track_id",
        (F.col("_no") + 1).cast("int").alias("version_no"),
        F.col("version_at").alias("valid_from"),
        "valid_to",
        F.col("_prev").isNull().alias("is_current"),
        "source",
        "popularity",
        "file_id",
        "record_no",
    )
