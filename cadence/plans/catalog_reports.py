"""Catalog jobs: schema and first look, projections, text cleanup, and
profiles of the current catalog.

Every job here is a single declarative plan: scans prune to the columns used,
aggregations combine map-side, and the fixed 70-row genre list is the only
broadcast side.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.features import AUDIO_FEATURES, UNIT_FEATURES, all_numbers, is_number, mean_skip_nan
from cadence.functions.text import lower, artist_names, genre_canonical, genre_norm, release_year, strip_ws
from cadence.operators import catalog as cat
from cadence.sources import tables


def first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tracks row with the smallest track_id, columns unchanged: the
    ``first()`` made repeatable (a top-1, not a sort)."""
    return tables.tracks(spark, tables_dir).orderBy("track_id").limit(1)


def schema_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks schema as rows (ordinal, column_name, data_type,
    nullable); reads only the file footers."""
    schema = tables.tracks(spark, tables_dir).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, nullable boolean")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracks row with columns selected and renamed for a consumer."""
    t = tables.tracks(spark, tables_dir)
    return t.select(
        F.col("track_id").alias("id"),
        F.col("title").alias("track_title"),
        F.col("artists").alias("artist_credit"),
        F.col("popularity"),
    )


def derive_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular clean rows (SQL filter) with derived duration, tempo band and
    length flag written as SQL expressions."""
    t = tables.tracks(spark, tables_dir)
    return t.where(F.expr("popularity >= 50 AND explicit = false")).select(
        "track_id",
        "ingested_at",
        "genre",
        F.expr("CAST(duration_ms AS DOUBLE) / 60000").alias("duration_min"),
        F.expr("CASE WHEN tempo IS NULL OR isnan(tempo) THEN NULL ELSE CAST(floor(tempo / 20) * 20 AS INT) END").alias(
            "tempo_band"
        ),
        F.expr("duration_ms > 600000").alias("is_long"),
    )


def lower_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with genre trimmed and lower-cased and title lower-cased."""
    t = tables.tracks(spark, tables_dir)
    return t.select(
        "track_id",
        "ingested_at",
        "genre",
        genre_norm(F.col("genre")).alias("genre_norm"),
        lower(F.col("title")).alias("title_lower"),
    )


def split_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ';'-separated part of each distinct (track_id, credit),
    empty parts kept, with its position from 1 and trimmed text."""
    pairs = tables.tracks(spark, tables_dir).where(F.col("artists").isNotNull()).select("track_id", "artists").distinct()
    parts = pairs.select("track_id", F.col("artists").alias("credit"), F.posexplode(F.split("artists", ";", -1)).alias("_p", "_a"))
    return parts.select(
        "track_id", "credit", (F.col("_p") + 1).cast("int").alias("artist_pos"), strip_ws(F.col("_a")).alias("artist")
    )


def catalog_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track: current values, genre list, versions and rows."""
    return cat.dedup_catalog(tables.tracks(spark, tables_dir))


def column_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls (and NaNs for double columns) of every tracks column, over all
    rows: one aggregate pass, then one row per column."""
    t = tables.tracks(spark, tables_dir)
    doubles = {f.name for f in t.schema.fields if f.dataType.simpleString() == "double"}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in t.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{c}"))
        if c in doubles:
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"_nan_{c}"))
    one = t.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_null_{c}").alias("n_null"),
            (F.col(f"_nan_{c}") if c in doubles else F.lit(None).cast("bigint")).alias("n_nan"),
        )
        for c in t.columns
    ]
    return one.select("_n", F.explode(F.array(*entries)).alias("_e")).select(
        F.col("_e.column_name").alias("column_name"),
        F.col("_n").alias("n_rows"),
        F.col("_e.n_null").alias("n_null"),
        F.col("_e.n_nan").alias("n_nan"),
    )


def genre_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw genre spelling with its row count and its match
    in the fixed genre list (broadcast: the list has a fixed 70 rows)."""
    raw = tables.tracks(spark, tables_dir).where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    g = tables.genres(spark, tables_dir).select("genre_id", "name", "family")
    joined = raw.join(F.broadcast(g), genre_canonical(raw["genre"]) == g["name"], "left")
    return joined.select(F.col("genre").alias("raw_genre"), "genre_id", "name", "family", "n_rows")


def round_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current features rounded half away from zero for display."""
    cur = cat.current_tracks(
        tables.tracks(spark, tables_dir), columns=["danceability", "energy", "valence", "loudness", "tempo"]
    )
    return cur.select(
        "track_id",
        F.round("danceability", 2).alias("danceability_r"),
        F.round("energy", 2).alias("energy_r"),
        F.round("valence", 2).alias("valence_r"),
        F.round("loudness", 1).alias("loudness_r"),
        F.round("tempo", 0).alias("tempo_r"),
    )


def key_mode_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per (key, mode) of the current catalog and their share."""
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=["key", "mode"])
    counts = cur.groupBy("key", "mode").agg(F.count(F.lit(1)).alias("n"))
    # The grouped result has at most a few dozen rows: a global window is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("key", "mode", "n", (F.col("n") / total).alias("share"))


SUMMARY_FEATURES = AUDIO_FEATURES + ("duration_ms", "popularity")


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each feature over the
    current catalog, skipping null and NaN; one aggregate pass."""
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=list(SUMMARY_FEATURES))
    vals = {f: F.when(is_number(F.col(f).cast("double")), F.col(f).cast("double")) for f in SUMMARY_FEATURES}
    aggs = []
    for i, f in enumerate(SUMMARY_FEATURES):
        v = vals[f]
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    one = cur.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, f in enumerate(SUMMARY_FEATURES)
    ]
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal bins over [0, 1] for each unit-range feature of the current
    catalog (1.0 falls in bin 9), empty bins included; one aggregate pass."""
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=list(UNIT_FEATURES))
    aggs = []
    for f in UNIT_FEATURES:
        v = F.col(f)
        inside = v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v <= 1)
        b = F.least(F.floor(v * 10), F.lit(9))
        aggs += [F.count(F.when(inside & (b == i), 1)).alias(f"{f}_{i}") for i in range(10)]
    one = cur.agg(*aggs)
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("bin"), F.col(f"{f}_{i}").alias("n"))
        for f, i in product(UNIT_FEATURES, range(10))
    ]
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def feature_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketches, rank error at most
    n / accuracy) of each feature over the current catalog."""
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=list(AUDIO_FEATURES))
    aggs = [
        F.percentile_approx(F.when(~F.isnan(f), F.col(f)), list(QUANTILES), accuracy).alias(f) for f in AUDIO_FEATURES
    ]
    one = cur.agg(*aggs)
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[j].alias("value"))
        for f in AUDIO_FEATURES
        for j, q in enumerate(QUANTILES)
    ]
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the nine features over
    complete current tracks (81 rows); null when a feature is constant."""
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=list(AUDIO_FEATURES))
    full = cur.where(all_numbers(AUDIO_FEATURES))
    feats = list(AUDIO_FEATURES)
    aggs = [F.stddev_samp(f).alias(f"sd_{i}") for i, f in enumerate(feats)]
    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            aggs.append(F.covar_samp(feats[i], feats[j]).alias(f"c_{i}_{j}"))
    one = full.agg(*aggs)

    def defined(i):
        return F.col(f"sd_{i}").isNotNull() & (F.col(f"sd_{i}") > 0)

    entries = []
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            if i == j:
                val = F.when(defined(i), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                val = F.try_divide(F.col(f"c_{lo}_{hi}"), F.col(f"sd_{i}") * F.col(f"sd_{j}"))
            entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), val.alias("corr")))
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


RELEASE_DATE_TEXT = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"


def out_of_range_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (track_id, rule) violated by a current track's values."""
    cols = list(UNIT_FEATURES) + ["tempo", "key", "mode", "time_signature", "loudness", "duration_ms", "popularity", "release_date"]
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=cols)
    unit_bad = None
    for f in UNIT_FEATURES:
        v = F.col(f)
        bad = F.isnan(v) | (v < 0) | (v > 1)
        unit_bad = bad if unit_bad is None else (unit_bad | bad)
    year = F.substring("release_date", 1, 4).cast("int")
    date_ok = F.col("release_date").rlike(RELEASE_DATE_TEXT) & (year >= 1900) & (year <= 2026)
    rules = [
        ("unit_range", unit_bad),
        ("tempo", F.isnan("tempo") | (F.col("tempo") <= 0) | (F.col("tempo") > 300)),
        ("key", (F.col("key") < 0) | (F.col("key") > 11)),
        ("mode", ~F.col("mode").isin(0, 1)),
        ("time_signature", (F.col("time_signature") < 3) | (F.col("time_signature") > 7)),
        ("loudness", F.isnan("loudness") | (F.col("loudness") > 0)),
        ("duration", F.col("duration_ms") <= 0),
        ("popularity", (F.col("popularity") < 0) | (F.col("popularity") > 100)),
        ("release_date", F.col("release_date").isNotNull() & ~F.coalesce(date_ok, F.lit(False))),
    ]
    flagged = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return cur.select("track_id", F.explode(flagged).alias("rule"))


def release_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and mean energy, danceability, valence and loudness per valid
    release year of the current catalog."""
    cur = cat.current_tracks(
        tables.tracks(spark, tables_dir), columns=["release_date", "energy", "danceability", "valence", "loudness"]
    )
    yr = cur.select("*", release_year(F.col("release_date")).alias("release_year")).where(F.col("release_year").isNotNull())
    return yr.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        *[mean_skip_nan(F.col(f)).alias(f"avg_{f}") for f in ("energy", "danceability", "valence", "loudness")],
    )


def current_artists(spark: SparkSession, tables_dir: str, columns=()) -> DataFrame:
    """One row per (current track, credited artist name), with ``columns``."""
    cur = cat.current_tracks(tables.tracks(spark, tables_dir), columns=["artists", *columns])
    return cur.select("track_id", *columns, F.explode(artist_names(F.col("artists"))).alias("artist"))


def artist_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist name: current tracks crediting it and their mean
    popularity, energy and valence. Map-side partial aggregation keeps the
    heavily credited compilation artist from concentrating rows in one task."""
    rows = current_artists(spark, tables_dir, columns=("popularity", "energy", "valence"))
    return rows.groupBy("artist").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("popularity").alias("avg_popularity"),
        mean_skip_nan(F.col("energy")).alias("avg_energy"),
        mean_skip_nan(F.col("valence")).alias("avg_valence"),
    )


def current_genre_ids(spark: SparkSession, tables_dir: str, columns=()) -> DataFrame:
    """Distinct (current track, canonical genre_id) with ``columns``: current
    rows mapped to the fixed list; unmatched and null genres dropped."""
    rows = cat.current_rows(tables.tracks(spark, tables_dir).select("track_id", "ingested_at", "genre", *columns))
    g = tables.genres(spark, tables_dir).select("genre_id", "name", "family")
    joined = rows.join(F.broadcast(g), genre_canonical(rows["genre"]) == g["name"])
    return joined.select("track_id", "genre_id", "name", "family", *columns).dropDuplicates(["track_id", "genre_id"])


def genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical genre: current tracks and mean popularity, energy,
    danceability and acousticness."""
    feats = ("popularity", "energy", "danceability", "acousticness")
    rows = current_genre_ids(spark, tables_dir, columns=feats)
    return rows.groupBy("genre_id", "name", "family").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("popularity").alias("avg_popularity"),
        *[mean_skip_nan(F.col(f)).alias(f"avg_{f}") for f in feats[1:]],
    )


def avg_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised genre: distinct current tracks and the mean of each
    feature over the group's distinct (track, raw genre) listings; a NaN
    value makes that mean NaN."""
    rows = cat.current_rows(tables.tracks(spark, tables_dir).select("track_id", "ingested_at", "genre", *AUDIO_FEATURES))
    listings = rows.dropDuplicates(["track_id", "genre"])
    return listings.groupBy(genre_norm(F.col("genre")).alias("genre_norm")).agg(
        F.countDistinct("track_id").alias("n_tracks"), *[F.avg(f).alias(f"avg_{f}") for f in AUDIO_FEATURES]
    )


def top_tracks_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most popular current tracks of each canonical genre
    (popularity descending, then track_id); the row_number filter lets Spark
    keep only the top rows per genre in every task before the shuffle."""
    rows = current_genre_ids(spark, tables_dir, columns=("popularity",)).where(F.col("popularity").isNotNull())
    w = Window.partitionBy("genre_id").orderBy(F.col("popularity").desc(), F.col("track_id").asc())
    ranked = rows.select("genre_id", "track_id", "popularity", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= 10).select("genre_id", F.col("rank").cast("int"), "track_id", "popularity")


def approx_distinct_artists(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct artist names, overall (genre_id
    null) and per canonical genre."""
    names = current_artists(spark, tables_dir)
    overall = names.agg(F.lit(None).cast("int").alias("genre_id"), F.approx_count_distinct("artist", rsd).alias("n_artists_approx"))
    genres_of = current_genre_ids(spark, tables_dir).select("track_id", "genre_id")
    per = names.join(genres_of, "track_id").groupBy("genre_id").agg(
        F.approx_count_distinct("artist", rsd).alias("n_artists_approx")
    )
    return overall.unionByName(per)


# Reference SQL (DuckDB) for the key/mode distribution of the current catalog.
KEY_MODE_DISTRIBUTION_SQL = """
WITH cur AS (
  SELECT track_id, any_value(key) AS key, any_value(mode) AS mode FROM (
    SELECT * FROM tracks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY track_id)
  ) GROUP BY track_id
)
SELECT key, mode, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM cur GROUP BY key, mode
"""

# Reference SQL (DuckDB) for the ten-bin histograms of the unit features.
FEATURE_HISTOGRAM_SQL = """
WITH cur AS (
  SELECT * FROM tracks QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ingested_at DESC) = 1
), vals AS (
  SELECT feature, v FROM cur UNPIVOT (v FOR feature IN
    (danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence))
), bins AS (
  SELECT feature, CAST(least(floor(v * 10), 9) AS INTEGER) AS bin FROM vals WHERE NOT isnan(v) AND v >= 0 AND v <= 1
), grid AS (
  SELECT f.feature, CAST(b.bin AS INTEGER) AS bin FROM (SELECT DISTINCT feature FROM vals) f, range(10) b(bin)
)
SELECT g.feature, g.bin, count(bins.bin) AS n FROM grid g LEFT JOIN bins USING (feature, bin) GROUP BY g.feature, g.bin
"""

# Reference SQL (DuckDB) for the release-year trends.
RELEASE_YEAR_TRENDS_SQL = """
WITH cur AS (
  SELECT * FROM tracks QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ingested_at DESC) = 1
), y AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$') THEN substr(release_date, 1, 4) END AS INTEGER) AS yr
  FROM cur
)
SELECT yr AS release_year, count(*) AS n_tracks,
       avg(energy) FILTER (WHERE NOT isnan(energy)) AS avg_energy,
       avg(danceability) FILTER (WHERE NOT isnan(danceability)) AS avg_danceability,
       avg(valence) FILTER (WHERE NOT isnan(valence)) AS avg_valence,
       avg(loudness) FILTER (WHERE NOT isnan(loudness)) AS avg_loudness
FROM y WHERE yr BETWEEN 1900 AND 2026 GROUP BY yr
"""

# Reference SQL (DuckDB) for the genre spelling map.
GENRE_NORMALIZE_SQL = """
WITH raw AS (SELECT genre, count(*) AS n_rows FROM tracks WHERE genre IS NOT NULL GROUP BY genre)
SELECT raw.genre AS raw_genre, g.genre_id, g.name, g.family, raw.n_rows
FROM raw LEFT JOIN genres g
  ON regexp_replace(lower(regexp_replace(raw.genre, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), '[ \\t\\n\\r\\f\\v]+', '-', 'g') = g.name
"""
