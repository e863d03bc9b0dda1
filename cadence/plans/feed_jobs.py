"""Feed jobs: reading delivered CSV files, validating and merging them into
the catalog, and writing the catalog out.

The feed table holds one row per delivered file with the file's text in
``content``. Files are parsed in place (see ``sources.feed_csv``); records are
spread across tasks after the split, so a large delivery does not stay in one
task beyond the split itself.
"""

from __future__ import annotations

import itertools
import logging
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import storage
from cadence.functions.features import AUDIO_FEATURES, Z_COLUMNS, all_numbers
from cadence.functions.text import release_year
from cadence.operators import catalog as cat
from cadence.operators.keyed_table import KeyedTable
from cadence.sources import tables
from cadence.sources.feed_csv import feed_headers, feed_records, split_fields, strip_bom
from cadence.sources.feed_schema import FEED_COLUMNS, FEED_NAMES, bind_by_header, bind_by_position, parses_as

log = logging.getLogger(__name__)

INGEST_COLUMNS = ("file_id", "record_no", "delivered_at", *FEED_NAMES)


# ---------------------------------------------------------------- scanning


def csv_scan_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file read with Spark's CSV parser under its default options:
    a header line, backslash escape and one
    record per physical line (so quoted line breaks split records and doubled
    quotes are not unescaped). Returns ``file_id``, ``line_no`` (data lines
    from 1), the 22 positional string fields and ``is_malformed``."""
    feed = tables.track_feed(spark, tables_dir)
    lines = feed.select(
        "file_id", F.posexplode(F.split(strip_bom(F.col("content")), r"\r\n|\n|\r")).alias("_pos", "_line")
    ).where((F.col("_pos") > 0) & (F.col("_line") != ""))
    fields = [T.StructField(f"_c{i}", T.StringType()) for i in range(len(FEED_COLUMNS))]
    schema = T.StructType(fields + [T.StructField("_corrupt_record", T.StringType())])
    parsed = lines.select(
        "file_id",
        F.col("_pos").cast("int").alias("line_no"),
        F.from_csv(F.col("_line"), schema.simpleString(), {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("_r"),
    )
    return parsed.select(
        "file_id",
        "line_no",
        F.array(*[F.col(f"_r._c{i}") for i in range(len(FEED_COLUMNS))]).alias("fields"),
        F.col("_r._corrupt_record").isNotNull().alias("is_malformed"),
    )


def csv_scan_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every file (re-deliveries included) as raw
    RFC 4180 field texts, before any typing."""
    recs = feed_records(tables.track_feed(spark, tables_dir), keep=())
    return recs.select("file_id", "record_no", "n_fields", "fields")


TYPE_ORDER = ("int", "bigint", "double", "boolean", "date", "timestamp")


def infer_column_types(records: DataFrame) -> DataFrame:
    """Per (file_id, ordinal): the first of int, bigint, double, boolean,
    date, timestamp that every non-empty field at that position parses as;
    else string. One partial aggregate over the exploded fields."""
    cells = records.select("file_id", F.posexplode("fields").alias("_p", "v")).where(F.col("v") != "")
    flags = [F.bool_and(parses_as(F.col("v"), t)).alias(t) for t in TYPE_ORDER]
    agg = cells.groupBy("file_id", (F.col("_p") + 1).cast("int").alias("ordinal")).agg(*flags)
    chosen = F.lit("string")
    for t in reversed(TYPE_ORDER):
        chosen = F.when(F.col(t), F.lit(t)).otherwise(chosen)
    return agg.select("file_id", "ordinal", chosen.alias("inferred_type"))


def catalog_first_look(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names, inferred column types and first record of every delivered
    file, as rows per (file, column).

    A missing checkpoint folder is an error before anything is read."""
    storage.checkpoint_root(spark)
    return first_look(tables.track_feed(spark, tables_dir))


FILE_OPTIONS = {"multiLine": "true", "escape": '"', "columnNameOfCorruptRecord": "_raw"}


def first_look_at_files(spark: SparkSession, folder: str) -> DataFrame:
    """``first_look`` for CSV files on disk, read with Spark's CSV reader; file N lies in ``folder/file_id=N``.

    Records leave the reader one by one, so a file may be larger than a task's
    memory. Headers may differ between files. They are read first, because the
    reader has to be told how many columns there are."""
    position = F.monotonically_increasing_id()  # a file with line breaks in its fields is read by one task, in order
    lines = spark.read.schema("_c0 string, _raw string, file_id bigint").options(**FILE_OPTIONS).csv(folder)
    names = F.when(F.col("_raw").isNull(), F.array("_c0")).otherwise(split_fields(F.col("_raw")))  # _raw: records of several fields
    heads = lines.select("file_id", "_c0", "_raw", position.alias("_at")).groupBy("file_id").agg(F.min_by(F.struct("_c0", "_raw"), "_at").alias("_first"))
    heads = storage.stored(heads.select("file_id", "_first.*").select("file_id", names.alias("header")), "csv-headers")

    width = heads.agg(F.max(F.size("header"))).first()[0] or 1
    fields = [f"_c{i}" for i in range(width)]
    rows = spark.read.schema(", ".join(f"{c} string" for c in fields) + ", file_id bigint").options(header="true", **FILE_OPTIONS).csv(folder)
    records = rows.select("file_id", position.alias("_at"), F.array(*fields).alias("fields"))
    return _described(heads, records, records.groupBy("file_id").agg(F.min_by("fields", "_at").alias("fields")))


def first_look(feed: DataFrame) -> DataFrame:
    """``file_id``, ``ordinal``, ``column_name``, ``inferred_type`` and
    ``first_value`` for every header cell. A quoted empty field counts as empty."""
    records = feed_records(feed, keep=())
    return _described(feed_headers(feed).where(F.col("header").isNotNull()), records, records.where(F.col("record_no") == 1))


def _described(heads: DataFrame, records: DataFrame, first_records: DataFrame) -> DataFrame:
    """Name, type and first value of every column, from the files' headers, all their records and their first ones."""
    cols = heads.select("file_id", F.posexplode("header").alias("_p", "_name")).select(
        "file_id",
        (F.col("_p") + 1).cast("int").alias("ordinal"),
        F.coalesce(F.nullif(F.col("_name"), F.lit("")), F.concat(F.lit("_c"), F.col("_p").cast("string"))).alias("column_name"),
    )
    types = infer_column_types(records)
    first = first_records.select("file_id", F.posexplode("fields").alias("_p", "first_value")).select(
        "file_id", (F.col("_p") + 1).cast("int").alias("ordinal"), "first_value"
    )
    out = cols.join(types, ["file_id", "ordinal"], "left").join(first, ["file_id", "ordinal"], "left")
    return out.select(
        "file_id", "ordinal", "column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        F.nullif(F.col("first_value"), F.lit("")).alias("first_value"),
    )


EXPECTED_HEADER = FEED_NAMES


def feed_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header against the expected catalog header: exact match,
    same order ignoring case, missing and extra names."""
    heads = feed_headers(tables.track_feed(spark, tables_dir))
    expected = F.array(*[F.lit(n) for n in EXPECTED_HEADER])
    h = F.col("header")
    lower_h = F.transform(h, lambda x: F.lower(x))
    present = h.isNotNull()
    return heads.select(
        "file_id",
        present.alias("header_present"),
        F.when(present, h == expected).alias("exact"),
        F.when(present, lower_h == expected).alias("same_order"),
        F.when(present, F.filter(expected, lambda e: ~F.coalesce(F.array_contains(lower_h, e), F.lit(False)))).alias("missing"),
        F.when(present, F.filter(h, lambda x: ~F.coalesce(F.array_contains(expected, F.lower(x)), F.lit(False)))).alias("extra"),
    )


# ---------------------------------------------------------------- typed reads

TYPED_PROJECTION = ("track_id", "duration_ms", "popularity", "danceability", "tempo", "explicit")


def read_feed_typed(feed: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Feed records bound by position to the fixed schema, as Spark's CSV
    reader does with a user schema.

    ``PERMISSIVE`` keeps every record with bad fields null and flags
    ``is_corrupt``; ``DROPMALFORMED`` drops corrupt records; ``FAILFAST``
    raises on the first corrupt record when the result is computed.
    """
    typed = bind_by_position(feed_records(feed, keep=()))
    mode = mode.upper()
    if mode == "PERMISSIVE":
        return typed
    if mode == "DROPMALFORMED":
        return typed.where(~F.col("is_corrupt")).drop("is_corrupt")
    if mode == "FAILFAST":
        check = F.when(
            F.col("is_corrupt"),
            F.raise_error(F.concat(F.lit("corrupt record "), F.col("record_no").cast("string"),
                                   F.lit(" in file "), F.col("file_id").cast("string"))),
        )
        return typed.withColumn("_check", check).drop("_check", "is_corrupt")
    raise ValueError(f"unknown mode {mode!r}")


def csv_typed_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record typed by position: bad fields null, corrupt flagged."""
    typed = read_feed_typed(tables.track_feed(spark, tables_dir), "PERMISSIVE")
    return typed.select("file_id", "record_no", *TYPED_PROJECTION, "is_corrupt")


def csv_typed_dropmalformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records typed by position with corrupt ones dropped; record numbers
    still count every data record."""
    typed = read_feed_typed(tables.track_feed(spark, tables_dir), "DROPMALFORMED")
    return typed.select("file_id", "record_no", *TYPED_PROJECTION)


def csv_typed_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, whether a fail-fast typed read fails, and its record count
    when it does not; each file is judged on its own."""
    feed = tables.track_feed(spark, tables_dir)
    typed = bind_by_position(feed_records(feed, keep=()))
    per_file = typed.groupBy("file_id").agg(
        F.bool_or("is_corrupt").alias("_fails"), F.count(F.lit(1)).alias("_n")
    )
    files = feed.select("file_id").join(per_file, "file_id", "left")
    fails = F.coalesce(F.col("_fails"), F.lit(False))
    return files.select(
        "file_id", fails.alias("fails"), F.when(~fails, F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("n_records")
    )


# ---------------------------------------------------------------- ingest


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate every record of every file under the fixed schema, binding
    columns by header name (case-insensitive). Returns ``(valid, quarantine)``:
    typed valid records, and ``(file_id, record_no, reason)`` for the rest."""
    # Both outputs filter on the computed reason; storing the checked
    # records keeps the filter from being pushed into the typing expressions,
    # which would re-run them once per reference.
    checked = storage.stored(bind_by_header(feed_records(feed, keep=("delivered_at",), header_lookup=FEED_NAMES)), "checked_records")
    valid = checked.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason")
    return valid, quarantine


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and validate all delivered files; writes the quarantine and the
    typed deliveries table and returns the typed valid records."""
    checked = bind_by_header(feed_records(tables.track_feed(spark, tables_dir), keep=("delivered_at",), header_lookup=FEED_NAMES))
    out = storage.job_dir(spark, "catalog_ingest")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    done = spark.read.parquet(f"{out}/checked")
    done.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    done.where(F.col("reason").isNull()).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(f"{out}/deliveries")
    return spark.read.parquet(f"{out}/deliveries")


def feed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per (file, reason)."""
    _, quarantine = ingest(tables.track_feed(spark, tables_dir))
    return quarantine.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def feed_redelivery_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty files whose content repeats an earlier file byte for byte,
    with the earliest such file. Files are grouped by a SHA-256 digest and
    length (so whole contents are never shuffled), then confirmed by an
    exact comparison of the few candidate pairs."""
    feed = tables.track_feed(spark, tables_dir).where(F.length("content") > 0)
    keyed = feed.select("file_id", "delivered_at", F.sha2("content", 256).alias("_h"), F.length("content").alias("_len"))
    first = keyed.groupBy("_h", "_len").agg(F.min(F.struct("delivered_at", "file_id")).alias("_first"))
    cand = keyed.join(first, ["_h", "_len"]).where(F.col("file_id") != F.col("_first.file_id")).select(
        "file_id", F.col("_first.file_id").alias("original_file_id")
    )
    a = feed.select(F.col("file_id"), F.col("content").alias("_ca"))
    b = feed.select(F.col("file_id").alias("original_file_id"), F.col("content").alias("_cb"))
    return cand.join(a, "file_id").join(b, "original_file_id").where(F.col("_ca") == F.col("_cb")).select(
        "file_id", "original_file_id"
    )


# ---------------------------------------------------------------- merge


def merged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with valid feed versions merged in (with the winning feed
    record's ``file_id`` and ``record_no`` kept for re-merging)."""
    valid, _ = ingest(tables.track_feed(spark, tables_dir))
    return cat.upsert(tables.tracks(spark, tables_dir), valid)


def merge_catalog_table(spark: SparkSession, table_path: str, tracks: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Merge new inputs into the catalog table at ``table_path``.

    The table is a folder of numbered snapshots; the newest is current. A
    merge reads the current snapshot (if any), merges, writes the next
    snapshot and returns it, so the table is updated in place while readers
    of the previous snapshot are never disturbed. Merging the same inputs
    again writes an identical snapshot.
    """
    table_path = storage.require_absolute(table_path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                versions.append(int(name[1:]))
    if versions:
        existing = spark.read.parquet(f"{table_path}/v{max(versions):06d}")
        merged = cat.merge_into(existing, tracks, feed_valid)
    else:
        merged = cat.upsert(tracks, feed_valid)
    nxt = f"{table_path}/v{(max(versions) + 1 if versions else 1):06d}"
    merged.write.mode("errorifexists").parquet(nxt)
    return spark.read.parquet(nxt)


def catalog_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge valid feed records into the catalog table: one current row per
    track_id, the newest version (ties: feed, then higher file_id, then
    higher record_no). The table lies at ``table_path``, by default a new one."""
    valid, _ = ingest(tables.track_feed(spark, tables_dir))
    table = merge_catalog_table(spark, table_path or storage.job_dir(spark, "catalog"), tables.tracks(spark, tables_dir), valid)
    return table.select(*cat.UPSERT_COLUMNS)


def catalog_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of every track with its validity span, merged into the
    history table at ``table_path``, by default a new one."""
    valid, _ = ingest(tables.track_feed(spark, tables_dir))
    versions = cat.history_versions(tables.tracks(spark, tables_dir), valid)
    return merge_history(spark, table_path or storage.job_dir(spark, "catalog_history"), versions).select(*cat.HISTORY_COLUMNS)


def merge_history(spark: SparkSession, table_path: str, versions: DataFrame) -> DataFrame:
    """Add the versions that the history table doesn't hold yet, and return the table.

    Only tracks with new versions are numbered again, which also closes their
    previous current version. The same versions again change nothing."""
    table = KeyedTable(spark, table_path, ("track_id", "version_no"), cat.numbered_versions(versions).schema)
    known = table.read().withColumnRenamed("valid_from", "version_at").select(versions.columns)
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("track_id", "version_at", "source", "file_id", "record_no")]
    fresh = storage.stored(versions.alias("new").join(known.alias("old"), same, "left_anti"), "new-versions")
    changed = known.join(fresh.select("track_id").distinct(), "track_id", "left_semi").unionByName(fresh)
    table.put(storage.stored(cat.numbered_versions(changed), "changed-history"))
    return table.read()


def checkpoint_table(df: DataFrame, directory: str, name: str = "table") -> DataFrame:
    """Materialise ``df`` under ``directory`` (absolute path or URI) and
    return a DataFrame reading it: later stages read the files instead of
    recomputing the lineage, and every read returns the same rows."""
    directory = storage.require_absolute(directory)
    path = f"{directory.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def catalog_checkpoint(spark: SparkSession, tables_dir: str, directory: str | None = None) -> DataFrame:
    """The merged current catalog materialised to a checkpoint directory
    (default: the session's checkpoint folder); relative and ``~`` paths are
    rejected before any work."""
    if directory is not None:
        storage.require_absolute(directory)
    directory = directory or storage.checkpoint_root(spark)
    merged = merged_catalog(spark, tables_dir).select(*cat.UPSERT_COLUMNS)
    return checkpoint_table(merged, directory, "catalog_checkpoint").select("track_id", "version_at", "source")


EXPORT_SCHEMA = "track_id bigint, title string, artists string, genres string, popularity int"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def csv_field(value: Column) -> Column:
    """A value as a CSV field: quoted if it is empty, holds a comma, quote or
    line break, or has outer white space; null gives an empty field."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    bare = (text != "") & ~text.rlike(r'(?U)[",\r\n]|^\s|\s\z')
    return F.coalesce(F.when(bare, text).otherwise(quoted), F.lit(""))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as RFC 4180 CSV files, each with a header.

    The lines are made here because Spark's CSV writer leaves outer white
    space unquoted."""
    header = df.columns

    def with_header(batches):
        for values in itertools.chain([pa.array([",".join(header)])], (batch.column(0) for batch in batches)):
            yield pa.RecordBatch.from_arrays([values], ["value"])

    lines = df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in header]).alias("value"))
    lines.mapInArrow(with_header, "value string").write.mode("errorifexists").text(path)


# Spark's reader maps a quoted empty field to ``emptyValue`` and an unquoted
# one to ``nullValue``; reading quoted empties as this marker and mapping it
# back keeps null and the empty string apart.
EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by ``export_csv`` under a fixed schema,
    keeping null (empty field) and empty string (``""``) apart."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = EMPTY_MARK
    df = spark.read.schema(schema).options(**opts).csv(path)
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


def catalog_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current catalog as CSV with a header, read it back under
    the same schema, check the round trip is lossless and return the rows
    read back."""
    merged = merged_catalog(spark, tables_dir).select(
        "track_id", "title", "artists", F.array_join("genres", ";").alias("genres"), "popularity"
    )
    out = storage.job_dir(spark, "catalog_csv_export")
    src = f"{out}/source"
    merged.write.parquet(src)
    source = spark.read.parquet(src)
    export_csv(source, f"{out}/csv")
    back = read_csv(spark, f"{out}/csv", EXPORT_SCHEMA)
    lost = source.exceptAll(back).limit(1).count() + back.exceptAll(source).limit(1).count()
    if lost:
        raise RuntimeError("CSV round trip changed rows")
    return back


def catalog_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged catalog partitioned by release year (``unknown``
    when the date has no year from 1900 to 2026); reruns replace the
    table. Returns the rows per partition as written."""
    merged = merged_catalog(spark, tables_dir).select(*cat.UPSERT_COLUMNS)
    rows = merged.withColumn("release_year", F.coalesce(release_year(F.col("release_date")).cast("string"), F.lit("unknown")))
    out = storage.job_dir(spark, "catalog_by_year")
    write_by_year(rows, out)
    written = spark.read.parquet(out)
    return written.groupBy(F.col("release_year").cast("string").alias("release_year")).agg(
        F.count(F.lit(1)).alias("n_tracks")
    )


def write_by_year(rows: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``rows``, one folder per ``release_year``.

    Rows of a year are brought together, but a year with very many is split
    over several tasks. A year without rows any more loses its folder."""
    (
        rows.hint("rebalance", "release_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("release_year")
        .parquet(path)
    )


# ---------------------------------------------------------------- new tracks


def assign_new_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks that exist only in the feed, scaled with the catalog's fitted
    scaler (never refitted) and placed in the nearest catalog cluster."""
    from cadence.plans.building_blocks import clustering

    merged = merged_catalog(spark, tables_dir)
    known = tables.tracks(spark, tables_dir).select("track_id").distinct()
    new = merged.where(F.col("source") == "feed").join(known, "track_id", "left_anti")
    new = new.where(all_numbers(AUDIO_FEATURES)).select("track_id", *AUDIO_FEATURES)
    cl = clustering(spark, tables_dir)
    scaled = cl.scaled.scaler.transform(new, keep=("track_id",), suffix="_z")
    return cl.model.assign(scaled, keep=["track_id"])
