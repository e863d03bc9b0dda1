"""RFC 4180 parsing of CSV files held as text in a column.

The catalog feed arrives as one row per delivered file, with the whole file
in ``content``. Parsing happens inside Spark SQL expressions (JVM regular
expressions and array functions), so each file is split into records by the
task that holds it and records are spread across the cluster afterwards; no
Python runs per row.

Rules (RFC 4180 plus the feed's habits):

* a leading byte-order mark is not part of the text;
* CRLF, LF and a bare CR all end a record; a final line break is optional;
* a quoted field may hold commas, line breaks and doubled quotes (``""``);
* an empty unquoted field is null, a quoted empty field is the empty string;
* empty lines hold no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A record: quoted fields (which may span lines) or runs of other characters,
# up to a line end. A stray quote that never closes falls back to plain text.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++|")*+)(?:\r\n|\n|\r|$)'

# A field inside one record, matched after the comma that precedes it (the
# record is given a leading comma first, so no match is ever empty): a fully
# quoted field, or anything up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'

BOM = "﻿"


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^" + BOM, "")


def split_records(content: Column) -> Column:
    """array<string> of raw record texts, empty lines dropped."""
    recs = F.regexp_extract_all(strip_bom(content), F.lit(RECORD_PATTERN), 1)
    return F.filter(recs, lambda r: r != F.lit(""))


def split_fields(record: Column) -> Column:
    """array<string> of field texts of one raw record, unquoted.

    Unquoted empty fields become null; quoted fields lose their outer quotes
    and have doubled quotes collapsed; all other text is kept exactly.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return F.when(t == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(t)

    return F.transform(tokens, unquote)


def feed_records(
    feed: DataFrame, keep: tuple[str, ...] = ("delivered_at",), header_lookup: tuple[str, ...] = ()
) -> DataFrame:
    """One row per data record of every delivered file.

    Columns: ``file_id``, the ``keep`` columns of the feed, ``record_no``
    (from 1 within the file, header excluded), ``header`` (the file's header
    fields), ``n_fields`` and ``fields`` (unquoted field texts). For each name
    in ``header_lookup``, ``_p_<name>`` holds its 1-based position in the
    header compared case-insensitively (0 when absent). Empty and header-only
    files give no rows.

    Fields are split per file, before the explode: generated columns are an
    optimizer boundary, so later filters on derived values never re-run the
    split once per reference.
    """
    recs = split_records(F.col("content"))
    files = feed.select("file_id", *keep, recs.alias("_recs")).where(F.size("_recs") > 0)
    files = files.select("file_id", *keep, F.transform("_recs", split_fields).alias("_parsed"))
    files = files.withColumn("header", F.col("_parsed")[0])
    lookups = []
    if header_lookup:
        lower_header = F.transform(F.col("header"), lambda h: F.lower(F.trim(h)))
        files = files.withColumn("_lh", lower_header)
        lookups = [F.array_position(F.col("_lh"), name).cast("int").alias(f"_p_{name}") for name in header_lookup]
    rows = files.select(
        "file_id", *keep, "header", *lookups, F.posexplode(F.col("_parsed")).alias("_pos", "fields")
    ).where(F.col("_pos") > 0)
    return rows.select(
        "file_id",
        *keep,
        F.col("_pos").cast("int").alias("record_no"),
        "header",
        *[f"_p_{name}" for name in header_lookup],
        "fields",
        F.size("fields").cast("int").alias("n_fields"),
    )


def feed_headers(feed: DataFrame) -> DataFrame:
    """One row per delivered file: ``file_id``, ``header`` (null when the file
    is empty) and ``n_records`` (data records)."""
    recs = split_records(F.col("content"))
    return feed.select(
        "file_id",
        F.when(F.size(recs) > 0, split_fields(recs[0])).alias("header"),
        F.greatest(F.size(recs) - 1, F.lit(0)).cast("long").alias("n_records"),
    )
