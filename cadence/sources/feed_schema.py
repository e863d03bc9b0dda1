"""The fixed schema of catalog feed records and typed parsing of their fields.

A feed record carries the catalog columns in this order (the columns of the
tracks table without ``album_id`` and ``ingested_at``). Fields are typed with
strict textual rules, evaluated as Spark SQL expressions:

* integers: optional sign and digits only, within the type's range;
* doubles: decimal or exponent notation, or NaN / Infinity;
* booleans: ``true`` or ``false`` in any case;
* an empty field, quoted or not, is always acceptable; only text keeps a quoted one apart from null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feed's columns and their Spark SQL types, in delivery order.
FEED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("track_id", "bigint"),
    ("track_uri", "string"),
    ("title", "string"),
    ("artists", "string"),
    ("album_name", "string"),
    ("genre", "string"),
    ("release_date", "string"),
    ("duration_ms", "bigint"),
    ("popularity", "int"),
    ("explicit", "boolean"),
    ("danceability", "double"),
    ("energy", "double"),
    ("key", "int"),
    ("loudness", "double"),
    ("mode", "int"),
    ("speechiness", "double"),
    ("acousticness", "double"),
    ("instrumentalness", "double"),
    ("liveness", "double"),
    ("valence", "double"),
    ("tempo", "double"),
    ("time_signature", "int"),
)
FEED_NAMES = tuple(n for n, _ in FEED_COLUMNS)
FEED_TYPES = dict(FEED_COLUMNS)
N_FEED_FIELDS = len(FEED_COLUMNS)

INT_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
SPECIAL_DOUBLE_TEXT = r"^(?i)[+-]?(?:nan|inf|infinity)$"


def is_bad(text: Column, sql_type: str) -> Column:
    """True when the field holds something that doesn't parse as ``sql_type``."""
    return F.coalesce((text != "") & ~parses_as(text, sql_type), F.lit(False))


def parses_as(text: Column, sql_type: str) -> Column:
    """True when a non-null field text parses as ``sql_type``; null input is null."""
    if sql_type in ("int", "bigint"):
        return text.rlike(INT_TEXT) & text.try_cast(sql_type).isNotNull()
    if sql_type == "double":
        return text.rlike(DOUBLE_TEXT) | text.rlike(SPECIAL_DOUBLE_TEXT)
    if sql_type == "boolean":
        return F.lower(text).isin("true", "false")
    if sql_type == "date":
        return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull()
    if sql_type == "timestamp":
        return text.rlike(
            r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?$"
        ) & text.try_cast("timestamp").isNotNull()
    return F.lit(True)


def typed_value(text: Column, sql_type: str) -> Column:
    """The field converted to ``sql_type``; null when empty or unparseable."""
    if sql_type == "string":
        return text
    if sql_type == "double":
        special = F.lower(F.regexp_replace(text, r"^\+", ""))
        return (
            F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))
            .when(special == "nan", F.lit(float("nan")))
            .when(special.isin("inf", "infinity"), F.lit(float("inf")))
            .when(special.isin("-inf", "-infinity"), F.lit(float("-inf")))
        )
    if sql_type == "boolean":
        return F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))
    return F.when(parses_as(text, sql_type), text.try_cast(sql_type))


def bind_by_position(records: DataFrame) -> DataFrame:
    """Typed feed columns taken from ``fields`` by position (header ignored).

    Adds ``is_corrupt``: the record has not exactly 22 fields, or a non-empty
    field does not parse as its column's type. Bad and missing fields are
    null; extra fields are dropped.
    """
    others = [c for c in records.columns if c not in ("fields", "header", "n_fields")]
    located = records.select(
        *others, "n_fields", *[F.get(F.col("fields"), i).alias(f"_t_{name}") for i, name in enumerate(FEED_NAMES)]
    )
    cols = []
    any_bad = F.lit(False)
    for name, sql_type in FEED_COLUMNS:
        text = F.col(f"_t_{name}")
        cols.append(typed_value(text, sql_type).alias(name))
        if sql_type != "string":
            any_bad = any_bad | is_bad(text, sql_type)
    corrupt = (F.col("n_fields") != N_FEED_FIELDS) | any_bad
    return located.select(*others, *cols, corrupt.alias("is_corrupt"))


def bind_by_header(records: DataFrame) -> DataFrame:
    """Typed feed columns located by the file's header names, compared
    case-insensitively; adds ``reason``: the first failed check among
    ``field_count``, ``bad_id``, ``bad_number``, ``bad_boolean`` (null when the
    record is valid).

    Pass records built with ``feed_records(..., header_lookup=FEED_NAMES)``
    so header positions are computed once per file rather than per record.
    """
    others = [c for c in records.columns if c not in ("fields", "header", "n_fields") and not c.startswith("_p_")]
    if not all(f"_p_{name}" in records.columns for name in FEED_NAMES):
        lower_header = F.transform(F.col("header"), lambda h: F.lower(F.trim(h)))
        records = records.select(
            "*", *[F.array_position(lower_header, name).cast("int").alias(f"_p_{name}") for name in FEED_NAMES]
        )
    located = records.select(
        *others,
        "n_fields",
        *[
            F.when(F.col(f"_p_{name}") > 0, F.get(F.col("fields"), F.col(f"_p_{name}") - 1)).alias(f"_t_{name}")
            for name in FEED_NAMES
        ],
    )
    texts = {name: F.col(f"_t_{name}") for name in FEED_NAMES}
    number_bad = F.lit(False)
    for name, sql_type in FEED_COLUMNS:
        if sql_type in ("int", "bigint", "double") and name != "track_id":
            number_bad = number_bad | is_bad(texts[name], sql_type)
    tid = texts["track_id"]
    id_ok = F.coalesce(tid.rlike(r"^\+?[0-9]+$") & (tid.try_cast("bigint") > 0), F.lit(False))
    reason = (
        F.when(F.col("n_fields") != N_FEED_FIELDS, F.lit("field_count"))
        .when(~id_ok, F.lit("bad_id"))
        .when(number_bad, F.lit("bad_number"))
        .when(is_bad(texts["explicit"], "boolean"), F.lit("bad_boolean"))
    )
    typed = [typed_value(texts[n], t).alias(n) for n, t in FEED_COLUMNS]
    return located.select(*others, *typed, reason.alias("reason"))
