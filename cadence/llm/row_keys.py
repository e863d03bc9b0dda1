"""Keys that tell the rows of a table apart, also where their ids don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.storage import stored


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that is unique and not null in it.

    That is the id where it can be. If ids are null or repeated, the rows are
    stored with a number of their own, in the order of their ids, nulls last.
    """
    ids = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"))
    if ids.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return docs, id_col
    key = "".join(docs.columns) + "_"  # longer than any other column's name
    number = F.monotonically_increasing_id()
    ordered = docs.withColumn(key, number).orderBy(F.col(f"`{id_col}`").cast("long").asc_nulls_last(), F.col(f"`{key}`"))
    return stored(ordered.withColumn(key, number), "keyed-rows"), key


def with_unique_ids(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` (columns ``id`` and ``body``) with ids as ``with_row_key`` makes them.

    The second result holds the ``given`` id of each new ``id``; it is None where they are the same.
    """
    keyed, key = with_row_key(rows, "id")
    if key == "id":
        return rows, None
    return keyed.select(F.col(key).alias("id"), "body"), keyed.select(F.col(key).alias("id"), F.col("id").alias("given"))


def with_given_ids(found: DataFrame, given: DataFrame | None, *columns: str) -> DataFrame:
    """``found`` with the given ids again in ``columns``."""
    if given is None:
        return found
    order = found.columns
    for column in columns:
        names = given.select(F.col("id").alias(column), F.col("given").alias(f"given_{column}"))
        found = found.join(names, column).drop(column).withColumnRenamed(f"given_{column}", column)
    return found.select(*(F.col(f"`{c}`") for c in order))
