"""Row numbers within a group that stay spread out when one group is huge.

A window partitioned by the group puts every row of a group into one task.
Here rows are first numbered inside (group, coarse range), where the coarse
range is an integer that never decreases along the ordering (for example
``floor(position / 4096)``). Each range then gets the number of rows of its
group's earlier ranges as an offset, from a small table of range sizes. The
result is exact and deterministic; a group with a billion rows is numbered
by many tasks of a few thousand rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group_col: str, order_cols: list, coarse: Column, alias: str) -> DataFrame:
    """``df`` with ``alias``: the 0-based position of each row within its
    ``group_col`` group by ``order_cols`` (ties broken as the ordering
    leaves them, so give a total order for a reproducible result).

    ``coarse`` must be an integer expression that is non-decreasing in the
    ordering; rows sharing a coarse value are numbered in one window task.
    """
    cols = df.columns
    ranged = df.withColumn("_range", coarse)
    w = Window.partitionBy(group_col, "_range").orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(w) - 1)
    sizes = ranged.groupBy(group_col, "_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group_col).orderBy(F.col("_range").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        F.col(group_col).alias("_g"), F.col("_range").alias("_r"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off")
    )
    cond = local[group_col].eqNullSafe(offsets["_g"]) & local["_range"].eqNullSafe(offsets["_r"])
    joined = local.join(offsets, cond)
    return joined.select(*cols, (F.col("_off") + F.col("_local")).alias(alias))
