"""Recommendations from who holds what, by matrix factorisation.

MLlib's alternating least squares (implicit feedback) gives every user and item a
short vector; a high dot product means that the user probably likes the item. One
more component is the share of users who hold the item, so that popular items lead
where holdings say little about a user. Ranking is left to an exact search that never offers what a user already holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.similarity import top_k_cosine
from cadence.storage import stored


@dataclass(frozen=True)
class Factors:
    """Vectors ``f0``, ``f1``, ... of users (by ``user``) and items (by ``item``)."""

    users: DataFrame
    items: DataFrame
    columns: tuple[str, ...]


def numbered(values: DataFrame, col: str) -> DataFrame:
    """Every distinct value of ``col`` with a whole number ``n`` from 0, as MLlib wants 32-bit ids.

    Values are counted per hash part, so no task sorts them all.
    """
    part = F.pmod(F.xxhash64(col), F.lit(512)).cast("int")
    parted = stored(values.select(col).distinct().withColumn("part", part), "numbered-ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over 512 rows at most
    bases = parted.groupBy("part").agg(F.count("*").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(col)) - 1
    return parted.withColumn("own", own).join(F.broadcast(bases), "part").select(col, (F.col("base") + F.col("own")).cast("int").alias("n"))


def factorize(
    held: DataFrame, rank: int = 16, iterations: int = 6, regularization: float = 0.3, confidence: float = 1.0, popularity: float = 2.0, seed: int = 42
) -> Factors:
    """Fit vectors to ``held``: distinct rows of ``user``, ``item`` and a positive ``weight``.

    ``popularity`` weighs the share of users who hold an item against the fitted preference,
    which lies near 1 for items like those held and near 0 for others."""
    users, items = stored(numbered(held, "user"), "user-numbers"), stored(numbered(held, "item"), "item-numbers")
    ratings = held.join(users.withColumnRenamed("n", "u"), "user").join(items.withColumnRenamed("n", "i"), "item")
    ratings = stored(ratings.select("u", "i", F.col("weight").cast("float").alias("weight")), "ratings")
    als = ALS(
        userCol="u", itemCol="i", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=iterations,
        regParam=regularization, alpha=confidence, seed=seed, checkpointInterval=2, nonnegative=False,
    )
    model = als.fit(ratings)
    columns = tuple(f"f{d}" for d in range(rank + 1))
    share = ratings.groupBy(F.col("i").alias("n")).agg((F.count("*") / users.count()).alias("last"))

    def vectors(factors: DataFrame, numbers: DataFrame, name: str) -> DataFrame:
        parts = [F.col("features")[d].cast("double").alias(c) for d, c in enumerate(columns[:-1])]
        return stored(factors.join(numbers, factors["id"] == numbers["n"]).select(name, *parts, F.col("last").alias(columns[-1])), f"{name}-factors")

    return Factors(
        vectors(model.userFactors, users.withColumn("last", F.lit(popularity)), "user"),
        vectors(model.itemFactors, items.join(share, "n"), "item"),
        columns,
    )


def recommend(factors: Factors, held: DataFrame, n: int) -> DataFrame:
    """The ``n`` items each user most probably likes but doesn't hold: ``user``, ``rank``, ``item``, ``score``.

    The score is the dot product of both vectors. One more dimension fills every item's
    vector up to the length of the longest; ordering by cosine is then ordering by dot
    product, and the exact cosine search applies.
    """
    columns = factors.columns

    def length(table):
        return F.sqrt(sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0)))

    longest = factors.items.agg(F.max(length(factors.items))).first()[0] or 1.0
    filled = F.sqrt(F.greatest(F.lit(0.0), 1 - F.pow(length(factors.items) / longest, F.lit(2.0))))
    items = factors.items.select("item", *[(F.col(c) / longest).alias(c) for c in columns], filled.alias("filled"))
    users = factors.users.withColumn("filled", F.lit(0.0))
    skip = held.select(F.col("user").alias("_q"), F.col("item").alias("_c"))
    found = top_k_cosine(users, items, n, (*columns, "filled"), "user", "item", exclude=skip)
    scale = factors.users.select("user", (length(factors.users) * longest).alias("scale"))
    return found.join(scale, "user").select("user", "rank", "item", (F.col("score") * F.col("scale")).alias("score"))
