"""Per-dimension standard scaling with a fitted, reusable model.

Fitting is one global aggregate (partial per task, then a single tiny merge),
so only 2 x d numbers reach the driver. Transforming applies the fitted
numbers as literals inside generated code; new rows are always scaled with the
fitted statistics, never refitted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerModel:
    """Means and sample deviations (n-1) of each feature, in order."""

    features: tuple[str, ...]
    n: int
    means: tuple[float, ...]
    stds: tuple[float | None, ...]
    with_mean: bool = True
    with_std: bool = True

    def column(self, i: int, source=None):
        """Scaled expression of feature ``i``; a dimension with deviation 0
        (or undefined) scales to 0."""
        x = F.col(self.features[i]) if source is None else source
        centred = x - F.lit(self.means[i]) if self.with_mean else x
        if not self.with_std:
            return centred.cast("double")
        sd = self.stds[i]
        if sd is None or sd == 0.0:
            return F.lit(0.0)
        return (centred / F.lit(sd)).cast("double")

    def transform(self, df: DataFrame, keep=("track_id",), suffix: str = "_z") -> DataFrame:
        """``keep`` columns plus one scaled column per feature (``<f><suffix>``)."""
        return df.select(*keep, *[self.column(i).alias(f"{f}{suffix}") for i, f in enumerate(self.features)])

    def transform_array(self, df: DataFrame, col: str, out: str, keep=("track_id",)) -> DataFrame:
        """Scale an ``array<double>`` column element-wise into ``out``."""
        elems = [self.column(i, F.col(col)[i]) for i in range(len(self.features))]
        return df.select(*keep, F.array(*elems).alias(out))

    def to_rows(self) -> list[tuple]:
        return [
            (i + 1, f, self.n, self.means[i], self.stds[i]) for i, f in enumerate(self.features)
        ]

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.to_rows(), "ordinal int, feature string, n bigint, mean double, stddev double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row JSON table (readable from any node)."""
        payload = json.dumps(
            {
                "features": list(self.features),
                "n": self.n,
                "means": list(self.means),
                "stds": list(self.stds),
                "with_mean": self.with_mean,
                "with_std": self.with_std,
            }
        )
        spark.createDataFrame([(payload,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ScalerModel":
        d = json.loads(spark.read.text(path).first()[0])
        return ScalerModel(
            tuple(d["features"]), d["n"], tuple(d["means"]), tuple(d["stds"]), d["with_mean"], d["with_std"]
        )


def fit_scaler(df: DataFrame, features, with_mean: bool = True, with_std: bool = True) -> ScalerModel:
    """Fit means and sample deviations over all rows of ``df``.

    Callers pass only complete rows (no null or NaN features).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f)).alias(f"m{i}"), F.stddev_samp(F.col(f)).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit a scaler on an empty table")
    means = tuple(float(row[f"m{i}"]) for i in range(len(features)))
    stds = tuple(None if row[f"s{i}"] is None else float(row[f"s{i}"]) for i in range(len(features)))
    return ScalerModel(tuple(features), n, means, stds, with_mean, with_std)
