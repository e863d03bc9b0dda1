"""The audio feature set and predicates over it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine audio features, in vector order.
AUDIO_FEATURES: tuple[str, ...] = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Features documented to lie in [0, 1].
UNIT_FEATURES: tuple[str, ...] = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

Z_COLUMNS: tuple[str, ...] = tuple(f"{f}_z" for f in AUDIO_FEATURES)


def is_number(c: Column) -> Column:
    """Neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def all_numbers(cols) -> Column:
    """True when every column is neither null nor NaN."""
    return reduce(lambda a, b: a & b, [is_number(F.col(c)) for c in cols])


def mean_skip_nan(c: Column) -> Column:
    """Average skipping null and NaN values."""
    return F.avg(F.when(~F.isnan(c), c))
