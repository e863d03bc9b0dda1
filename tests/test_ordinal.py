"""Range-split row numbering against a brute-force sort per group."""

import numpy as np
from pyspark.sql import functions as F

from cadence.operators.ordinal import number_within


def test_number_within_matches_sorted_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    rid = 0
    for g in [1, 2, 3, None]:
        size = 900 if g == 1 else int(rng.integers(1, 40))  # group 1 spans many ranges
        for _ in range(size):
            pos = None if rng.random() < 0.03 else int(rng.integers(-20, 400))  # repeats, negatives, nulls
            rows.append((g, pos, rid))
            rid += 1
    df = spark.createDataFrame(rows, "g int, pos int, id int")
    out = number_within(df, "g", [F.col("pos"), F.col("id")], F.floor(F.col("pos") / F.lit(16)), "n")
    got = {r.id: r.n for r in out.collect()}

    expected = {}
    groups = {}
    for g, pos, i in rows:
        groups.setdefault(g, []).append((pos, i))
    for members in groups.values():
        # Ascending with nulls first, then id, as Spark orders them.
        members.sort(key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
        for n, (_, i) in enumerate(members):
            expected[i] = n
    assert len(got) == len(rows)
    assert got == expected
