"""Training order of a corpus whose sources follow weight schedules.

Each source has a weight for every phase of training. The sum over its schedule says
how much of the mix it gets, and the course of that sum says when: a document that
starts after a given share of its source's words is read when the schedule has asked
for that share. Sorting by these positions gives the training order. Everything is
made of built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.row_keys import with_row_key
from cadence.storage import stored

#: Documents of a source are numbered in parts of about this many rows.
PART_ROWS = 4_096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    marks = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?+", "w")
    return F.coalesce(F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.length(marks)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, schedules: Sequence[Sequence[float]], repeats: int) -> DataFrame:
    """What each source gives to a mix as large as all sources together.

    ``sources`` has ``source`` and ``source_size``. Schedules are dealt to sources in
    turn, in code-point order, null last. A source gets words in proportion to the sum
    of its schedule, but at most ``repeats`` times what it has; what is left over goes
    to the others in the same proportion. Adds ``target`` and ``phases``: the weight of
    each phase that has one, with the sum before it.

    One row per source meets in one task, however many documents they have.
    """
    if min(map(sum, schedules)) <= 0:
        raise ValueError("every schedule needs a positive weight in some phase")
    ranked = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[F.array(*[F.lit(float(w)) for w in schedule]) for schedule in schedules])
    rows = sources.withColumn("schedule", dealt[F.pmod(ranked, F.lit(len(schedules)))])
    total = F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w)
    rows = rows.withColumn("weight", total).withColumn("most", F.col("source_size") * float(repeats))

    # A common level times the weight is what an uncapped source gets. Going through the
    # sources by the level that fills them, those stay capped whose level the mix can afford.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up_to = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("wanted", F.sum("source_size").over(everything).cast("double")).withColumn("weights", F.sum("weight").over(everything))
    left_weight = F.col("weights") - F.sum("weight").over(up_to)
    rows = rows.withColumn("full", F.sum("most").over(up_to) + F.col("most") / F.col("weight") * left_weight <= F.col("wanted"))
    free_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    free_words = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("most")).otherwise(free_words * F.col("weight") / free_weight)

    def phase(weight, number):
        before = F.aggregate(F.slice("schedule", F.lit(1), number), F.lit(0.0), lambda a, w: a + w)
        return F.struct(number.alias("number"), weight.alias("weight"), before.alias("before"))

    phases = F.filter(F.transform("schedule", phase), lambda p: p["weight"] > 0)
    return rows.withColumn("target", F.least(target, F.col("most"))).select("source", "source_size", "target", "weight", F.size("schedule").alias("n_phases"), phases.alias("phases"))


def planned_mix(docs: DataFrame, schedules: Sequence[Sequence[float]], repeats: int = 3, seed: int = 0, source_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame, str]:
    """How often the mix takes every document.

    Returns ``docs``, a stored plan with one row for each of its rows, and the name of
    the column that links both as ``key``. A source's documents follow each other in a drawn order,
    over and over, until its target is met; a document is taken if at least half of it
    fits. The plan has ``key``, ``doc_id``, ``doc_source``, ``size`` (words), ``source_size``,
    ``target``, ``copies``, ``before`` (words of the source before the document), and
    what ``training_order`` needs.

    Null texts and texts without words have size 0 and are never taken. Documents without
    a source form one of their own. Repeated rows each count. An empty table gives an
    empty plan. A source of any size is spread over many tasks.
    """
    docs, key = with_row_key(docs)
    text = F.col(f"`{text_col}`")
    sized = stored(
        docs.select(F.col(f"`{key}`").alias("key"), "doc_id", F.col(f"`{source_col}`").alias("doc_source"), word_count(text).alias("size"), F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("drawn")),
        "document-sizes",
    )
    n_parts = 1 + sized.count() // PART_ROWS
    sized = sized.withColumn("part", F.pmod("drawn", F.lit(n_parts)))
    parts = stored(sized.groupBy("doc_source", "part").agg(F.sum("size").alias("part_size")), "source-parts")
    sources = source_targets(parts.groupBy(F.col("doc_source").alias("source")).agg(F.sum("part_size").alias("source_size")), schedules, repeats)
    earlier = Window.partitionBy("doc_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = parts.join(sources, F.col("doc_source").eqNullSafe(F.col("source"))).select(
        F.col("doc_source").alias("source"), F.col("part").alias("source_part"), "part_before", "source_size", "target", "weight", "n_phases", "phases"
    )

    within = Window.partitionBy("doc_source", "part").orderBy("drawn", "key").rowsBetween(Window.unboundedPreceding, -1)
    rows = sized.withColumn("own_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(parts, F.col("doc_source").eqNullSafe(F.col("source")) & (F.col("part") == F.col("source_part")))
    before = F.col("part_before") + F.col("own_before")
    passes = F.floor((F.col("target") - before - F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(passes, F.lit(repeats)))).otherwise(0).cast("int")
    plan = rows.select("key", "doc_id", "doc_source", "size", "source_size", "target", copies.alias("copies"), before.alias("before"), "weight", "n_phases", "phases")
    return docs, stored(plan, "mix-plan"), key


def training_order(plan: DataFrame) -> DataFrame:
    """Every copy that the mix takes, sorted by its ``position`` in training (from 0 to 1).

    Returns ``key``, ``pass`` (from 0), ``size`` and ``position``.
    """
    copies = plan.where("copies > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    share = (F.col("pass") * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.col("target")
    copies = copies.withColumn("asked", F.least(share, F.lit(1.0)) * F.col("weight"))
    phase = F.element_at(F.filter("phases", lambda p: p["before"] < F.col("asked")), -1)
    copies = copies.withColumn("phase", phase)
    reached = F.col("phase.number") + (F.col("asked") - F.col("phase.before")) / F.col("phase.weight")
    return copies.select("key", "pass", "size", (reached / F.col("n_phases")).alias("position")).orderBy("position", "key", "pass")


def mixed_documents(docs: DataFrame, schedules: Sequence[Sequence[float]], repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, in training order and as often as it takes them.

    Rows are those of ``docs`` with all their columns. See ``planned_mix`` for odd input.
    """
    names = docs.columns
    docs, plan, key = planned_mix(docs, schedules, repeats, seed)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), F.col(f"`{key}`").alias("key"))
    ordered = rows.join(training_order(plan), "key").orderBy("position", "key", "pass")
    return ordered.select(*[F.col("row").getField(name).alias(name) for name in names])
