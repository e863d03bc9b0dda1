"""Source mixing, fill-in-middle and centroid clustering against brute-force versions.

All rows are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadence.llm import centroid_tables, infill, jobs, source_mix, text_frames

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", " \n\t", "a", " a", "a ", "  a  b  ", "a b   c", "holds <S> a mark", "é\x0b😀 ü\x0c", "ends with < <", "< <P <"]


@pytest.fixture
def tables(tmp_path):
    """Writes a table of the test to a folder of its own, as jobs read it."""

    def write(df, name):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def long_texts():
    draw = random.Random(3)
    spaces = [" ", "  ", "\n", " \t"]
    return ["".join(draw.choice(spaces) + draw.choice(["word", "é" * 9, "日本語", "x" * 200]) for _ in range(n)) for n in (1, 50, 4000, 30000)]


# ------------------------------------------------------------------ fill-in-middle


def arranged_by_hand(name, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digits = hashlib.sha256(f"42:{name}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("frame_bytes", [text_frames.FRAME_BYTES, 7])
def test_fill_in_middle(frame_bytes, monkeypatch):
    """Every form of every text, with frames that hold a text and with frames of a few bytes."""
    monkeypatch.setattr(text_frames, "FRAME_BYTES", frame_bytes)
    texts = ODD_TEXTS + long_texts()[: 4 if frame_bytes > 7 else 2]
    forms = Counter()
    for text in texts:
        framed = text_frames.TokenFrames.of((text or "").encode())
        for name in range(40):
            form, prefix, middle, output = infill.rearranged(framed, name, 42, 50, 80)
            new = b"".join(output.stream()).decode()
            assert (framed.tokens[-1], form, prefix, middle, new) == arranged_by_hand(name, text)
            assert b"".join(infill.restored(output, form)).decode() == (text or "")
            forms[form] += 1
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 20


def test_fill_in_middle_job(spark, tables):
    texts = (ODD_TEXTS + long_texts()) * 4
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y")], "doc_id long, text string, frames string")
    found = jobs.fill_in_middle_documents(spark, tables(docs.repartition(3), "documents")).collect()
    assert Counter(map(tuple, found)) == Counter(
        (name, *arranged_by_hand(name, text)[:4], digest(arranged_by_hand(name, text)[4]), digest(text)) for name, text, _ in docs.collect()
    )
    null_id = spark.createDataFrame([(None, "one two three")], "doc_id long, text string")
    assert infill.output_digests(infill.fill_in_middle(infill.framed_texts(null_id))).first()["restored_sha256"] == digest("one two three")
    assert infill.fill_in_middle(infill.framed_texts(docs.limit(0))).count() == 0


def test_output_is_a_zstandard_file():
    import io

    import zstandard

    text = long_texts()[3]
    framed = text_frames.TokenFrames.of(text.encode())
    name = next(n for n in range(99) if arranged_by_hand(n, text)[1] == "psm")
    output = infill.rearranged(framed, name, 42, 50, 80)[3]
    assert len(output.frames) > 3 and set(output.frames) & set(framed.frames)  # frames without a cut stay as they are
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(b"".join(output.frames)), read_across_frames=True) as reader:
        assert reader.read().decode() == arranged_by_hand(name, text)[4]


# ------------------------------------------------------------------ centroid clustering


def clusters_by_hand(rows, dimensions, k, rounds):
    kept = [(n, [math.floor(256 * x) for x in v]) for n, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centroids)]
    placed = [(n, *nearest(v)) for n, v in kept]
    inertia = Counter()
    for _, distance, j in placed:
        inertia[j] += distance
    return Counter((n, j, distance, inertia[j], sum(inertia.values()), tuple(centroids[j])) for n, distance, j in placed)


@pytest.mark.parametrize("k", [1, 6, 500])
def test_centroid_clusters(spark, k):
    draw = random.Random(k)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [draw.choice([-1.5, 0.25, 2.0]) + draw.gauss(0, 0.2) for _ in range(3)]) for i in range(300)]
    rows += rows[:40] + [(None, [0.5, 0.5, 0.5]), (901, None), (902, []), (903, [1.0, None, 1.0]), (904, [nan, 0.0, 0.0]), (905, [0.0, -inf, 0.0]), (906, [1.0] * 4)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = centroid_tables.centroid_clusters(table, dimensions=3, k=k, rounds=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert Counter((*r[:5], tuple(r["centroid"])) for r in found.collect()) == clusters_by_hand(rows, 3, k, 3)


def test_clusters_of_no_or_huge_vectors(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    assert centroid_tables.centroid_clusters(table.limit(0), dimensions=2).collect() == []
    with pytest.raises(Exception, match="exceeds"):
        centroid_tables.centroid_clusters(table, dimensions=2)


def test_clustered_embeddings_job(spark, tables):
    draw = random.Random(9)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(64)]) for i in range(120)]
    found = jobs.clustered_embeddings(spark, tables(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embeddings"))
    want = Counter((*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in clusters_by_hand(rows, 64, 40, 5).elements())
    assert Counter(map(tuple, found.collect())) == want


# ------------------------------------------------------------------ source mixing


def targets_by_hand(sizes, weights, repeats):
    """Share by weight; cap what is too much and share the rest anew until nothing is above its cap."""
    total, capped = sum(sizes.values()), {}
    while True:
        free = {s for s in sizes if s not in capped}
        left = total - sum(capped.values())
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s: repeats * sizes[s] for s in free if shares[s] > repeats * sizes[s]}
        if not above:
            return capped | shares
        capped |= above


def mix_rows(seed):
    """Sources of very different size, one with a third of all rows, odd texts among them."""
    draw = random.Random(seed)
    names = [f"s{i}" for i in range(9)] + ["Ü", "", None, "empty"]
    rows = [(i, " w" * draw.choice([1, 5, 30, 300]), draw.choice(names[:-1] + ["s1"] * 6 + ["s2"] * 2)) for i in range(1200)]
    return rows + [(5000 + i, t, "empty") for i, t in enumerate([None, "", " \n"])] + [(6000 + i, t, "s3") for i, t in enumerate(ODD_TEXTS)]


def test_word_count(spark):
    texts = ODD_TEXTS + long_texts() + [" " * 300_000, "a " * 300_000, "a" * 300_000]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", source_mix.word_count(F.col("text")).alias("n")).collect()
    assert [r["n"] for r in found] == [len(WORD.findall(r["text"] or "")) for r in found]


@pytest.mark.parametrize("part_rows", [source_mix.PART_ROWS, 50])
def test_mixed_sources(spark, tables, part_rows, monkeypatch):
    monkeypatch.setattr(source_mix, "PART_ROWS", part_rows)
    rows = mix_rows(part_rows)
    folder = tables(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5), "documents")
    found = jobs.mixed_sources(spark, folder).collect()
    assert sorted(found) == sorted(jobs.mixed_sources(spark, folder).collect())
    size = {name: len(WORD.findall(text or "")) for name, text, _ in rows}
    source = {name: s for name, _, s in rows}
    sizes, longest, taken = Counter(), Counter(), Counter()
    for name, n in size.items():
        sizes[source[name]] += n
        longest[source[name]] = max(longest[source[name]], n)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = targets_by_hand(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    assert len(found) == len(rows) and any(targets[s] == 3 * sizes[s] > 0 for s in sizes)
    for r in found:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sizes[s]) and r["target"] == pytest.approx(targets[s])
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[s] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6 for s in sizes)


def test_training_order_follows_the_schedules(spark):
    """A source that is asked for early stands early, in the amounts its schedule gives."""
    rows = [(i, "w w", ("early", "late", "steady")[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("position", F.lit("x"))
    schedules = ((3.0, 1.0), (0.0, 4.0), (2.0, 2.0))
    mixed = source_mix.mixed_documents(docs, schedules)
    assert mixed.columns == docs.columns
    plan = source_mix.planned_mix(docs, schedules)[1]
    order = source_mix.training_order(plan).join(plan.select("key", "doc_source"), "key").collect()
    early = Counter(r["doc_source"] for r in order if r["position"] <= 0.5)
    assert early["late"] == 0 and abs(early["early"] - 750) <= 1 and abs(early["steady"] - 500) <= 1
    assert all(0 < r["position"] <= 1 for r in order)
    source = {i: s for i, _, s in rows}
    assert [source[r["doc_id"]] for r in mixed.collect()].index("late") >= 1200


def test_mix_of_repeated_and_empty_tables(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", None), (None, "d e f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.planned_mix(docs, ((1.0,),))[1].collect()
    assert Counter((r["doc_id"], r["size"], r["copies"]) for r in plan) == Counter([(1, 2, 1), (1, 2, 1), (None, 1, 1), (None, 3, 1)])
    assert sorted(source_mix.mixed_documents(docs, ((1.0,),)).collect(), key=str) == sorted(docs.collect(), key=str)
    assert source_mix.mixed_documents(docs.limit(0), ((1.0,),)).count() == 0
    with pytest.raises(ValueError):
        source_mix.planned_mix(docs, ((0.0,),))
