"""The corpus jobs on small tables made up for the tests, and texts that are hard on them."""

import hashlib
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cadence.llm import jobs, ngram_join, quality
from cadence.llm.library_tokens import library_tokens
from cadence.llm.text_arrays import word_hashes

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def patterned(length, a, b):
    """Each half mirrors the one before; such texts share their hash in many schemes."""
    text = a
    while len(text) < length:
        text += text.translate(str.maketrans(a + b, b + a))
    return text


def prose(seed, words=60):
    """Different words in a different order for each seed, with common words among them."""
    draw = np.random.default_rng(seed)
    return " ".join(f"{'the of and to'.split()[i % 4]} w{draw.integers(10**6)}x" for i in range(words // 2))


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
        table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write


@pytest.mark.parametrize("text", [" " * 3_000_000, "a" * 3_000_000, "!" * 3_000_000, "b" + "\n " * 20_000 + "\t", " " * 10_000 + " c"])
def test_very_long_runs_of_one_kind(text):
    encode = library_tokens(jobs.read_vocabulary(jobs.vocabulary_file("byte_bpe_50k.json"))).encode
    for around in ("{}", "x{}y"):
        whole = around.format(text)
        assert np.array_equal(encode(whole), tokenizer().encode(whole, add_special_tokens=False).ids)


@pytest.mark.parametrize("length", [1024, 4096])
def test_patterned_words_and_lines_stay_apart(spark, length):
    one, two = patterned(length, "a", "b"), patterned(length, "b", "a")
    docs = spark.createDataFrame([(1, one), (2, two), (3, one + "\n" + two + "\n" + one)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs.where("doc_id < 3"), 3, 90).collect()} == {1: 1, 2: 2}
    assert {r["doc_id"]: r["n_dup_lines"] for r in quality.quality(docs).collect()} == {1: 0, 2: 0, 3: 1}


def test_hashes_depend_on_the_bytes_alone():
    """Equal stretches get equal hashes wherever they stand, overlapping ones too."""
    data = np.frombuffer(os.urandom(500) * 3, np.uint8)
    starts = np.arange(0, 1400)
    found = word_hashes(data, starts, starts + 100)
    assert np.array_equal(found[:900], found[500:1400]) and len(np.unique(found)) == 500


def test_exact_duplicates_job(spark, folder):
    texts = {1: "a b", 2: "ab", 3: " a  b ", 4: None, 5: "\n", 6: "A b", 7: "a b  "}
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in jobs.exact_duplicates(spark, folder(texts.items())).collect()}
    digest = {i: hashlib.sha256(SPACE.sub("", t or "").encode()).hexdigest() for i, t in texts.items()}
    keep = {1: 3, 2: 3, 3: 3, 7: 3, 4: 5, 5: 5, 6: 6}
    assert found == {i: (keep[i], sum(k == keep[i] for k in keep.values()), keep[i] == i, digest[i]) for i in texts}


def best_fit_sequences(lengths, capacity):
    """Number of sequences of plain best-fit decreasing over single pieces."""
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        n += room == capacity
        if room > length:
            insort(rooms, room - length)
    return n


def test_packed_documents_job(spark, folder):
    """Every piece has the right ids and a place of its own, and no more sequences are used than by best fit."""
    texts = {i: prose(i, 20 + i * 37 % 900) for i in range(120)} | {500: None, 501: "", 502: prose(5, 9000), 503: " " * 1_000_000, 504: "a<|endoftext|>b"}
    found = jobs.packed_documents(spark, folder(texts.items())).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys() and len(found) == sum(map(len, pieces.values()))
    encode = tokenizer().encode
    for name, text in texts.items():
        ids, at = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for number in range(len(pieces[name])):
            r = pieces[name][number]
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes()) and (r["length"] == 2048 or number == 0)
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= best_fit_sequences([r["length"] for r in found], 2048)


def test_pipeline_keeps_one_of_each_text(spark, folder):
    """Poor texts go, one of each group of exact or near copies stays, clean texts all stay."""
    clean = {i: prose(i, 200) for i in range(12)}
    copies = {100: clean[0], 101: "  " + clean[1].replace(" ", "\n"), 102: clean[2] + " more", 103: clean[2] + " words"}
    poor = {200: None, 201: "", 202: "too short", 203: "buy now " * 100, 204: " " * 1_000_000}
    found = corpus_pipeline.run(spark, folder((clean | copies | poor).items()))
    groups = [{0, 100}, {1, 101}, {2, 102, 103}, *({i} for i in range(3, 12))]
    kept = {r["doc_id"] for r in found.collect()}
    assert all(len(kept & group) == 1 for group in groups) and len(kept) == len(groups)
    assert {"piece", "start", "length", "sequence_id", "offset"} <= set(found.columns)
