"""Quality rules as a short-circuit cascade.

A few counts are taken for every text. Texts that pass the base limits on them
then go through a cascade of rules, and a text leaves at the first rule that
rejects it. Each task tries every rule on its first texts, and from then on runs
first the rules that reject most for the time they take. The verdict is "no rule
rejects", so it doesn't depend on the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text_arrays import IS_SPACE, mix, utf8_slices, word_hashes, word_spans

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SAMPLE_TEXTS = 500

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each row."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: how often it is in its row, and whether it stood there before."""
    _, first, which, counts = np.unique(mix(keys + mix(rows.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True)
    return counts[which], first[which] != np.arange(len(keys))


def copied_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of lines with a word in each row that equal an earlier line of the row."""
    starts = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(data == 10) + 1)))
    starts = starts[starts < len(data)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.append(starts[1:], len(data))
    ends = np.where(data[ends - 1] == 10, ends - 1, ends)
    solid = np.concatenate(([0], np.cumsum(~IS_SPACE[data])))
    full = solid[ends] > solid[starts]
    _, again = _repeats(word_hashes(data, starts[full], ends[full]), rows[full])
    return np.bincount(rows[full][again], minlength=len(offsets) - 1)


def base_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that every text gets, by name."""
    n = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    solid = ~IS_SPACE[data]

    repeated = np.zeros(len(starts) + 1, np.int64)
    windows = len(starts) - WINDOW_WORDS + 1
    if windows > 0:
        words = word_hashes(data, starts, ends)
        hashes = np.zeros(windows, np.uint64)
        for k in range(WINDOW_WORDS):
            hashes = mix(hashes + words[k : k + windows])
        inside = np.flatnonzero(rows[:windows] == rows[WINDOW_WORDS - 1 :])
        times, _ = _repeats(hashes[inside], rows[inside])
        found = inside[times > 1]
        np.add.at(repeated, found, 1)
        np.add.at(repeated, found + WINDOW_WORDS, -1)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": per_row(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_dup_lines": copied_lines(data, offsets),
        "n_repeat_words": np.bincount(rows[np.cumsum(repeated)[:-1] > 0], minlength=n),
    }


def crowded_with_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than one markup or table symbol for every ten words."""
    starts, _, rows = word_spans(data, offsets)
    return 10 * per_row(SYMBOLS[data], offsets) > np.bincount(rows, minlength=len(offsets) - 1)


def shouting(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than three in ten letters are capitals."""
    return 10 * per_row(CAPITALS[data], offsets) > 3 * per_row(LETTERS[data], offsets)


def wordless(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than three in ten words hold no letter."""
    starts, ends, rows = word_spans(data, offsets)
    letters = np.concatenate(([0], np.cumsum(LETTERS[data])))
    empty = letters[ends] == letters[starts]
    return 10 * np.bincount(rows[empty], minlength=len(offsets) - 1) > 3 * np.bincount(rows, minlength=len(offsets) - 1)


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than half of the lines are copies of earlier ones."""
    return 2 * copied_lines(data, offsets) > per_row(data == 10, offsets) + 1


def stuttering(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than three in ten words only repeat the word before them."""
    starts, ends, rows = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    same = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
    return 10 * np.bincount(rows[same], minlength=len(offsets) - 1) > 3 * np.bincount(rows, minlength=len(offsets) - 1)


def odd_word_length(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words have under 2 or over 20 bytes on average."""
    _, _, rows = word_spans(data, offsets)
    size, words = per_row(~IS_SPACE[data], offsets), np.bincount(rows, minlength=len(offsets) - 1)
    return (size < 2 * words) | (size > 20 * words)


Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]
RULES: tuple[Rule, ...] = (crowded_with_symbols, shouting, wordless, stuttering, repeated_lines, odd_word_length)


class Cascade:
    """Runs rules in the order of rejections per second, learnt from the first texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_TEXTS):
        self.rules, self.sample, self.seen = list(rules), sample, 0
        self.rejected, self.seconds = dict.fromkeys(rules, 0), dict.fromkeys(rules, 1e-9)

    def passes(self, data: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Those of ``rows`` that no rule rejects."""
        learning = self.seen < self.sample
        self.seen += len(rows)
        kept = np.ones(len(rows), bool)
        for rule in self.rules:
            asked = np.arange(len(rows)) if learning else np.flatnonzero(kept)
            if not len(asked):
                break
            parts = [data[offsets[r] : offsets[r + 1]] for r in rows[asked]]
            began = time.perf_counter()
            bad = rule(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
            if learning:
                self.seconds[rule] += time.perf_counter() - began
                self.rejected[rule] += int(bad.sum())
            kept[asked[bad]] = False
        if learning and self.seen >= self.sample:
            self.rules.sort(key=lambda rule: -self.rejected[rule] / self.seconds[rule])
        return rows[kept]


def verdicts(texts: pa.Array, cascade: Cascade) -> Iterator[tuple[int, dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """For each slice of the texts: its first row, the counts, which texts fail the base limits and which are kept."""
    for row, data, offsets in utf8_slices(texts):
        counts = base_counts(data, offsets)
        words = counts["n_words"]
        failed = (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
        kept = np.zeros(len(words), bool)
        kept[cascade.passes(data, offsets, np.flatnonzero(~failed))] = True
        yield row, counts, failed, kept


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ``MIN_WORDS`` words, or over
    ``MAX_REPEAT_PERCENT`` of them in windows that repeat) and ``kept``. A null text
    counts as empty and fails. Rows are judged alone: repeated rows give equal
    results, an empty table gives an empty one. There is no shuffle.
    """

    def judged(batches):
        cascade = Cascade()
        for batch in batches:
            for row, counts, failed, kept in verdicts(batch.column(1), cascade):
                columns = [pa.array(c.astype(np.int64)) for c in counts.values()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(kept)), *columns, pa.array(failed), pa.array(kept)], [id_col, *counts, "base_failed", "kept"])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(judged, f"`{id_col}` long, {counts}, base_failed boolean, kept boolean")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, columns unchanged."""

    def passed(batches):
        cascade = Cascade()
        for batch in batches:
            for row, _, _, kept in verdicts(batch.column("text"), cascade):
                yield batch.slice(row, len(kept)).filter(pa.array(kept))

    return docs.mapInArrow(passed, docs.schema)
