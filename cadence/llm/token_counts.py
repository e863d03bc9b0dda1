"""Greedy word-piece lengths of texts by a linear longest-match automaton.

The automaton is the trie of the vocabulary. When a word leaves the trie, its
failure link says where matching goes on once the longest pieces so far are cut
off, and a number beside the link says how many pieces that were. Each byte is
read once, and no piece is ever built.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.bpe import CACHED_LENGTH, CACHED_WORDS, byte_characters


class PieceCounter(dict):
    """Number of pieces of a word; answers for short words are kept in the dict itself."""

    def __init__(self, pieces: list[bytes]):
        self.children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    final.append(False)
                node = self.children[node][byte]
            final[node] = True
        if len(self.children[0]) < 256 or not all(final[child] for child in self.children[0].values()):
            raise ValueError("every single byte must be a piece")
        self.link, self.popped = [0] * len(final), [0] * len(final)
        level = [(0, byte, child) for byte, child in self.children[0].items()]
        while level:
            for parent, byte, node in level:
                if final[node]:
                    self.popped[node] = 1
                else:
                    at, popped = self.link[parent], self.popped[parent]
                    while byte not in self.children[at]:
                        at, popped = self.link[at], popped + self.popped[at]
                    self.link[node], self.popped[node] = self.children[at][byte], popped
            level = [(node, byte, child) for _, _, node in level for byte, child in self.children[node].items()]

    def count(self, word: bytes) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for byte in word:
            while byte not in children[node]:
                total += popped[node]
                node = link[node]
            node = children[node][byte]
        while node:
            total += popped[node]
            node = link[node]
        return total

    def __missing__(self, word: bytes) -> int:
        found = self.count(b" " + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


@lru_cache(maxsize=2)
def piece_counter(definition: str) -> PieceCounter:
    """The automaton for a byte-level vocabulary file's content, kept for the next tasks of a worker."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    return PieceCounter([bytes(map(byte_of.__getitem__, name)) for name in json.loads(definition)["model"]["vocab"] if set(name) <= byte_of.keys()])


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of words and of greedy longest-match pieces of every document.

    Returns the id, ``n_words`` and ``n_tokens``. Words are runs of characters other
    than ASCII white space; each is matched with one space before it, as the
    vocabulary marks word starts. ``vocabulary`` is the content of a byte-level
    vocabulary file. A null text has 0 of both. Rows are counted alone, without a shuffle.
    """

    def counted(batches):
        pieces = piece_counter(vocabulary)
        for batch in batches:
            words = [text.as_buffer().to_pybytes().split() if text.is_valid else [] for text in batch.column(1)]
            totals = [sum(map(pieces.__getitem__, row)) for row in words]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(totals, pa.int64())], [id_col, "n_words", "n_tokens"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(counted, f"`{id_col}` long, n_words long, n_tokens long")
