"""Byte-pair encoding as a transducer with bounded lookahead, and its inverse.

BPE merges pairs by priority, so a token near the end of a prefix may still
change when more text arrives. How far such a change can travel to the left
follows from the merge list alone: it passes from one merge to a later one only
if the later merge's right part begins with the earlier one's left part. The
longest such chain is the sufficient lookahead. Tokens that end further than that from
the end of what was read are final: they are emitted, and only the rest is kept.
A word of any length is thus encoded in constant memory.

Vocabularies are read from the ``tokenizers`` library's JSON files, and results
equal that library's.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex

CACHED_WORDS = 400_000
CACHED_LENGTH = 64
#: Ids decoded at once.
DECODED = 4096
NEVER = 1 << 60
WHITE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace()]
SPACE_RUNS = {f"{c} " for c in WHITE_SPACE} | {f" {c}" for c in WHITE_SPACE}
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], size: Callable[[str], int] = len) -> int:
    """Symbols after a token's end that settle the token for good, whatever follows them."""
    parts: dict[str, str] = {}
    chain: dict[str, int] = {}
    for left, right in merges:
        longest, first = 0, right
        while first:
            longest = max(longest, chain.get(first, 0))
            first = parts.get(first, "")
        chain[left] = max(chain.get(left, 0), size(left) + longest)
        if parts.setdefault(left + right, left) != left:
            raise ValueError(f"two merges make {left + right!r}")
    return max(chain.values(), default=0)


class Memory(dict):
    """Results of a function for short texts, forgotten when they grow too many."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, text: str) -> bytes:
        found = self.function(text)
        if len(text) <= CACHED_LENGTH and "\n" not in text:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[text] = found
        return found


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        vocab, suffix = dict(model["vocab"]), model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, lambda s: len(s.removesuffix(suffix)) if suffix else len(s))
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        characters = byte_characters()
        self.symbols = [vocab[c] for c in characters]
        self.last_symbols = [vocab[c + suffix] for c in characters]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parsed["added_tokens"]):
            raise ValueError("added tokens must match the raw text as they are")
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

        splitter = parsed["pre_tokenizer"]
        self.drops_space = splitter["type"] == "Sequence"
        self.pieces = regex.compile(splitter["pretokenizers"][0]["pattern"]["Regex"] if self.drops_space else BYTE_LEVEL_PATTERN).findall
        steps = {n["type"] for n in (parsed["normalizer"] or {}).get("normalizers", [])}
        self.composes, self.lowers = "NFC" in steps, "Lowercase" in steps

        tokens = [name for name, _ in sorted([*vocab.items(), *self.special.items()], key=lambda item: item[1])]
        byte_of = {c: b for b, c in enumerate(characters)}
        self.spaced = parsed["decoder"] is None  # such vocabularies write their tokens as they are, with spaces between
        if self.spaced:
            self.bytes = [f" {name}".encode() for name in tokens]
        else:
            self.bytes = [bytes(map(byte_of.__getitem__, name)) if set(name) <= byte_of.keys() and name not in self.special else name.encode() for name in tokens]
        lead = "" if self.drops_space else " "
        self._pieces = Memory(self._piece)
        self._words = Memory(lambda word: self._split(lead + word))

    def stream(self, data: bytes) -> Iterator[int]:
        """Ids of one piece of text, each emitted as soon as it can't change any more."""
        step = max(64, self.lookahead)  # with windows twice the lookahead, the least work is done again
        window: list[int] = []
        for at in range(0, len(data), step):
            window += map(self.symbols.__getitem__, data[at : at + step])
            if at + step < len(data) and len(window) > self.lookahead:
                sizes = [1] * len(window)
                ids = self._merge(list(window), sizes)
                ends = np.cumsum(sizes)
                final = int(np.searchsorted(ends, len(window) - self.lookahead, "right"))
                yield from ids[:final]
                window = window[int(ends[final - 1]) if final else 0 :]
        if data:
            window[-1] = self.last_symbols[data[-1]]
            yield from self._merge(window)

    def _merge(self, ids: list[int], sizes: list[int] | None = None) -> list[int]:
        """All merges of a window by priority, in place; ``sizes`` are added up alongside."""
        rank_of, made = self.ranks.get, self.made
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks:
            rank = min(ranks)
            if rank == NEVER:
                break
            at = ranks.index(rank)
            ids[at : at + 2] = (made[rank],)
            if sizes:
                sizes[at : at + 2] = (sizes[at] + sizes[at + 1],)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), NEVER)
        return ids

    def _normal(self, text: str) -> str:
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        if self.lowers:
            text = text.replace("Σ", "σ").lower()  # each letter on its own: no final sigma
        return text

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece, as the pattern cuts them."""
        return array("I", self.stream(piece.encode("utf-8", "replace"))).tobytes()

    def _split(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self.pieces(self._normal(text))))

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens.

        Words between spaces can be encoded alone, unless white space in the
        text needs the full pattern to tell which piece it belongs to.
        """
        if self.drops_space:
            if not any(map(text.__contains__, "\x1c\x1d\x1e\x1f")):
                return b"".join(map(self._words.__getitem__, text.split()))
        elif text and not (text[0].isspace() or text[-1].isspace() or any(map(text.__contains__, SPACE_RUNS))):
            first, *rest = text.split(" ")
            return self._split(first) + b"".join(map(self._words.__getitem__, rest))
        return self._split(text)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens in it become those tokens."""
        parts, at = [], 0
        if any(map(text.__contains__, self.special)):
            for match in self.special_pattern.finditer(text):
                parts += self._plain(text[at : match.start()]), np.array([self.special[match[0]]], "<u4").tobytes()
                at = match.end()
        parts.append(self._plain(text[at:] if at else text))
        return np.frombuffer(b"".join(parts), "<u4")

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Pieces of text, as soon as their bytes form whole characters."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        ids, start = iter(ids), int(self.spaced)
        while some := b"".join(map(self.bytes.__getitem__, islice(ids, DECODED))):
            yield characters.decode(some[start:])
            start = 0
        yield characters.decode(b"", True)

    def text(self, ids: np.ndarray) -> str:
        """The whole decoded text."""
        return "".join(self.decode(ids.tolist()))


@lru_cache(maxsize=4)
def codec(definition: str) -> Codec:
    """The codec for a vocabulary file's content, kept for the next tasks of a worker."""
    return Codec(definition)


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file, to be sent to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
