"""Token ids of a byte-level vocabulary by the ``tiktoken`` library.

Reads the JSON files of the ``tokenizers`` library and gives the same ids as
that library, several times faster on running text.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from cadence.llm.bpe import BYTE_LEVEL_PATTERN, byte_characters


#: White space so long that the library's own splitting would run out of stack.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


class LibraryTokens:
    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        made = [vocab[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in merges]
        if parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["normalizer"] or made != sorted(made):
            raise ValueError("needs a byte-level vocabulary whose ids follow the order of its merges")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, name)): number for name, number in vocab.items() if name not in self.special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens in it become those tokens."""
        if not any(map(text.__contains__, self.special)):
            return np.array(self._plain(text), "<u4")
        ids, at = [], 0
        for match in self._special_pattern.finditer(text):
            ids += self._plain(text[at : match.start()])
            ids.append(self.special[match[0]])
            at = match.end()
        return np.array(ids + self._plain(text[at:]), "<u4")

    def _plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens.

        White space before a word is one piece but for its last character, which goes
        with the word or alone; at the end of a text it is a piece as a whole."""
        ids, at = [], 0
        for match in LONG_SPACE.finditer(text):
            end = match.end() - (match.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at : match.start()])
            ids += self._encoding._encode_single_piece(text[match.start() : end])
            at = end
        return ids + self._encoding.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def library_tokens(definition: str) -> LibraryTokens:
    """The encoder for a vocabulary file's content, kept for the next tasks of a worker."""
    return LibraryTokens(definition)
