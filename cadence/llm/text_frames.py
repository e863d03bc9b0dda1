"""Texts as independent zstandard frames that can be read from any place.

A text is cut into stretches of equal size, each compressed on its own, with the
number of bytes, code points and token starts before it. Finding a token means
opening the one frame that holds it, and a text can be put together anew from
frames that stay compressed. A token is a run of white space with the word after
it, or white space at the end of the text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import zstandard

from cadence.llm.text_arrays import IS_SPACE

FRAME_BYTES = 1 << 16


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@lru_cache(maxsize=1)
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def compressed(raw: bytes) -> bytes:
    return _compressor().compress(raw)


def token_starts(raw: np.ndarray, after_word: bool) -> np.ndarray:
    """Places where white space follows a word; ``after_word`` tells what stands before ``raw``."""
    space = IS_SPACE[raw]
    solid_before = np.empty(len(raw), bool)
    solid_before[:1] = after_word
    np.logical_not(space[:-1], out=solid_before[1:])
    return np.flatnonzero(space & solid_before)


class Frames:
    """Reader of frames; keeps only the frame that was opened last."""

    def __init__(self, frames: list[bytes], starts: list[int]):
        self.frames, self.starts = frames, starts  # starts: bytes before each frame, then all bytes
        self._open = (-1, b"")

    def __getitem__(self, number: int) -> bytes:
        if self._open[0] != number:
            self._open = (number, _decompressor().decompress(self.frames[number]))
        return self._open[1]

    def __len__(self) -> int:
        return self.starts[-1]

    def overlaps(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Frames with a part of the bytes from ``start`` to ``end``: number, and first and last place in it."""
        number = bisect_right(self.starts, start) - 1
        while start < end:
            stop = min(end, self.starts[number + 1])
            yield number, start - self.starts[number], stop - self.starts[number]
            start, number = stop, number + 1

    def stream(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        for number, first, last in self.overlaps(start, len(self) if end is None else end):
            yield self[number][first:last]

    def find(self, mark: bytes, start: int = 0) -> int:
        """First place of ``mark`` at or after ``start``, across frames too; -1 if there is none."""
        kept, at = b"", start
        for raw in self.stream(start):
            found = (kept + raw).find(mark)
            if found >= 0:
                return at - len(kept) + found
            at += len(raw)
            kept = (kept + raw)[1 - len(mark) :]
        return -1


class TokenFrames(Frames):
    """Frames of a text that also know the tokens and code points before each frame."""

    def __init__(self, frames: list[bytes], starts: list[int], tokens: list[int], chars: list[int]):
        super().__init__(frames, starts)
        self.tokens, self.chars = tokens, chars

    @classmethod
    def of(cls, text: memoryview | bytes) -> TokenFrames:
        frames, starts, tokens, chars = [], [0], [0], [0]
        data, after_word = np.frombuffer(text, np.uint8), False
        for start in range(0, len(data), FRAME_BYTES):
            raw = data[start : start + FRAME_BYTES]
            frames.append(compressed(raw))
            starts.append(start + len(raw))
            tokens.append(tokens[-1] + len(token_starts(raw, after_word)) + (start == 0))
            chars.append(chars[-1] + int(np.count_nonzero((raw & 0xC0) != 0x80)))
            after_word = not IS_SPACE[raw[-1]]
        return cls(frames, starts, tokens, chars)

    def place(self, token: int) -> tuple[int, int]:
        """Bytes and code points before the token of that number (from 0), or before the end."""
        if token <= 0:
            return 0, 0
        if token >= self.tokens[-1]:
            return self.starts[-1], self.chars[-1]
        number = bisect_right(self.tokens, token) - 1
        raw = np.frombuffer(self[number], np.uint8)
        after_word = number > 0 and self._ends_in_word(number - 1)
        found = token_starts(raw, after_word)[token - self.tokens[number] - (number == 0)]
        return self.starts[number] + int(found), self.chars[number] + int(np.count_nonzero((raw[:found] & 0xC0) != 0x80))

    def _ends_in_word(self, number: int) -> bool:
        return not IS_SPACE[_decompressor().decompress(self.frames[number])[-1]]


class FrameWriter:
    """Puts a text together from raw pieces and from stretches of framed texts.

    Full frames are taken over as they are; only cut and short ones are compressed anew.
    """

    def __init__(self):
        self.frames: list[bytes] = []
        self.starts = [0]
        self._raw: list[bytes] = []
        self._size = 0

    def write(self, raw: bytes) -> None:
        if self._size + len(raw) > FRAME_BYTES:
            self._flush()
        self._raw.append(raw)
        self._size += len(raw)

    def copy(self, source: Frames, start: int, end: int) -> None:
        for number, first, last in source.overlaps(start, end):
            if last - first == FRAME_BYTES:
                self._flush()
                self._put(source.frames[number], last - first)
            else:
                self.write(source[number][first:last])

    def close(self) -> Frames:
        self._flush()
        return Frames(self.frames, self.starts)

    def _flush(self) -> None:
        if self._size:
            self._put(compressed(b"".join(self._raw)), self._size)
            self._raw, self._size = [], 0

    def _put(self, frame: bytes, size: int) -> None:
        self.frames.append(frame)
        self.starts.append(self.starts[-1] + size)
