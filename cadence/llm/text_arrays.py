"""Texts of an Arrow column as byte arrays, and 64-bit hashes of their words.

The functions work on slices of a batch, so memory stays near the slice size
(or the longest single text) whatever the batch holds. A word is a run of
bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that near inputs share no bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo ``PRIME``, up to a slice's length."""
    found = np.ones(1, np.int64)
    while len(found) <= SLICE_BYTES:
        found = np.concatenate((found, found * pow(base, len(found), PRIME) % PRIME))
    return found


#: Hashes are polynomials modulo a prime, at two points. Modulo a power of two, certain
#: patterned texts would share their hash at any point.
PRIME = 2**31 - 1
BASES = (1_204_860_311, 793_581_407)
BYTE_VALUES = (mix(np.arange(1, 257, dtype=np.uint64)) % np.uint64(PRIME)).astype(np.int64)
POWERS = [_powers(base) for base in BASES]
INVERSES = [_powers(pow(base, -1, PRIME)) for base in BASES]


def utf8_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit`` bytes.

    Null counts as empty. A text longer than ``limit`` comes alone.
    """
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never run from one row into the next."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes, by differences of one running polynomial sum per window.

    Stretches are in order and may overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if j == i:
            out[i] = _joined(*(_long_word(data, base, int(ends[i]), point) for point in range(2)))
            i += 1
            continue
        window, first = data[base : int(ends[j - 1])], starts[i:j] - base
        values = BYTE_VALUES[window]
        sums = (_running(values, powers) for powers in POWERS)
        out[i:j] = _joined(*((total[ends[i:j] - base] - total[first]) % PRIME * inverse[first] % PRIME for total, inverse in zip(sums, INVERSES)))
        i = j
    return mix(out)


def _joined(low, high) -> np.ndarray:
    return np.asarray(low + (high << 31)).astype(np.uint64)


def _running(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Running sum of the terms; each is below 2^32, so a window's sum fits 64 bits."""
    terms = values * powers[: len(values)]
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum((terms & PRIME) + (terms >> 31), out=sums[1:])
    return sums


def _long_word(data: np.ndarray, start: int, end: int, point: int) -> int:
    total = 0
    for at in range(start, end, SLICE_BYTES):
        piece = BYTE_VALUES[data[at : min(end, at + SLICE_BYTES)]]
        total += int(_running(piece, POWERS[point])[-1]) * pow(BASES[point], at - start, PRIME)
    return total % PRIME
