"""Fill-in-middle examples from texts held as compressed frames.

A text is cut before two drawn tokens, and its middle goes last, so that a model
learns to fill gaps. Only the frames with a cut are opened and compressed anew; the
others move as they are. Texts are stored once as frames, and any number of draws
can be made from that table.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text_frames import Frames, FrameWriter, TokenFrames

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the parts after their marks.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ROWS = 256

_LONGS, _BYTES = pa.list_(pa.int64()), pa.list_(pa.binary())


def _batches(rows, kinds: dict):
    """Rows as Arrow batches of at most ``ROWS`` rows."""
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == ROWS:
            yield _batch(kept, kinds)
            kept = []
    if kept:
        yield _batch(kept, kinds)


def _batch(rows: list[tuple], kinds: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


def framed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the text of every document as zstandard frames.

    ``starts``, ``tokens`` and ``chars`` hold the bytes, tokens and code points before
    each frame, and in total. A null text counts as empty and has no frames.
    """
    kinds = {"id": pa.int64(), "frames": _BYTES, "starts": _LONGS, "tokens": _LONGS, "chars": _LONGS}

    def frame(batches):
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = TokenFrames.of(text.as_buffer() if text.is_valid else b"")
                yield name, found.frames, found.starts, found.tokens, found.chars

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(lambda batches: _batches(frame(batches), kinds), "id long, frames array<binary>, starts array<long>, tokens array<long>, chars array<long>")


def drawn_numbers(name: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the document's id and the seed alone."""
    digits = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
    return [int(digits[at : at + 8], 16) for at in range(0, 32, 8)]


def rearranged(text: TokenFrames, name: int | None, seed: int, rate: int, spm_rate: int) -> tuple[str, int | None, int | None, Frames]:
    """Form, code points of prefix and middle, and the new text of one document."""
    first, second, chance, order = drawn_numbers(name, seed)
    n = text.tokens[-1]
    if not n or chance % 100 >= rate or any(text.find(mark) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, text
    cuts = sorted((first % (n + 1), second % (n + 1)))
    (start, chars_before), (end, chars_through) = map(text.place, cuts)
    spans = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, len(text))}
    form = "spm" if order % 100 < spm_rate else "psm"
    out = FrameWriter()
    for mark in ORDERS[form]:
        out.write(mark)
        out.copy(text, *spans[mark])
    return form, chars_before, chars_through - chars_before, out.close()


def restored(output: Frames, form: str):
    """The original text, in pieces, from a rearranged text and its form.

    The text itself holds no mark, so the first one found ends each part.
    """
    if form == "plain":
        yield from output.stream()
        return
    spans, at = {}, 0
    for mark, following in zip(ORDERS[form], (*ORDERS[form][1:], None)):
        at += len(mark)
        end = len(output) if following is None else output.find(following, at)
        spans[mark], at = (at, end), end
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from output.stream(*spans[mark])


def fill_in_middle(framed: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Rearrange the texts of ``framed_texts`` for fill-in-middle training.

    ``rate`` percent of the documents are cut before two drawn tokens; ``spm_rate``
    percent of those put the suffix first, the others the prefix. The rest, empty texts
    and texts that hold a mark stay plain. Returns ``id``, ``n`` (tokens), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), and the output as ``frames``
    with ``starts``. The frames one after the other are a zstandard file of the text.

    Repeated rows give equal results, as draws depend on the id alone; null ids all
    draw alike. An empty table gives an empty result.
    """
    kinds = {"id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "frames": _BYTES, "starts": _LONGS}

    def arrange(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                name, *parts = (column[row].as_py() for column in batch.columns)
                text = TokenFrames(*parts)
                form, prefix, middle, output = rearranged(text, name, seed, rate, spm_rate)
                yield name, text.tokens[-1], form, prefix, middle, output.frames, output.starts

    schema = "id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>, starts array<long>"
    return framed.select("id", "frames", "starts", "tokens", "chars").mapInArrow(lambda batches: _batches(arrange(batches), kinds), schema)


def output_digests(arranged: DataFrame) -> DataFrame:
    """``output_sha256`` of every rearranged text and ``restored_sha256`` of the text rebuilt from it.

    Frames are read one at a time, so memory doesn't grow with the text.
    """
    kinds = {"id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output_sha256": pa.string(), "restored_sha256": pa.string()}

    def digest(pieces) -> str:
        total = hashlib.sha256()
        for piece in pieces:
            total.update(piece)
        return total.hexdigest()

    def check(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                *kept, frames, starts = (column[row].as_py() for column in batch.columns)
                output = Frames(frames, starts)
                yield *kept, digest(output.stream()), digest(restored(output, kept[2]))

    schema = "id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return arranged.select("id", "n", "form", "prefix_chars", "middle_chars", "frames", "starts").mapInArrow(lambda batches: _batches(check(batches), kinds), schema)
