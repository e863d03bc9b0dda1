"""Conversations as training text, checked by a grammar round trip.

The text of a conversation is a row of turns::

    <turn ROLE>
    TEXT</turn>

A parser reads the rendered text back. Where the turns it finds differ from the
source, the content holds something that looks like a mark; it is then escaped
by a backslash after the ``<``, and the result is parsed again. Everything is
made of built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<turn ", "</turn>"
HEADER_END = ">\n"
#: A mark, or an escaped mark, inside content; one backslash more or less makes the difference.
ESCAPE = (r"<(\\*)(/?turn)", r"<\\$1$2")
UNESCAPE = (r"<\\(\\*)(/?turn)", r"<$1$2")
#: The same for the end of the header, inside roles.
ESCAPE_ROLE = (r">(\\*)\n", ">\\\\$1\n")
UNESCAPE_ROLE = (r">\\(\\*)\n", ">$1\n")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, *ESCAPE)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, *UNESCAPE)


def segments(turns: Column, write=lambda text: text) -> Column:
    """The rendered text in pieces, each with its part in the loss.

    ``turns`` is an array of ``role`` and ``text``; only the texts of assistants are learnt.
    """

    def turn(t):
        role = F.regexp_replace(write(t["role"]), *ESCAPE_ROLE)
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), role, F.lit(HEADER_END)).alias("text"), F.lit(False).alias("loss")),
            F.struct(write(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, turn))


def rendered(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda s: s["text"]), "")


def parsed(text: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``.

    A text that holds the start of a turn breaks the grammar and comes out as null.
    """
    found = F.split(text, TURN_END, -1)

    def turn(piece):
        ends = F.locate(HEADER_END, piece)
        role = F.regexp_replace(F.substring(piece, F.lit(7), ends - 7), *UNESCAPE_ROLE)
        text = F.substring(piece, ends + 2, F.length(piece))
        return F.struct(unescaped(role).alias("role"), F.when(~text.contains(TURN_START), unescaped(text)).alias("text"))

    return F.transform(F.slice(found, F.lit(1), F.size(found) - 1), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``formatted`` and ``segments``: the same text in pieces, with
    ``loss`` true on what is learnt. Turns are in the order of ``turn``; rows that
    share one, repeated rows among them, are all kept, ordered by role and text.
    A null role or text counts as empty, a null turn comes first, null ids form one
    conversation. An empty table gives an empty result.

    A conversation is one text, so its turns meet in one row; nothing larger does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    turns = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    raw = turns.withColumn("segments", segments(F.col("turns"))).withColumn("formatted", rendered(F.col("segments")))
    clash = raw.withColumn("clash", parsed(F.col("formatted")) != F.col("turns"))
    mended = clash.withColumn("segments", F.when(F.col("clash"), segments(F.col("turns"), escaped)).otherwise(F.col("segments")))
    mended = mended.withColumn("formatted", F.when(F.col("clash"), rendered(F.col("segments"))).otherwise(F.col("formatted")))
    lost = F.col("clash") & (parsed(F.col("formatted")) != F.col("turns"))
    checked = F.when(lost, F.raise_error(F.lit("a conversation can't be read back"))).otherwise(F.col("formatted"))
    return mended.select("conv_id", checked.alias("formatted"), "segments")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say, read from the text and its loss mask alone.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` all learnt text, unescaped.
    """
    turns = parsed(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
