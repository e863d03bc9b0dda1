"""Text normalisation as Spark SQL expressions.

Lower-casing is Spark's ``lower``: full Unicode case mapping per character, so
a dotted capital I becomes ``i`` followed by a combining dot above. White
space means the ASCII white-space characters (space, tab, line breaks, form
feed, vertical tab).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[ \t\n\x0B\f\r]"


def lower(c: Column) -> Column:
    """Lower-case, with one form of sigma, so that texts differing only in case become equal."""
    return F.translate(F.lower(c), "ς", "σ")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def collapse_ws(c: Column, sep: str = " ") -> Column:
    """Replace every run of white space with ``sep``."""
    return F.regexp_replace(c, rf"{WS}+", sep)


def norm_text(c: Column) -> Column:
    """Lower-case, strip outer white space, and make each inner run one space."""
    return collapse_ws(strip_ws(lower(c)))


def genre_norm(c: Column) -> Column:
    """Genre grouping key: outer white space removed, then lower-cased."""
    return lower(strip_ws(c))


def genre_canonical(c: Column) -> Column:
    """Genre spelling mapped to the fixed list's form: trimmed, lower-cased,
    each run of inner white space turned into one hyphen."""
    return collapse_ws(genre_norm(c), "-")


def artist_names(artists: Column) -> Column:
    """Distinct credited artist names of a credit text: split on ';', outer
    white space removed, empty parts dropped, case kept."""
    parts = F.transform(F.split(artists, ";", -1), strip_ws)
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def lead_artist(artists: Column) -> Column:
    """First ';'-separated part of a credit with outer white space removed;
    null when the credit is null or that part is empty."""
    first = strip_ws(F.split(artists, ";", -1)[0])
    return F.when(first != "", first)


def release_year(release_date: Column, first: int = 1900, last: int = 2026) -> Column:
    """Year from the first four characters of a raw release date, when they
    form a year in ``[first, last]``; else null."""
    head = F.substring(release_date, 1, 4)
    year = F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
    return F.when((year >= first) & (year <= last), year)
