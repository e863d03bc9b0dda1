r"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are permuted within their own format by a keyed Feistel
network: a valid card number becomes another valid one, an address another
address, a date another date. The same value gets the same pseudonym in every
document, so what was linked stays linked, and nobody without the key can go back. Everything is made of built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Days from 1900-01-01 to 2100-01-01, both included, as a product.
DAY_PARTS = (150, 487)
MONTHS = 12
#: Two in five steps of a walk don't end it, so this many never do.
LONGEST_WALK = 64

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
PHONE = r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
#: Numbers without country code: 555-123-4567, 030 1234567 and 01 23 45 67 89.
NATIONAL_PHONE = r"(?<![\p{L}\d.,/-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|0\d{2,4}[ /-]\d{5,8}|0\d(?: \d\d){4}|0\d(?:\.\d\d){4}|0\d(?:-\d\d){4})(?![\p{L}\d]|[.,/-]\d| \d\d)"
TAX_NUMBER = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)"
SECRET = r"(?<![\p{L}\d])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\d])"
#: Any of them; a glance at the next characters spares most places the slower patterns.
PERSONAL = rf"{EMAIL}|(?=[\d+(])(?:{'|'.join((PHONE, NATIONAL_PHONE, TAX_NUMBER, DATE, ADDRESS, CARD))})|(?=[\da-fA-F]{{8}}){SECRET}"
#: Stands around each match while a text is taken apart; doubled where the text holds it already.
MARK = "\x01"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _draw(key: str, kind: str, step: int, value: Column) -> Column:
    """A number under 2^60 that only the key predicts."""
    digest = F.sha2(F.concat(F.lit(f"{key}/{kind}/{step}/"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs with ``0 <= left < left_size`` and ``0 <= right < right_size``.

    The rounds shift the halves in turn, each by a number drawn from the other half.
    """

    def turn(state: Column, step: Column) -> Column:
        value = F.when(step % 2 == 0, state["r"]).otherwise(state["l"])
        drawn = _draw(key, kind, 0, F.concat_ws("/", step, value, left_size, right_size))
        return F.struct(
            F.when(step % 2 == 0, F.pmod(state["l"] + drawn, left_size)).otherwise(state["l"]).alias("l"),
            F.when(step % 2 == 1, F.pmod(state["r"] + drawn, right_size)).otherwise(state["r"]).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.reduce(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 18), one to one."""
    ten = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")

    def permuted(digits: Column) -> Column:
        half = F.floor(F.length(digits) / 2).cast("int")
        rest = F.length(digits) - half
        made = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), ten(half), ten(rest), key, kind)
        return let(made, lambda pair: F.concat(F.lpad(pair["l"].cast("string"), half, "0"), F.lpad(pair["r"].cast("string"), rest, "0")))

    return let(digits, permuted)


def check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` and it a valid card number."""

    def weighed(d: Column, at: Column) -> Column:
        twice = 2 * d.cast("int")
        return F.when(at % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(d.cast("int"))

    total = F.reduce(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10))


def _laid_out(digits: Column, like: Column) -> Column:
    """``digits`` with the signs of ``like`` between them."""

    def put(state: Column, sign: Column) -> Column:
        digit = sign.between("0", "9")
        return F.struct(F.concat(state["out"], F.when(digit, F.substring(digits, state["at"], F.lit(1))).otherwise(sign)).alias("out"), (state["at"] + digit.cast("int")).alias("at"))

    return F.reduce(F.split(like, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])


def _is_number(found: Column) -> Column:
    """Whether a match has the form of a card number but not its check digit: an order number, a time, a book number."""
    wrong = lambda digits: check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) != F.substring(digits, -1, 1).cast("int")
    return F.when(found.rlike(f"^(?:{CARD})$"), let(F.regexp_replace(found, r"\D", ""), wrong)).otherwise(False)


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    made = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return _laid_out(let(made, lambda body: F.concat(body, check_digit(body).cast("string"))), found)


def _phone(found: Column, key: str) -> Column:
    """Country code or leading zero kept, the other digits permuted."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)|^\+\d\d?|^0", 0)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _laid_out(permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "phone"), rest))


def _address(found: Column, key: str) -> Column:
    part = lambda n: F.split_part(found, F.lit("."), F.lit(n)).cast("int")
    made = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key, "address")
    half = lambda n: F.concat_ws(".", F.floor(n / 256), n % 256)
    return let(made, lambda pair: F.concat_ws(".", half(pair["l"]), half(pair["r"])))


def _date(found: Column, key: str) -> Column:
    """A valid date from 1900 to 2100 becomes another one; anything else stays.

    Dates with slashes are read with the day first where that gives a date. Those that
    only make sense with the month first have a day after the 12th. They are moved on until
    that holds again, so that no other date gets the same pseudonym.
    """
    first, (parts, size) = F.lit(FIRST_DAY).cast("date"), DAY_PARTS

    def moved(day: Column) -> Column:
        made = feistel(F.floor(day / size), day % size, F.lit(parts), F.lit(size), key, "date")
        return let(made, lambda pair: (pair["l"] * size + pair["r"]).cast("int"))

    def walked(day: Column) -> Column:
        early = lambda day: F.dayofmonth(F.date_add(first, day)) <= MONTHS
        return F.reduce(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), moved(day), lambda day, _: F.when(early(day), moved(day)).otherwise(day))

    result = found
    for pattern, move in (("MM/dd/yyyy", walked), ("dd.MM.yyyy", moved), ("dd/MM/yyyy", moved), ("yyyy-MM-dd", moved)):
        day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), first)
        result = F.when(day.between(0, parts * size - 1), F.date_format(F.date_add(first, let(day, move)), pattern)).otherwise(result)
    return result


def _email(found: Column, key: str) -> Column:
    """Name and domain become keyed codes; the top-level domain stays."""
    code = lambda value, kind, size: F.substring(F.sha2(F.concat(F.lit(f"{key}/{kind}/"), F.lower(value)), 256), 1, size)
    domain = F.substring_index(found, "@", -1)
    return F.concat(F.lit("u"), code(found, "name", 16), F.lit("@d"), code(domain, "domain", 8), F.lit("."), F.substring_index(domain, ".", -1))


def _secret(found: Column, key: str) -> Column:
    made = F.substring(F.sha2(F.concat(F.lit(f"{key}/secret/"), F.lower(found)), 256), F.lit(1), F.length(found))
    return F.when(found == F.upper(found), F.upper(made)).otherwise(made)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``."""
    is_like = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(is_like(f"{PHONE}|{NATIONAL_PHONE}"), _phone(found, key))
        .when(is_like(TAX_NUMBER), _laid_out(permuted_digits(F.regexp_replace(found, "-", ""), key, "tax"), found))
        .when(is_like(DATE), _date(found, key))
        .when(is_like(ADDRESS), _address(found, key))
        .when(_is_number(found), found)
        .when(is_like(CARD), _card(found, key))
        .otherwise(_secret(found, key))
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in its texts replaced by pseudonyms.

    Covers e-mail addresses, phone, tax and card numbers, dates, IPv4 addresses and
    long hexadecimal secrets. A run of digits counts as a card number only if its
    check digit is right; others stay. ``count_col`` names an added column with the
    number of values found, impossible dates included, which stay. Null and empty texts stay as they are, other
    columns and repeated rows pass through. Rows are handled alone, without a shuffle.
    """
    marked = F.regexp_replace(F.replace(F.col(f"`{text_col}`"), F.lit(MARK), F.lit(MARK * 2)), PERSONAL, f"{MARK}$0{MARK}")
    pieces = "".join(docs.columns) + "_"  # longer than any other column's name
    taken_apart = docs.withColumn(pieces, F.split(marked, MARK, -1))

    def written(piece: Column, at: Column) -> Column:
        return F.when(at % 2 == 0, piece).when(piece == "", MARK).otherwise(F.coalesce(pseudonym(piece, key), F.lit("")))

    if count_col:
        matches = F.filter(F.col(f"`{pieces}`"), lambda piece, at: (at % 2 == 1) & (piece != "") & ~_is_number(piece))
        taken_apart = taken_apart.withColumn(count_col, F.greatest(F.size(matches), F.lit(0)))
    return taken_apart.withColumn(text_col, F.array_join(F.transform(F.col(f"`{pieces}`"), written), "")).drop(pieces)
