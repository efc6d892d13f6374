"""Column expressions for headings, numberings and templates. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Latin letters that make up the Roman numerals the numbering rules recognise.
ROMAN_LETTERS = "ivxlc"

# Placeholders filled in document-name templates and search phrases.
NUMBER_PLACEHOLDER = "%NUMBER%"
LONGNAME_PLACEHOLDER = "%LONGNAME%"
SHORTNAME_PLACEHOLDER = "%SHORTNAME%"


def col_(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str, upper: bool = False) -> Column:
    """Case-folded join key."""
    return F.upper(col_(c)) if upper else F.lower(col_(c))


def has_roman_letter(c: Column | str) -> Column:
    """True when the lower-cased text contains a Latin i, v, x, l or c."""
    return F.lower(col_(c)).rlike(f"[{ROMAN_LETTERS}]")


def is_mixed_numbering(c: Column | str) -> Column:
    """A numbering such as ``V.5``: has a digit 0-9 and a Roman letter in either case.

    Null for a null numbering; callers treat that as not mixed.
    """
    c = col_(c)
    return c.rlike("[0-9]") & has_roman_letter(c)


def roman_symbol(c: Column | str) -> Column:
    """Lower-cased numbering with everything except i, v, x, l and c removed."""
    return F.regexp_replace(F.lower(col_(c)), f"[^{ROMAN_LETTERS}]", "")


def rewrite_mixed(c: Column | str, symbol: Column | str, arabic: Column | str) -> Column:
    """Replace the Roman symbol by its number in the lower-cased numbering.

    Without a listed value the numbering is returned unchanged (case kept).
    """
    c, symbol, arabic = col_(c), col_(symbol), col_(arabic)
    return F.when(arabic.isNotNull(), F.replace(F.lower(c), symbol, arabic.cast("string"))).otherwise(c)


def first_letter_upper(c: Column | str) -> Column:
    """Upper-case the first character and leave the rest as written (unlike ``initcap``)."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def fill(template: Column | str, placeholder: str, value: Column | str) -> Column:
    """Replace every ``placeholder`` literally; a null value counts as empty text."""
    return F.replace(col_(template), F.lit(placeholder), F.coalesce(col_(value), F.lit("")))


def render_doc_name(template: Column | str, number: Column | str, long_name: Column | str) -> Column:
    """Display name: number first, then the capitalised long name. Other placeholders stay."""
    named = fill(template, NUMBER_PLACEHOLDER, number)
    return fill(named, LONGNAME_PLACEHOLDER, first_letter_upper(long_name))


def render_search_request(
    phrase: Column | str, number: Column | str, long_name: Column | str, short_name: Column | str
) -> Column:
    """Search phrase: number, then the long name as stored, then the short name."""
    text = fill(phrase, NUMBER_PLACEHOLDER, number)
    text = fill(text, LONGNAME_PLACEHOLDER, long_name)
    return fill(text, SHORTNAME_PLACEHOLDER, short_name)


def count_char(text: Column | str, char: str) -> Column:
    """Number of occurrences of one character."""
    text = col_(text)
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def dot_penalty(weight: Column | str, text: Column | str) -> Column:
    """Weight lowered by one per '.' in the phrase; no floor, so it may go negative."""
    return col_(weight) - count_char(text, ".").cast("long")


def content_id(*cols: Column | str) -> Column:
    """Deterministic id of a row's values: SHA-256 of a length-prefixed encoding.

    Each value is written as ``<length>:<text>`` (``~`` for null) and the pieces are
    joined by ``|``; the length prefix makes the encoding, and so the id, unique per
    combination of values.
    """
    pieces = []
    for c in cols:
        text = col_(c).cast("string")
        pieces.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.sha2(F.concat_ws("|", *pieces), 256)
