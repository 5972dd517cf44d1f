"""Column expressions over document text, all from Spark's built-in functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def drop_chars(text: Column, chars: str) -> Column:
    """``text`` without any of ``chars``."""
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars`` (ASCII only)."""
    return (F.octet_length(text) - F.octet_length(drop_chars(text, chars))).cast("long")


def words(text: Column) -> Column:
    """The runs of characters other than :data:`WHITESPACE`; an empty array for null."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITESPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lines(text: Column) -> Column:
    """``text`` split at line feeds; null and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Text of one byte per character takes the faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip(text: Column) -> Column:
    """``text`` without :data:`WHITESPACE` at both ends."""
    return F.btrim(text, F.lit(WHITESPACE))
