"""Text parsing expressions: trimming, comma fields, number checks, words and joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020: what a classic string trim removes (space and
# every control character below it).
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Unicode white space at either end (tabs, no-break spaces and the like).
_WHITESPACE_EDGES = r"^\p{javaWhitespace}+|\p{javaWhitespace}+$"
# A maximal run of anything that is not a Unicode letter separates words.
NON_LETTERS = r"[^\p{L}]+"
# Optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def trim_control(c: Column) -> Column:
    """Remove spaces and control characters at both ends."""
    return F.regexp_replace(c, _CONTROL_EDGES, "")


def strip_to_null(c: Column) -> Column:
    """Remove white space (tabs included) at both ends; an empty result becomes null."""
    stripped = F.regexp_replace(c, _WHITESPACE_EDGES, "")
    return F.when(stripped != "", stripped)


def comma_fields(c: Column, sep: str = ",") -> Column:
    """All fields of a delimited line, empty ones included; a blank line has one empty field."""
    return F.split(c, sep, -1)


def field(arr: Column, i: int) -> Column:
    """The ``i``-th (0-based) element, or null when the line is shorter."""
    return F.get(arr, i)


def is_int32_text(c: Column) -> Column:
    """True when ``c`` is an optional sign and digits whose value fits in 32 bits."""
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def is_int64_text(c: Column) -> Column:
    """True when ``c`` is an optional sign and digits whose value fits in 64 bits."""
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull(), F.lit(False))


def letter_words(c: Column) -> Column:
    """Array of the maximal runs of Unicode letters in ``c``; empty tokens dropped, null gives []."""
    parts = F.split(F.coalesce(c, F.lit("")), NON_LETTERS, -1)
    return F.filter(parts, lambda w: w != "")


def pipe_record(c: Column, sep: str = ",") -> Column:
    """Every field of a delimited line followed by '|' ('a,b,c' -> 'a|b|c|', '' -> '|')."""
    return F.concat(F.array_join(comma_fields(c, sep), "|"), F.lit("|"))


def delete_quotes_and_breaks(c: Column) -> Column:
    """Delete every double quote, carriage return and line feed."""
    return F.regexp_replace(c, "[\"\r\n]", "")


def named_fields(line: Column, names: list[str], sep: str = ",") -> list[Column]:
    """Quote-blind delimited parsing: delete quotes and line breaks, split, name fields by position.

    Extra fields are dropped and missing ones are null; values keep their spaces.
    """
    arr = comma_fields(delete_quotes_and_breaks(line), sep)
    return [field(arr, i).alias(n) for i, n in enumerate(names)]


def quoted_fields(line: Column, names: list[str]) -> list[Column]:
    """Comma-delimited fields where commas inside double quotes don't split; the quotes are removed.

    ``line`` holds no line feed, so line feeds can stand for the commas that split.
    """
    parts = F.transform(F.split(line, '"'), lambda s, i: F.when(i % 2 == 0, F.translate(s, ",", "\n")).otherwise(s))
    arr = F.split(F.array_join(parts, ""), "\n")
    return [field(arr, i).alias(n) for i, n in enumerate(names)]


def trailing_stamp(c: Column) -> Column:
    """Digits of the text after the last comma as a number; null when there are none."""
    digits = F.regexp_replace(F.substring_index(c, ",", -1), "[^0-9]", "")
    return F.when(digits != "", digits).try_cast("decimal(38,0)")
