"""Keys that make free-text names and descriptions comparable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Company-name key: white space runs made one space, trimmed, upper-cased.

    Case and spacing no longer matter, punctuation still does. Empty results are
    NULL, so callers drop them with the NULLs.
    """
    key = F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(key != F.lit(""), key)


def match_key(c: str | Column, empty_as_null: bool = True) -> Column:
    """Loose key: upper-cased with every character that is not a letter or digit removed.

    'D & H Canada, Inc.' gives 'DHCANADAINC'. Empty results are NULL unless
    ``empty_as_null`` is false.
    """
    key = F.regexp_replace(F.upper(_col(c)), r"[^\p{L}\p{Nd}]", "")
    return F.when(key != F.lit(""), key) if empty_as_null else key


def trimmed_or_null(c: str | Column) -> Column:
    """Text with surrounding white space removed; NULL when nothing is left."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t != F.lit(""), t)


def words(c: str | Column) -> Column:
    """Array of the maximal runs of Unicode letters in a text, upper-cased."""
    return F.filter(F.split(F.upper(_col(c)), r"[^\p{L}]+"), lambda w: w != F.lit(""))


def contains_word(c: str | Column, term: str) -> Column:
    """Whether the upper-cased text holds ``term`` as a whole word.

    The characters next to the match must be absent or neither letters nor digits.
    """
    import re
    pattern = r"(?<![\p{L}\p{Nd}])" + re.escape(term.upper()) + r"(?![\p{L}\p{Nd}])"
    return F.upper(_col(c)).rlike(pattern)


def digits_only(c: str | Column) -> Column:
    """The text with every non-digit removed."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def hs_chapter(c: str | Column) -> Column:
    """HS chapter of a harmonized code: the first two digits when six or more digits remain.

    Dots, spaces and other marks are dropped first; shorter codes and NULL give NULL.
    """
    d = digits_only(c)
    return F.when(F.length(d) >= 6, F.substring(d, 1, 2))
