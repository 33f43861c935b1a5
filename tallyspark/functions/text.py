"""Null-aware text tests.

Three null logics meet in these checks: SQL comparisons drop nulls, document
filters keep them, and "present" text means not null and not blank. Each
helper states which one it implements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (separators, ASCII space and controls, NEL), for trimming free text.
UNICODE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col(c), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


NOT_SPACE = r"[^\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def present(c: str | Column) -> Column:
    """True when the text is not null and not empty after trimming (never null).

    Tested as "contains a character that is not white space", which stops at
    the first such character instead of rewriting the whole text.
    """
    return F.coalesce(col(c).rlike(NOT_SPACE), F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    """Null for null or white-space-only text, else the text unchanged."""
    return F.when(present(c), col(c))


def empty_to_null(c: str | Column) -> Column:
    """Null for the empty string, else the value unchanged."""
    return F.when(col(c) != "", col(c))


def is_true(c: str | Column) -> Column:
    """A boolean test in which null fails."""
    return F.coalesce(col(c), F.lit(False))


def is_false(c: str | Column) -> Column:
    """True only for an explicit false; null is not false."""
    return F.coalesce(~col(c), F.lit(False))


def not_in_keep_null(c: str | Column, values) -> Column:
    """Document-store ``$nin``: null passes."""
    return col(c).isNull() | ~col(c).isin(list(values))


def eq_folded(a: str | Column, b: str | Column) -> Column:
    """Equal after trimming and ignoring case, null equal to empty (never null)."""
    fa = F.coalesce(F.lower(F.trim(col(a))), F.lit(""))
    fb = F.coalesce(F.lower(F.trim(col(b))), F.lit(""))
    return fa == fb


def null_as_empty(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def leading_letters_removed(c: str | Column) -> Column:
    """The id without its leading letter prefix (``AX0001`` -> ``0001``)."""
    return F.regexp_replace(col(c), r"^[A-Za-z]+", "")
