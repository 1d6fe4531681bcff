"""Column expressions for delimited text lines.

Everything here builds Spark ``Column`` objects, so parsing stays inside the
JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a field: every code point at or below U+0020
# (space, tab, CR, NUL, ...).  U+00A0 and U+FEFF are not among them.
_LOW = r"[\x00-\x20]"

# A finite decimal number: optional sign, digits, optional fraction, optional
# exponent.  No NaN / Infinity, no hex, no type suffix.
NUMBER_CORE = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# One field holding a decimal number, optional low characters around it.
NUMBER_TEXT = rf"{_LOW}*{NUMBER_CORE}{_LOW}*"
NUMBER_FIELD = rf"^{NUMBER_TEXT}\z"

# A whole comma-separated line whose fields are all numbers, trailing empty
# fields allowed.  The possessive loop never backtracks into finished fields,
# so long lines are matched in linear time without deep recursion.
ALL_NUMBER_LINE = rf"^{NUMBER_TEXT}(?:,{NUMBER_TEXT})*+,*\z"



def scoring_line_pattern(k: int = 3) -> str:
    """A scoring line: field 1 number or blank, then at least ``k`` number fields."""
    return rf"^(?:{NUMBER_TEXT}|{_LOW}*)(?:,{NUMBER_TEXT}){{{k},}}+,*\z"


SCORING_LINE = scoring_line_pattern(3)

# A line whose non-empty comma-separated tokens are all numbers, at least one:
# empty tokens are just extra commas anywhere.
ALL_NUMBER_TOKENS = rf"^,*{NUMBER_TEXT}(?:,+{NUMBER_TEXT})*+,*\z"

# A value with no character above U+0020.
BLANK_TEXT = rf"^{_LOW}*\z"

# An integer literal: optional sign then digits, nothing else.
INT_LITERAL = r"^[+-]?[0-9]+\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep(value: Column | str, sep: str) -> Column:
    """Split on a literal delimiter keeping every field, trailing empties too."""
    return F.split(col_of(value), re.escape(sep), -1)


def split_fields(value: Column | str, sep: str = ",") -> Column:
    """Split on ``sep``; interior empty fields stay, trailing ones are dropped.

    ``'1,,2,'`` gives ``['1', '', '2']`` and ``',,'`` gives ``[]``.
    """
    stripped = F.regexp_replace(col_of(value), re.escape(sep) + r"+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def strip_quotes(c: Column | str) -> Column:
    """Remove every double-quote character, not only enclosing ones."""
    return F.regexp_replace(col_of(c), '"', "")


def is_blank(c: Column | str) -> Column:
    """True when the text has no character above U+0020."""
    return col_of(c).rlike(BLANK_TEXT)


def is_number(c: Column | str) -> Column:
    """True when the field is a finite decimal, low characters around it allowed."""
    return col_of(c).rlike(NUMBER_FIELD)


def all_numbers(fields: Column | str) -> Column:
    """True when the array is non-empty and every element is a number."""
    arr = col_of(fields)
    return (F.size(arr) > 0) & F.forall(arr, is_number)


def all_number_line(value: Column | str) -> Column:
    """True when a comma-separated line has a field and every field is a number.

    Equivalent to :func:`all_numbers` over :func:`split_fields`, in one regex.
    """
    return col_of(value).rlike(ALL_NUMBER_LINE)


def all_number_tokens(value: Column | str) -> Column:
    """True when the line has a non-empty token and every non-empty token is a number.

    Equivalent to :func:`all_numbers` over :func:`tokenize`, in one regex
    (lower-casing cannot make or break a number).
    """
    return col_of(value).rlike(ALL_NUMBER_TOKENS)


def scoring_line(value: Column | str, k: int = 3) -> Column:
    """True when field 1 is blank or a number and fields 2.. (``k`` or more) are numbers."""
    return col_of(value).rlike(scoring_line_pattern(k))


def first_field(value: Column | str, sep: str = ",") -> Column:
    """The text before the first delimiter (the whole value when there is none)."""
    return F.substring_index(col_of(value), sep, 1)


def leading_fields(value: Column | str, k: int, sep: str = ",") -> Column:
    """Fields 2 to ``k + 1`` after dropping trailing empty fields.

    Splits with a limit, so a long line is not cut into all its fields.
    """
    stripped = F.regexp_replace(col_of(value), re.escape(sep) + r"+\z", "")
    return F.slice(F.split(stripped, re.escape(sep), k + 2), 2, k)


def is_int_literal(c: Column | str) -> Column:
    """True for an optional sign then digits whose value fits a 32-bit INT."""
    c = col_of(c)
    return c.rlike(INT_LITERAL) & c.try_cast("int").isNotNull()


def float_fits_int(f: Column) -> Column:
    """True when truncating the float toward zero gives a value inside INT."""
    return (f >= F.lit(float(INT_MIN))) & (f < F.lit(float(INT_MAX) + 1.0))


def tokenize(value: Column | str, sep: str = ",") -> Column:
    """Lower-case, split on ``sep`` and drop every empty token."""
    return F.array_remove(F.split(F.lower(col_of(value)), re.escape(sep), -1), "")
