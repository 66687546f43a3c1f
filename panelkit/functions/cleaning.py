"""Lenient typing of text cells.

A raw export holds every cell as text.  Missing values arrive as tokens, and
numeric or date cells may hold junk.  These expressions turn tokens into nulls
and parse numbers and dates without ever failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells exactly equal to one of these strings are missing values (the common
# CSV missing-value tokens; matched case-sensitively and without trimming).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A decimal number: optional sign, digits, optional fraction, optional
# exponent, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# A date written exactly as yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: str | Column) -> Column:
    """True for a non-null cell that spells a missing value."""
    return _col(c).isin(MISSING_TOKENS)


def null_missing(c: str | Column) -> Column:
    """The cell, or null when it is a missing token."""
    x = _col(c)
    return F.when(~x.isin(MISSING_TOKENS), x)


def is_number_text(c: str | Column) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """First step of lenient number parsing: the text's value when it reads as a
    decimal number.  Missing tokens never match the pattern.  The value may
    still be infinite when the exponent overflows; ``finite`` removes that."""
    x = _col(c)
    return F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))


def finite(c: str | Column) -> Column:
    """The value when finite, else null (used on an already-parsed column)."""
    x = _col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def lenient_double(c: str | Column) -> Column:
    """Parse a decimal number in one expression; junk, NaN and infinities become null.

    Bulk typing uses ``parse_number`` and ``finite`` in two projections instead,
    so that the parse is evaluated once per cell.
    """
    return finite(parse_number(c))


def is_date_text(c: str | Column) -> Column:
    return _col(c).rlike(DATE_PATTERN)


def lenient_date(c: str | Column) -> Column:
    """Parse an exact yyyy-MM-dd calendar day; anything else becomes null.

    Missing tokens never match the pattern, so they become null as well.  Once
    the text has the exact shape, the built-in cast parses it and rejects
    impossible days such as 2021-02-30."""
    x = _col(c)
    return F.when(x.rlike(DATE_PATTERN), x.try_cast("date"))
