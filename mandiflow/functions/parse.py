"""Parsing of raw text into typed values.

ANSI mode makes a bad ``cast`` fail the job, and a plain cast also accepts
tokens such as ``NaN`` or ``Infinity``.  Each parser therefore checks the
text shape with a regular expression first and only then casts, so every
unparsable token becomes NULL instead of an error or a non-finite number.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mandiflow.functions.text import strip_ws

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  No thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and ASCII digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# Date layouts accepted by the main cleaner, tried in this order (day first).
CLEAN_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "d-M-yyyy")
# Date layouts of the strict cleaner: ISO, then month first.
STRICT_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(col: Column | str, trim: bool = True) -> Column:
    """Trimmed text to DOUBLE when it is a finite decimal number, else NULL."""
    s = strip_ws(_col(col)) if trim else _col(col)
    value = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_whole(col: Column | str, dtype: str = "int", trim: bool = True) -> Column:
    """Trimmed text to an integer type when it is a whole number, else NULL."""
    s = strip_ws(_col(col)) if trim else _col(col)
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast(dtype))


def date_shape(fmt: str) -> str:
    """Regular expression for the text shape of a ``yyyy``/``M``/``d`` layout."""
    out = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        j = i
        while j < len(fmt) and fmt[j] == ch:
            j += 1
        run = j - i
        if ch == "y":
            out.append("[0-9]{%d}" % run)
        elif ch in "Md":
            out.append("[0-9]{1,2}" if run == 1 else "[0-9]{%d}" % run)
        else:
            out.append(re.escape(fmt[i:j]))
        i = j
    return "^" + "".join(out) + "$"


def parse_date(col: Column | str, formats: Sequence[str] = CLEAN_DATE_FORMATS,
               trim: bool = True) -> Column:
    """First layout that yields a real calendar date, else NULL.

    Each layout is tried only on text of its shape, so the common case costs
    one pattern match and one parse rather than a failed parse per layout.
    """
    s = strip_ws(_col(col)) if trim else _col(col)
    attempts = [F.when(s.rlike(date_shape(fmt)), F.try_to_date(s, fmt)) for fmt in formats]
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)
