"""Text cleaning expressions.

Spark's one-argument ``trim`` only removes the ASCII space, so padding made
of tabs or no-break spaces survives it.  These helpers trim an explicit set
of white space characters instead: a plain character scan, much cheaper
than a regular expression, and it stays cheap when the optimizer copies the
expression into pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# Ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.trim(_col(col), F.lit(WHITE_SPACE))


def strip_padded(name: str) -> Column:
    """:func:`strip_ws` of a column of mostly unpadded text, several times faster there.

    Only the first and last characters are looked at, and text is scanned if one is white space.
    """
    ends = [F.substring(name, place, 1).isin(*WHITE_SPACE) for place in (1, -1)]
    return F.when(ends[0] | ends[1], strip_ws(name)).otherwise(F.col(name))


def blank_to_null(col: Column | str) -> Column:
    """Strip white space and turn the empty result into NULL."""
    return F.nullif(strip_ws(col), F.lit(""))


def or_unknown(col: Column | str) -> Column:
    """Category value with NULL read as the text ``Unknown``."""
    return F.coalesce(_col(col).cast("string"), F.lit("Unknown"))
