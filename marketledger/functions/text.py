"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return or_empty(text) != ""


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def preview(text: Column | str, length: Column | int) -> Column:
    """Truncate to ``length`` code points for logs and diagnostics, treating null as empty."""
    return F.substring(or_empty(text), 1, length)
