"""Text expressions: white space as Python's ``str.strip`` sees it, cuts and blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code-point order:
# tab, line feed, vertical tab, form feed, carriage return, U+001C..U+001F, space,
# U+0085, no-break space, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F,
# ideographic space. U+200B (zero-width space) is not among them.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Comment bodies the feed uses for withdrawn comments, compared before stripping.
DELETION_MARKERS = ("[deleted]", "[removed]")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing WHITESPACE characters (Python ``str.strip()``)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True for null, empty, or white-space-only text."""
    c = col_(c)
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def cut(c: str | Column, n: int) -> Column:
    """The first ``n`` code points."""
    return F.substring(col_(c), 1, n)


def has_text(c: str | Column) -> Column:
    """Not null and at least one character (nothing trimmed)."""
    c = col_(c)
    return c.isNotNull() & (F.length(c) > 0)
