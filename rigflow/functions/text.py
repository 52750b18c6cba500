"""Text helpers for well-log lines, CSV cells and retail fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming lines and names:
# space, tab, line feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# A decimal or exponent number: optional sign, digits with an optional point
# (or a point and digits), optional exponent. Words such as NaN or Infinity and
# Java suffixes such as 1d are not numbers here, although a bare cast accepts them.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An optional sign followed by digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# An ISO-8601 date and time (``T`` or a space between them), optional seconds and
# fraction, optional zone (``Z`` or an offset). A bare date or year is not an instant.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim spaces, tabs and line breaks at both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_commas(c) -> Column:
    """Split at every comma with no quoting; empty and trailing pieces are kept."""
    return F.split(_col(c), ",", -1)


def count_commas(c) -> Column:
    """Number of commas in a text, without building an array."""
    c = _col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))


def is_number(c) -> Column:
    """True when the text, trimmed, reads as a decimal or exponent number."""
    return strip_ws(c).rlike(NUMBER_PATTERN)


def to_number(c) -> Column:
    """The text as a double when it reads as a number, else null."""
    c = _col(c)
    return F.when(is_number(c), strip_ws(c).try_cast("double"))


def to_long(c) -> Column:
    """The text as a long when it holds an optionally signed integer, else null."""
    c = _col(c)
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def to_instant(c) -> Column:
    """ISO-8601 text (for example ``2025-04-01T00:00:42.124Z``) as a timestamp, or null.

    Text without a zone is read as UTC, whatever the session time zone.
    """
    t = strip_ws(c)
    # Spark's cast needs seconds; ISO-8601 allows minutes as the last unit.
    full = F.regexp_replace(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    zoned = F.when(t.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(t.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))
