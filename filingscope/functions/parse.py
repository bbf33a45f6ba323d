"""Column parsers for the loosely typed text the filings service sends.

Each returns a Column expression (JVM-side, inside whole-stage codegen), so a
parser costs nothing beyond the projection it sits in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written posting time: date, 'T' or space, clock, optional fraction, optional zone.
# The zone is dropped, never applied: the stored value is the written wall clock.
WALL_CLOCK_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Optional minus, then ASCII digits: the only accepted shape of an integer id.
INTEGER_ID_PATTERN = r"^-?[0-9]+\z"

# Plain decimal text, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def wall_clock(text: Column) -> Column:
    """Text time to ``timestamp_ntz`` keeping the written date and clock.

    The fraction is kept to microseconds; a trailing 'Z' or offset is dropped.
    NULL or any other shape gives NULL.
    """
    date = F.regexp_extract(text, WALL_CLOCK_PATTERN, 1)
    clock = F.regexp_extract(text, WALL_CLOCK_PATTERN, 2)
    fraction = F.substring(F.regexp_extract(text, WALL_CLOCK_PATTERN, 3), 1, 7)
    joined = F.concat(date, F.lit(" "), clock, fraction)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), joined.try_cast("timestamp_ntz"))


def is_wall_clock(text: Column) -> Column:
    """True when the text has the accepted posting-time shape (NULL gives False)."""
    return F.coalesce(text.rlike(WALL_CLOCK_PATTERN), F.lit(False))


def integer_id(text: Column) -> Column:
    """Trimmed text to bigint when it is an optional '-' and ASCII digits in range, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_ID_PATTERN), t.try_cast("bigint"))


def number(text: Column) -> Column:
    """Trimmed numeric text to double; empty or non-numeric gives NULL."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def amount_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed numeric text to an exact decimal rounded to cents; otherwise NULL."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to a date; anything else (or an impossible date) gives NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """True for NULL or text made only of white space."""
    return text.isNull() | ~text.rlike(r"\S")


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with a fraction only when it is non-zero."""
    return ts.cast("string")
