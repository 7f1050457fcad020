"""Column expressions that turn export text into typed values.

Every function here returns a Column and never fails a job: text that does not
read cleanly becomes NULL. All of them are built from Spark's own functions so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's time format: month/day/year, 12-hour clock, seconds and AM/PM,
# e.g. "04/09/2021 03:15:00 PM". Groups: month, day, year, hour, minute,
# second, AM/PM marker. "\z" is the very end: "$" would also match before a line end.
WALL_CLOCK_PATTERN = (
    r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])\z"
)

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def date_parts(text: Column | str) -> Column:
    """The seven fields of ``M/d/yyyy h:mm:ss a`` text as an array, or NULL when it does not match.

    One regex test and one split per value; :func:`timestamp_from_parts` turns
    the array into a timestamp.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.coalesce(text.rlike(WALL_CLOCK_PATTERN), F.lit(False)), F.split(text, "[/ :]"))


def timestamp_from_parts(parts: Column | str) -> Column:
    """A zone-less timestamp from :func:`date_parts`; NULL for impossible dates or hours."""
    parts = F.col(parts) if isinstance(parts, str) else parts

    def part(i: int) -> Column:
        return F.element_at(parts, i).try_cast("int")

    hour12 = part(4)
    is_pm = F.upper(F.element_at(parts, 7)) == F.lit("PM")
    hour24 = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(is_pm, 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), hour24, part(5), part(6))
    return F.when(hour12.between(1, 12), ts)


def parse_wall_clock(text: Column | str) -> Column:
    """Read ``M/d/yyyy h:mm:ss a`` text as a zone-less timestamp.

    The hour is kept exactly as written (12 AM is 0, 12 PM is 12), so a time
    inside a daylight-saving gap keeps its hour whatever the session time
    zone. Impossible dates (02/30), hours outside 1..12, ISO text, a line end
    after the marker, empty text and NULL all give NULL.
    """
    return timestamp_from_parts(date_parts(text))


def parse_flag(text: Column | str) -> Column:
    """``'true'`` -> true, ``'false'`` -> false, anything else (case included) -> NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == F.lit("true"), F.lit(True)).when(text == F.lit("false"), F.lit(False))


def decimal_value(text: Column | str) -> Column:
    """The number in decimal text (surrounding spaces ignored), or NULL; may still be huge.

    Only plain decimal notation is read, so words such as 'NaN' or 'Infinity'
    give NULL; pair it with :func:`finite` to drop overflowing values.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")


def parse_decimal(text: Column | str) -> Column:
    """Read a decimal number, surrounding spaces ignored; non-finite or non-numeric text is NULL."""
    value = decimal_value(text)
    return F.when(finite(value), value)


def finite(value: Column) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def non_empty(text: Column | str) -> Column:
    """The text itself, or NULL when it is NULL or the empty string (no trimming)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != F.lit(""), text)


def both_finite(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Keep a coordinate pair only when both halves are finite; otherwise both are NULL.

    ``+ 0.0`` folds a negative zero into zero so positions compare as numbers.
    """
    ok = finite(lat) & finite(lon)
    return F.when(ok, lat + F.lit(0.0)), F.when(ok, lon + F.lit(0.0))


def has_micro_degrees(lat: str, lon: str) -> Column:
    """True for positions whose micro-degrees fit in 64 bits; a typing error may be far beyond."""
    return (F.abs(F.col(lat)) < F.lit(9e12)) & (F.abs(F.col(lon)) < F.lit(9e12))


def micro_degrees(deg: Column | str) -> Column:
    """Integer micro-degrees, ``round(deg * 1e6)`` with halves away from zero; NULL beyond 64 bits."""
    deg = F.col(deg) if isinstance(deg, str) else deg
    return F.round(deg * F.lit(1e6)).try_cast("bigint")
