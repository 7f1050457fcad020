"""Calendar and time-of-day columns derived from a zone-less incident time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-hour bands of the day, half-open, indexed by floor(hour / 4).
# The last band is labelled "20-00", not "20-24".
BAND_LABELS = ["0-4", "4-8", "8-12", "12-16", "16-20", "20-00"]

# Full English month names, January first; fixed so no locale setting can change them.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: Column | str) -> Column:
    """Wall-clock hour 0..23 of a TIMESTAMP_NTZ (no time zone is applied)."""
    return F.hour(_col(ts)).cast("int")


def band_start(hour: Column | str, band_hours: int = 4) -> Column:
    """First hour of the band holding ``hour``: 0, 4, 8, 12, 16 or 20 by default."""
    h = _col(hour)
    return (F.floor(h / F.lit(band_hours)) * F.lit(band_hours)).cast("int")


def band_label(hour: Column | str) -> Column:
    """Label of the four-hour band of ``hour``; 'ERROR' outside 0..23, NULL for NULL."""
    h = _col(hour)
    labels = F.array(*[F.lit(x) for x in BAND_LABELS])
    idx = (F.floor(h / F.lit(4)) + F.lit(1)).cast("int")
    return F.when(h.isNull(), F.lit(None).cast("string")).when(
        h.between(0, 23), F.element_at(labels, idx)
    ).otherwise(F.lit("ERROR"))


def month_of(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("int")


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("int")


def month_name(month: Column | str) -> Column:
    """Full English month name for 1..12, NULL otherwise."""
    m = _col(month)
    names = F.array(*[F.lit(x) for x in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m.cast("int")))


def iso_weekday(ts: Column | str) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("int")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp, as written."""
    return F.to_date(_col(ts))


def week_of(ts: Column | str) -> Column:
    """The Monday of the calendar week of a zone-less timestamp."""
    day = F.to_date(_col(ts))
    return F.date_sub(day, F.weekday(day))


def clock_micros(ts: Column | str) -> Column:
    """Microseconds of a zone-less timestamp since 1970 by its written clock, for exact differences."""
    ts = _col(ts)
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
