"""The incident analyses, as DataFrame -> DataFrame functions.

Inputs are canonical incident rows (``incident_id, occurred_at, category,
solved, lat, lon, updated_at``), normally the current version of every record
(:func:`current_incidents`). Each analysis drops only the rows that lack a
field it needs and never fails on bad values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import temporal as tf
from blotter.functions.parsing import has_micro_degrees, micro_degrees
from blotter.operators.ranking import count_by, rank_within, sort_by_count, top_k
from blotter.operators.versions import latest_per_key
from blotter.sources.snapshot import to_canonical
from blotter.sources.tables import CANONICAL_COLUMNS


def current_incidents(parsed: DataFrame, fields: Sequence[str] = CANONICAL_COLUMNS[1:]) -> DataFrame:
    """One row per ``incident_id``: its latest version (NULL ``updated_at`` ranks lowest).

    Only ``fields`` are parsed and carried through the shuffle. They also make
    the pick deterministic when two versions share a time.
    """
    return latest_per_key(parsed, ["incident_id"], ["updated_at"], ["incident_id", *fields])


def current_reports(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The current raw snapshot row of every record, reduced to ``columns``.

    Picks the same version as :func:`current_incidents` and carries only the
    raw columns asked for through the shuffle.
    """
    extra = [c for c in columns if c not in CANONICAL_COLUMNS]
    rows = to_canonical(reports, keep=tuple(extra))
    return latest_per_key(rows, ["incident_id"], ["updated_at"], columns)


def _with_band(df: DataFrame) -> DataFrame:
    hour = tf.hour_of("occurred_at")
    return df.where(F.col("occurred_at").isNotNull()).withColumn("band_start", tf.band_start(hour))


def _add_band_label(df: DataFrame) -> DataFrame:
    cols = df.columns
    i = cols.index("band_start") + 1
    return df.select(*cols[:i], tf.band_label("band_start").alias("band"), *cols[i:])


def _solved_counts():
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("solved")).alias("solved_n"),
        F.count_if(~F.col("solved")).alias("unsolved_n"),
    ]


def _with_share(df: DataFrame) -> DataFrame:
    decided = F.col("solved_n") + F.col("unsolved_n")
    return df.withColumn(
        "solved_share", F.when(decided > 0, F.col("solved_n") / decided.cast("double"))
    )


# Q1 -------------------------------------------------------------------------

def category_ranking(current: DataFrame) -> DataFrame:
    """Incidents per exact category text (no trimming or case folding), largest first."""
    counts = count_by(current.where(F.col("category").isNotNull()), "category")
    return sort_by_count(counts, "category")


# Q2 -------------------------------------------------------------------------

def time_band_counts(current: DataFrame) -> DataFrame:
    """Incidents per four-hour band of the day, all days pooled, ordered by band start."""
    counts = count_by(_with_band(current), "band_start")
    return _add_band_label(counts).orderBy("band_start")


def hourly_counts(current: DataFrame) -> DataFrame:
    """Incidents per wall-clock hour of the day, ordered by hour."""
    rows = current.where(F.col("occurred_at").isNotNull()).select(tf.hour_of("occurred_at").alias("hour"))
    return count_by(rows, "hour").orderBy("hour")


def time_band_counts_by_category(current: DataFrame) -> DataFrame:
    """Incidents per (category, band); empty combinations absent."""
    rows = _with_band(current.where(F.col("category").isNotNull()))
    return _add_band_label(count_by(rows, ["category", "band_start"]))


def solved_share_by_time_band(current: DataFrame) -> DataFrame:
    """Per band: incidents, solved, unsolved and the solved share (NULL flags count in n only)."""
    agg = _with_band(current).groupBy("band_start").agg(*_solved_counts())
    return _with_share(_add_band_label(agg)).orderBy("band_start")


def weekday_hour_counts(current: DataFrame) -> DataFrame:
    """Incidents per (weekday 1=Monday..7=Sunday, hour)."""
    rows = current.where(F.col("occurred_at").isNotNull()).select(
        tf.iso_weekday("occurred_at").alias("weekday"), tf.hour_of("occurred_at").alias("hour")
    )
    return count_by(rows, ["weekday", "hour"])


# Q4 -------------------------------------------------------------------------

def outcomes_by_location(current: DataFrame) -> DataFrame:
    """Incidents per (solved, lat, lon), coordinates compared as numbers; unordered.

    One coordinate pair may hold a large share of all rows; the partial
    aggregate folds it inside each task before the shuffle.
    """
    rows = current.where(F.col("solved").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return count_by(rows, ["solved", "lat", "lon"])


def location_hotspots(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact positions with the most incidents, with their solved count."""
    agg = (
        current.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("solved")).alias("solved_n"))
    )
    return agg.orderBy(F.col("n").desc(), F.col("lat").asc(), F.col("lon").asc()).limit(k)


def grid_cell_counts(current: DataFrame, cell_micro_degrees: int = 10000) -> DataFrame:
    """Incidents per square grid cell (a hundredth of a degree by default), for heat maps."""
    rows = current.where(has_micro_degrees("lat", "lon")).select(
        F.floor(micro_degrees("lat") / F.lit(cell_micro_degrees)).cast("bigint").alias("cell_row"),
        F.floor(micro_degrees("lon") / F.lit(cell_micro_degrees)).cast("bigint").alias("cell_col"),
        "solved",
    )
    return rows.groupBy("cell_row", "cell_col").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("solved")).alias("solved_n")
    )


def solved_share_by_category(current: DataFrame) -> DataFrame:
    """Per category: incidents, solved, unsolved and the solved share; largest first."""
    agg = current.where(F.col("category").isNotNull()).groupBy("category").agg(*_solved_counts())
    return _with_share(agg).orderBy(F.col("n").desc(), F.col("category").asc())


# Q5 -------------------------------------------------------------------------

def _month_counts(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("occurred_at").isNotNull()).select(tf.month_of("occurred_at").alias("month"))
    return count_by(rows, "month")


def top_months(current: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` calendar months (all years pooled) with the most incidents, named in English."""
    best = top_k(_month_counts(current), "month", top)
    return best.select("month", tf.month_name("month").alias("month_name"), "n").orderBy(
        F.col("n").desc(), F.col("month").asc()
    )


def monthly_counts(current: DataFrame) -> DataFrame:
    """Incidents per (year, month), as a time series."""
    rows = current.where(F.col("occurred_at").isNotNull()).select(
        tf.year_of("occurred_at").alias("year"), tf.month_of("occurred_at").alias("month")
    )
    return count_by(rows, ["year", "month"]).orderBy("year", "month")


def daily_counts(current: DataFrame) -> DataFrame:
    """Incidents per calendar day of the zone-less incident time."""
    rows = current.where(F.col("occurred_at").isNotNull()).select(tf.day_of("occurred_at").alias("day"))
    return count_by(rows, "day").orderBy("day")


def top_months_by_year(current: DataFrame, top: int = 3) -> DataFrame:
    """For every year, its ``top`` months by incidents, ranked 1.. (ties to the lower month).

    The ranking runs on the (year, month) counts, at most twelve rows per year.
    """
    counts = monthly_counts(current)
    ranked = rank_within(counts, ["year"], [F.col("n").desc(), F.col("month").asc()])
    return ranked.where(F.col("rank") <= top).select(
        "year", "rank", "month", tf.month_name("month").alias("month_name"), "n"
    )


def category_ranking_by_year(current: DataFrame) -> DataFrame:
    """Categories ranked within each year of occurrence; ranks are distinct per year."""
    rows = current.where(F.col("category").isNotNull() & F.col("occurred_at").isNotNull()).select(
        tf.year_of("occurred_at").alias("year"), "category"
    )
    counts = count_by(rows, ["year", "category"])
    return rank_within(counts, ["year"], [F.col("n").desc(), F.col("category").asc()]).select(
        "year", "category", "n", "rank"
    )


# Per-incident columns -------------------------------------------------------

def with_hour(parsed: DataFrame) -> DataFrame:
    return parsed.select("incident_id", "occurred_at", tf.hour_of("occurred_at").alias("hour"))


def with_time_band(parsed: DataFrame) -> DataFrame:
    hour = tf.hour_of("occurred_at")
    return parsed.select("incident_id", hour.alias("hour"), tf.band_label(hour).alias("band"))


def with_month(parsed: DataFrame) -> DataFrame:
    return parsed.select("incident_id", "occurred_at", tf.month_of("occurred_at").alias("month"))


def with_month_name(parsed: DataFrame) -> DataFrame:
    month = tf.month_of("occurred_at")
    return parsed.select("incident_id", month.alias("month"), tf.month_name(month).alias("month_name"))


# Zone breakdowns ------------------------------------------------------------

def with_zone(current: DataFrame, model) -> DataFrame:
    """Located incidents with the ``zone_id`` of their nearest centre (micro-degree rule)."""
    located = current.where(has_micro_degrees("lat", "lon"))
    x = micro_degrees("lat").cast("double")
    y = micro_degrees("lon").cast("double")
    if not model.centres:
        return located.withColumn("zone_id", F.lit(None).cast("int")).limit(0)
    return model.assign(located, x, y)


def zone_counts_by_time_band(current: DataFrame, model) -> DataFrame:
    """Incidents per (zone, band); incidents without a position or a time are left out."""
    rows = _with_band(with_zone(current, model))
    return _add_band_label(count_by(rows, ["zone_id", "band_start"]))


def outcomes_by_zone(current: DataFrame, model) -> DataFrame:
    """Per zone: incidents, solved, unsolved and the solved share."""
    agg = with_zone(current, model).groupBy("zone_id").agg(*_solved_counts())
    return _with_share(agg)


def zone_category_mix(current: DataFrame, model) -> DataFrame:
    """Categories ranked within each zone, with their share of the zone's categorised incidents.

    The window runs on (zone, category) counts: k zones times the number of
    categories, never on raw rows.
    """
    from pyspark.sql import Window

    rows = with_zone(current.where(F.col("category").isNotNull()), model)
    counts = count_by(rows, ["zone_id", "category"])
    total = F.sum("n").over(Window.partitionBy("zone_id"))
    shared = counts.withColumn("share", F.col("n") / total.cast("double"))
    return rank_within(shared, ["zone_id"], [F.col("n").desc(), F.col("category").asc()]).select(
        "zone_id", "category", "n", "share", "rank"
    )


def repeat_locations(current: DataFrame, min_years: int = 3) -> DataFrame:
    """Exact positions with incidents in at least ``min_years`` distinct calendar years.

    A persistent hot spot, as opposed to a one-year cluster. Two grouped
    aggregates (position and year, then position) instead of a distinct
    count, so a very busy position is still combined inside each task.
    Incidents without a time or a position are left out. Ordered by years,
    then incidents, descending.
    """
    per_year = (
        current.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("occurred_at").isNotNull())
        .groupBy("lat", "lon", tf.year_of("occurred_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spots = per_year.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("n").cast("bigint").alias("n"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return spots.where(F.col("years") >= min_years).orderBy(
        F.col("years").desc(), F.col("n").desc(), F.col("lat").asc(), F.col("lon").asc()
    )


def zone_monthly_trend(current: DataFrame, model) -> DataFrame:
    """Incidents per zone and calendar month, with the change from the previous calendar month.

    ``change`` is n minus the zone's count in the month before (0 when that
    month had none), and NULL for the zone's first month with incidents.
    Months without incidents are absent. The window runs on the (zone,
    month) counts, k zones times the number of months, never on raw rows.
    """
    from pyspark.sql import Window

    rows = with_zone(current.where(F.col("occurred_at").isNotNull()), model).select(
        "zone_id", tf.year_of("occurred_at").alias("year"), tf.month_of("occurred_at").alias("month")
    )
    counts = count_by(rows, ["zone_id", "year", "month"]).withColumn(
        "_ym", F.col("year") * F.lit(12) + F.col("month") - F.lit(1)
    )
    w = Window.partitionBy("zone_id").orderBy("_ym")
    prev_ym, prev_n = F.lag("_ym").over(w), F.lag("n").over(w)
    change = (
        F.when(prev_ym.isNull(), F.lit(None).cast("bigint"))
        .when(prev_ym == F.col("_ym") - F.lit(1), F.col("n") - prev_n)
        .otherwise(F.col("n"))
    )
    return counts.select("zone_id", "year", "month", "n", change.alias("change"))
