"""The typed export snapshot (``incident_reports``) as canonical incident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import (
    both_finite,
    date_parts,
    decimal_value,
    non_empty,
    parse_flag,
    timestamp_from_parts,
)


def to_canonical(
    df: DataFrame,
    id_col: str = "id",
    date_col: str = "date_text",
    category_col: str = "primary_type",
    flag_col: str = "arrest",
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    updated_col: str = "updated_on",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map export text fields to the canonical incident columns (plus ``keep`` columns).

    Two projections: the first runs every regular expression once per value,
    the second derives the typed fields from those results, so no text is
    matched twice.
    """
    staged = df.select(
        *[F.col(c) for c in keep],
        F.col(id_col).cast("bigint").alias("incident_id"),
        date_parts(date_col).alias("_occurred"),
        non_empty(category_col).alias("category"),
        parse_flag(flag_col).alias("solved"),
        decimal_value(lat_col).alias("_lat"),
        decimal_value(lon_col).alias("_lon"),
        date_parts(updated_col).alias("_updated"),
    )
    lat, lon = both_finite(F.col("_lat"), F.col("_lon"))
    return staged.select(
        *[F.col(c) for c in keep],
        "incident_id",
        timestamp_from_parts("_occurred").alias("occurred_at"),
        "category",
        "solved",
        lat.alias("lat"),
        lon.alias("lon"),
        timestamp_from_parts("_updated").alias("updated_at"),
    )


def parse_report_snapshot(reports: DataFrame) -> DataFrame:
    """One canonical row per snapshot row, versions and repeats kept.

    Bad fields become NULL; nothing fails the job. Coordinates are kept only
    when both halves are finite numbers ('41.70' reads as 41.7).
    """
    return to_canonical(reports)
