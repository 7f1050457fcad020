"""Row filters and data-quality checks on the export snapshot.

The filters are narrow, row-local ``where`` clauses: Spark pushes what it can
into the Parquet scan and keeps the rest inside one code-generated stage.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import both_finite, decimal_value, parse_flag
from blotter.sources.snapshot import to_canonical
from blotter.sources.tables import SNAPSHOT_SCHEMA

log = logging.getLogger(__name__)

EXPORT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]


def keep_non_empty(reports: DataFrame, column: str = "primary_type") -> DataFrame:
    """Rows whose ``column`` is neither NULL nor ''; nothing is trimmed or case-folded."""
    return reports.where(F.col(column) != F.lit("")).select("id", "updated_on", column)


def keep_valid_flag(reports: DataFrame, column: str = "arrest") -> DataFrame:
    """Rows whose flag is exactly 'true' or 'false' (case and spaces matter), typed as ``solved``."""
    return reports.where(F.col(column).isin("true", "false")).select(
        "id", "updated_on", parse_flag(column).alias("solved")
    )


def keep_valid_points(reports: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose latitude and longitude both read as finite numbers, typed as ``lat``/``lon``."""
    staged = reports.select("id", "updated_on", decimal_value(lat).alias("_lat"), decimal_value(lon).alias("_lon"))
    la, lo = both_finite(F.col("_lat"), F.col("_lon"))
    return staged.select("id", "updated_on", la.alias("lat"), lo.alias("lon")).where(F.col("lat").isNotNull())


def exact_duplicate_rows(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sets of rows identical in every column (NULL equals NULL), with their size (>= 2).

    Grouping keeps exact equality; the partial aggregate folds copies inside
    each task, so even a set holding a third of the table ships one row per task.
    """
    columns = columns or EXPORT_COLUMNS
    return (
        reports.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("id", "updated_on", "copies")
    )


QUALITY_CHECKS = ["rows", "bad_time", "no_category", "bad_flag", "no_point", "repeated_row"]


def data_quality_summary(reports: DataFrame) -> DataFrame:
    """Per field check, how many snapshot rows fail it and their share of all rows.

    One grouping of identical raw rows serves all six checks: each set of
    copies is parsed once and weighted by its size, and the repeats are the
    sizes minus one. All six rows are always present.
    """
    copies = reports.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    parsed = to_canonical(copies, keep=("_copies",))
    w = F.col("_copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    counts = parsed.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("rows"),
        weighted(F.col("occurred_at").isNull()).alias("bad_time"),
        weighted(F.col("category").isNull()).alias("no_category"),
        weighted(F.col("solved").isNull()).alias("bad_flag"),
        weighted(F.col("lat").isNull()).alias("no_point"),
        F.coalesce(F.sum(w - F.lit(1)), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    stacked = counts.select(
        F.col("rows").alias("_total"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("check_name"), F.col(c).alias("bad_rows"))
                for c in QUALITY_CHECKS
            ])
        ).alias("_c"),
    )
    return stacked.select(
        F.col("_c.check_name").alias("check_name"),
        F.col("_c.bad_rows").alias("bad_rows"),
        F.when(F.col("_total") > 0, F.col("_c.bad_rows") / F.col("_total").cast("double")).alias("share"),
    )


class DataQualityError(ValueError):
    """Raised when a field check fails more rows than its allowed share."""


def enforce_quality(
    summary: DataFrame | list,
    max_share: float | Mapping[str, float],
    action: str = "fail",
) -> list[tuple[str, float]]:
    """Compare each check's share with its limit; warn or raise on a breach.

    ``summary`` is the six-row result of :func:`data_quality_summary` (or its
    collected rows), so collecting it is cheap. Returns the breaches as
    ``(check_name, share)``.
    """
    limits = max_share if isinstance(max_share, Mapping) else {
        c: max_share for c in QUALITY_CHECKS if c != "rows"
    }
    breaches = []
    rows = summary.collect() if isinstance(summary, DataFrame) else summary
    for row in rows:
        limit = limits.get(row["check_name"])
        if limit is not None and row["share"] is not None and row["share"] > limit:
            breaches.append((row["check_name"], row["share"]))
    if breaches:
        msg = ", ".join(f"{c} share {s:.4f} above {limits[c]}" for c, s in breaches)
        if action == "fail":
            raise DataQualityError(msg)
        log.warning("data quality: %s", msg)
    return breaches
