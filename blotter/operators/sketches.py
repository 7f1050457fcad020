"""One-pass estimates with bounded memory, on Spark's built-in sketch aggregates.

* Frequent items (``approx_top_k``, a mergeable frequent-items summary):
  every estimate is an upper bound of the true count and exceeds it by at
  most about ``3.5 / max_items_tracked`` of all rows; with few distinct
  values it is exact.
* Distinct counts (``theta_sketch_agg``): exact below ``2 ** lg_nominal``
  distinct values, and a relative standard error of about
  ``1 / sqrt(2 ** lg_nominal)`` above.

Both are aggregate buffers that Spark merges across tasks, so a hot key or a
huge group never needs more than the sketch's fixed memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _top_k_items(col: str, k: int, max_items_tracked: int) -> Column:
    return F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_items_tracked)})")


def approx_counts(
    df: DataFrame, col: str, out: str, k: int = 1000, max_items_tracked: int = 10000
) -> DataFrame:
    """Estimated counts ``(col, n_est)`` of the most frequent non-NULL values, plus ``_total``.

    Values whose share exceeds ``1 / k`` plus the sketch error are always
    reported; the estimate never falls below the true count.
    """
    agg = df.where(F.col(col).isNotNull()).agg(
        _top_k_items(col, min(k, max_items_tracked), max_items_tracked).alias("_items"),
        F.count(F.lit(1)).alias("_total"),
    )
    items = agg.select("_total", F.explode("_items").alias("_it"))
    return items.select(
        F.col("_it.item").alias(out), F.col("_it.count").cast("bigint").alias("n_est"), "_total"
    )


def approx_category_counts(current: DataFrame, k: int = 1000, max_items_tracked: int = 10000) -> DataFrame:
    """Estimated incident counts per category in one pass; largest first."""
    est = approx_counts(current, "category", "category", k, max_items_tracked)
    return est.select("category", "n_est").orderBy(F.col("n_est").desc(), F.col("category").asc())


def approx_heavy_hitters(
    df: DataFrame,
    col: str,
    min_share: float = 0.01,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Values holding at least ``min_share`` of the rows (``col, n_est``), in one pass.

    The cut is placed at three quarters of ``min_share``: every value at or
    above the share is kept, and no value below half of it, as long as the
    sketch error (about ``3.5 / max_items_tracked`` of the rows) stays under a
    quarter of the share.
    """
    # No more than 2 / min_share values can reach half the share.
    tracked = max(max_items_tracked, math.ceil(16 / min_share))
    est = approx_counts(df, col, col, math.ceil(2 / min_share), tracked)
    cut = F.col("_total").cast("double") * F.lit(0.75 * min_share)
    return est.where(F.col("n_est") >= cut).select(col, "n_est").orderBy(
        F.col("n_est").desc(), F.col(col).asc()
    )


def position_key(lat: Column, lon: Column) -> Column:
    """Text key of an exact position; doubles print in round-trip form, -0.0 folded to 0.0."""
    return F.concat_ws(",", (lat + F.lit(0.0)).cast("string"), (lon + F.lit(0.0)).cast("string"))


def approx_distinct_positions(current: DataFrame, lg_nominal: int = 12) -> DataFrame:
    """Estimated number of distinct exact positions per category (theta sketches)."""
    located = current.where(
        F.col("category").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    keyed = located.select("category", position_key(F.col("lat"), F.col("lon")).alias("_pos"))
    return keyed.groupBy("category").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("_pos", lg_nominal)).cast("bigint").alias("positions_est")
    )
