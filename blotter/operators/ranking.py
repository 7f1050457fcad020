"""Counting, ordering and top-k over keyed counts.

Counts use Spark's hash aggregate, which combines rows per key inside each
task before the shuffle, so a hot key costs one row per task. Top-k and
bottom-k plan as ``TakeOrderedAndProject``: every task keeps its own k best
rows and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Row count per key (single or composite); NULL is a group of its own."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _by_count(keys: Sequence[str], count: str, descending: bool) -> list[Column]:
    first = F.col(count).desc() if descending else F.col(count).asc()
    return [first] + [F.col(k).asc_nulls_first() for k in keys]


def sort_by_count(
    counts: DataFrame, keys: Sequence[str] | str, count: str = "n", descending: bool = True
) -> DataFrame:
    """All groups, largest count first; ties by ascending key (code-point order for text)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return counts.orderBy(*_by_count(keys, count, descending))


def top_k(counts: DataFrame, keys: Sequence[str] | str, k: int = 3, count: str = "n") -> DataFrame:
    """The ``k`` groups with the largest count; ties to the smaller key."""
    return sort_by_count(counts, keys, count, True).limit(k)


def bottom_k(counts: DataFrame, keys: Sequence[str] | str, k: int = 3, count: str = "n") -> DataFrame:
    """The ``k`` groups with the smallest count; ties to the smaller key."""
    return sort_by_count(counts, keys, count, False).limit(k)


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, 3 ... within each group by ``order`` (distinct ranks).

    Use on already-aggregated rows (one per group and item), whose groups are
    small; a ranking over raw rows would put a whole group in one task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    salt_buckets: int = 16,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order``, with their rank.

    Done in two steps so no task ever holds a whole group: first each group is
    split into ``salt_buckets`` pieces by a hash of ``salt_cols`` and each
    piece keeps its own best ``k``; then at most ``salt_buckets * k`` rows per
    group are ranked together.
    """
    salt_cols = list(salt_cols) if salt_cols else [c for c in df.columns if c not in groups]
    salted = df.withColumn("_piece", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_piece").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_piece")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(name, F.row_number().over(w2).cast("int")).where(F.col(name) <= k)
