"""Keeping the current version of keyed records.

A record may arrive in many versions; the current one is the version with the
greatest ordering tuple (for example ``(updated_at, msg_id)``). The pick is an
aggregate, ``max(struct(order..., payload...))`` per key, so Spark combines
versions inside each task before the shuffle: a key that holds a third of all
rows still sends one row per task across the network, and the result does not
depend on row order or partitioning. Struct ordering puts NULL below every
value, so a version with an unknown time never beats a dated one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "_current"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest.

    Ties on ``order`` fall to the remaining columns (compared in their given
    order), so the pick is deterministic. ``columns`` lists the output columns
    (keys first); all columns of ``df`` by default.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else list(df.columns)
    payload = [c for c in columns if c not in keys]
    ranked = list(order) + [c for c in payload if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in ranked])).alias(_WINNER)
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in columns]
    )


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are least (NULL first)."""
    keys = list(keys)
    columns = list(columns) if columns is not None else list(df.columns)
    payload = [c for c in columns if c not in keys]
    ranked = list(order) + [c for c in payload if c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in ranked])).alias(_WINNER)
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in columns]
    )
