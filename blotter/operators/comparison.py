"""Comparing two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, key: str, fields: Sequence[str], shown: Sequence[str] = ()) -> DataFrame:
    """The records that only one side has or that differ in ``fields``; NULL equals NULL.

    Both sides hold one row per ``key``. Returns ``key``; ``change``: ``added``,
    ``missing`` or ``changed``; ``fields``, the names of the differing ones of a
    changed record; and ``old_<column>`` and ``new_<column>`` of each in ``shown``.
    """
    side = lambda df, name: df.select(key, F.struct(*fields, *shown).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("missing")).otherwise(F.lit("changed"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in fields]))
    listed = both.select(
        key, change.alias("change"), F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields"),
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in shown for s in ("old", "new")],
    )
    return listed.where((F.col("change") != "changed") | (F.size("fields") > 0))
