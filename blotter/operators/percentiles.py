"""Exact percentiles of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir


def exact_percentiles(rows: DataFrame, by: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per ``by``: ``n``, its non-null values, and columns ``p<percent>``, interpolated between neighbours.

    ``value`` is a whole number, such as microseconds. Percentile p lies at place
    ``p / 100 * (n - 1)`` of the ascending values, counted from 0. Equal values are
    counted together, and the counts are dealt to tasks in order of group and
    value, so a group of any size is spread over several tasks: each finds its
    places from the sizes of the parts before its own. Groups without a value are
    absent.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counted = rows.where(F.col(value).isNotNull()).groupBy(F.col(by).alias("key"), F.col(value).alias("value")).count()
    dealt = counted.repartitionByRange("key", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("key", "part").agg(F.sum("count").alias("size"))
    group, before = Window.partitionBy("key"), Window.partitionBy("key").orderBy("part")
    sizes = sizes.select("key", "part", (F.sum("size").over(before) - F.col("size")).alias("before"), F.sum("size").over(group).alias("n"))
    end = F.col("before") + F.sum("count").over(Window.partitionBy("key", "part").orderBy("value"))
    placed = dealt.join(sizes, ["key", "part"]).select("key", "n", "value", (end - F.col("count")).alias("start"), end.alias("end"))

    found, out = [], []
    for p in percents:
        # the place is low + rest / 100
        place = (F.col("n") - 1) * p
        rest, low = place % 100, F.floor(place / 100)
        for name, at in (("low", low), ("high", low + (rest > 0).cast("int"))):
            found.append(F.max(F.when((F.col("start") <= at) & (at < F.col("end")), F.col("value"))).alias(f"{name}{p}"))
        out.append((F.col(f"low{p}") + (F.col(f"high{p}") - F.col(f"low{p}")) * rest / 100.0).alias(f"p{p}"))
    return placed.groupBy("key", "n").agg(*found).select(F.col("key").alias(by), "n", *out)
