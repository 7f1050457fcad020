"""Incidents that follow others of their category close by and soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import has_micro_degrees, micro_degrees
from blotter.functions.temporal import clock_micros
from blotter.session import ensure_checkpoint_dir

DAY = 86_400_000_000
PLACE = ["category", "x", "y"]


def near_repeats(current: DataFrame, radius: int = 2000, window_days: int = 14) -> DataFrame:
    """``incident_id, category, forerunners`` of every incident that has a forerunner.

    A forerunner has the same category, lies within ``radius`` micro-degrees and
    happened earlier, by at most ``window_days``. Time is cut into slices of two
    windows. Every position that has incidents in a slice gets the moments near it
    that can count there, those of one position and time as one row; a running sum
    along the slice then answers all its incidents. So a position that holds a large
    share of all incidents is never paired with itself, and is spread over many tasks.
    """
    ensure_checkpoint_dir(current.sparkSession)
    window = window_days * DAY
    located = current.where(F.col("category").isNotNull() & F.col("occurred_at").isNotNull() & has_micro_degrees("lat", "lon"))
    rows = located.select("incident_id", "category", micro_degrees("lat").alias("x"), micro_degrees("lon").alias("y"), clock_micros("occurred_at").alias("t")).checkpoint()

    steps = lambda c, size: F.expr(f"(({c}) - pmod({c}, {size})) div {size}")
    slice_of = lambda t: steps(t, max(2 * window, 1))
    cell = lambda c: steps(c, max(2 * radius, 1))
    reached = lambda c: F.explode(F.sequence(cell(f"{c} - {radius}"), cell(f"{c} + {radius}")))

    # A moment counts until one window later, in its own slice or the next; a position reaches up to four grid cells.
    moments = rows.groupBy(*PLACE, "t").count()
    moments = moments.select("category", F.col("x").alias("other_x"), F.col("y").alias("other_y"), F.col("t").alias("at"), "count", cell("x").alias("row"), cell("y").alias("col"), F.explode(F.sequence(slice_of("t + 1"), slice_of(f"t + {window}"))).alias("slice"))
    places = rows.groupBy(*PLACE, slice_of("t").alias("slice")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    places = places.select("*", reached("x").alias("row")).select("*", reached("y").alias("col"))
    dx, dy = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    close = (F.abs(dx) <= radius) & (F.abs(dy) <= radius) & (dx * dx + dy * dy <= radius * radius)
    # Both sides grow with the incidents, and sizes guessed from compressed files are far too low: never broadcast one.
    near = places.join(moments.hint("merge"), ["category", "row", "col", "slice"]).where(close & (F.col("at") < F.col("last")) & (F.col("at") >= F.col("first") - window))

    change = lambda at, count: F.struct(at.alias("at"), count.alias("count"))
    changes = near.select(*PLACE, "slice", F.explode(F.array(change(F.col("at"), F.col("count")), change(F.col("at") + window, -F.col("count")))).alias("change"))
    changes = changes.select(*PLACE, "slice", "change.at", "change.count", F.lit(True).alias("changes"))
    asked = rows.select("incident_id", *PLACE, slice_of("t").alias("slice"), F.col("t").alias("at"), F.lit(0).cast("bigint").alias("count"), F.lit(False).alias("changes"))
    # At equal times the incidents come first: only earlier ones count, and those of exactly one window ago still do.
    line = Window.partitionBy(*PLACE, "slice").orderBy("at", "changes").rowsBetween(Window.unboundedPreceding, 0)
    counted = asked.unionByName(changes, allowMissingColumns=True).withColumn("forerunners", F.sum("count").over(line))
    return counted.where("not changes and forerunners > 0").select("incident_id", "category", "forerunners")
