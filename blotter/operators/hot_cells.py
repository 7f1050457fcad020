"""Grid cells that are busier, with their neighbours, than chance allows."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir


def significant_hot_cells(cells: DataFrame, min_z: float = 1.96) -> DataFrame:
    """The Getis-Ord Gi* score of every grid cell (``cell_row, cell_col, n``).

    Returns ``cells``, the existing cells at most one away in row and column,
    itself included; ``total``, their incidents; ``z``, how many standard
    deviations that is above what the same number of average cells hold (NULL
    where nothing can differ); and ``hot``, whether ``z`` is at least ``min_z``.
    Each cell sends its count to its neighbours, so the work is nine rows a cell.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.select("cell_row", "cell_col", "n").checkpoint()
    n = F.col("n").cast("decimal(38,0)")
    size, total, squares = (int(v or 0) for v in cells.agg(F.count("*"), F.sum(n), F.sum(n * n)).first())
    mean = total / size if size else 0.0
    spread = sqrt(size * squares - total * total) / size if size else 0.0

    near = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))
    sent = cells.select(near("cell_row").alias("cell_row"), "cell_col", "n").select("cell_row", near("cell_col").alias("cell_col"), "n")
    sums = sent.groupBy("cell_row", "cell_col").agg(F.count("*").alias("cells"), F.sum("n").alias("total"))
    w = F.col("cells").cast("double")
    divisor = F.lit(spread) * F.sqrt((F.lit(float(size)) * w - w * w) / F.lit(float(max(size - 1, 1))))
    z = F.when(divisor > 0, (F.col("total") - F.lit(mean) * w) / divisor)
    scored = cells.join(sums, ["cell_row", "cell_col"]).select("cell_row", "cell_col", "n", "cells", "total", z.alias("z"))
    return scored.withColumn("hot", F.coalesce(F.col("z") >= min_z, F.lit(False)))
