"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import run_dir

#: Most bits of the filter that ``may_be_in`` sends to all tasks: 32 MB.
MOST_FILTER_BITS = 1 << 28


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps read the files, so a lost executor costs a second read and
    never a second run of what made them.
    """
    spark = df.sparkSession
    folder = f"{run_dir(spark, name)}/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def may_be_in(ids: DataFrame, key: str) -> Column:
    """Whether a row's ``key``, a whole number, may be among those of ``ids``; never false for one that is.

    This is a Bloom filter. It has at least 16 bits for each id up to 16 million
    ids; with more ids it is true for more of the other rows.
    """
    bits = min(MOST_FILTER_BITS, max(1 << 10, 1 << (16 * ids.count()).bit_length()))
    places = [F.pmod(F.xxhash64(F.col(key).cast("long"), F.lit(i)), F.lit(bits)) for i in range(2)]
    set_bits = ids.select(F.explode(F.array(*places)).alias("at")).select(
        F.shiftright("at", 5).alias("word"), F.expr("shiftleft(1L, cast(at % 32 as int))").alias("bit"))
    words = set_bits.groupBy("word").agg(F.bit_or("bit").alias("held")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[words["word"].to_numpy()] = words["held"].to_numpy()
    held = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        found = [held.value[at.to_numpy() >> 5] >> (at.to_numpy() & 31).astype(np.uint32) & 1 for at in (a, b)]
        return pd.Series((found[0] & found[1]).astype(bool))

    return possible(*places)


def rows_of_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key``, a whole number, is in ``ids``, without moving all the others.

    A filter drops most other rows where they are read; a join decides on the rest.
    """
    return df.where(may_be_in(ids, key)).join(ids, key, "left_semi")
