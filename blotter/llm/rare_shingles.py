"""Pairs of shingle sets that may be alike, found by the rare shingles they share.

Put every set's shingles in one common order, rare ones first. Sets of a given
similarity then share one among the first few of each, however many frequent
shingles (a page template, a notice) all texts have in common. Any common order
gives every pair; a good guess of what is frequent only makes them few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import text as tx
from blotter.llm.storage import stored

#: Counters of how many texts hold a shingle; shingles whose hashes end alike share one.
COUNTERS = 1 << 20


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many texts hold a shingle of each counter: a table of fixed size, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, at in tx.slices(batch.column(0)):
                total += np.bincount((tx.distinct_shingles(data, at, width)[0] & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["counter", "n"])

    rows = texts.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return out


def pairs_by_rare_shingles(texts: DataFrame, parities: DataFrame, longs: int, width: int, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``texts`` (``doc_id``, ``text``, ``group``) of different groups that may be alike.

    No pair whose similarity is ``percent`` or more is missing. ``parities``
    (``doc_id``, ``parity``) hold ``longs`` numbers each, whose bits differ in no
    more places than two sets do.
    """
    spark = texts.sparkSession
    frequencies = spark.sparkContext.broadcast(_frequencies(texts, width))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for begin, end, data, at in tx.slices(batch.column(2)):
                hashes, rows = tx.distinct_shingles(data, at, width)
                order = np.lexsort((hashes, frequencies.value[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)], rows))
                size = np.bincount(rows, minlength=end - begin)
                few = size - (-(-percent * size // 100)) + (size > 0)
                sizes.append(size)
                counts.append(few)
                firsts.append(tx.ragged(hashes[order], np.cumsum(size) - size, few))
            edges = pa.array(np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.concatenate(sizes)), pa.ListArray.from_arrays(edges, pa.array(np.concatenate(firsts).view(np.int64)))],
                ["doc_id", "group", "size", "first"],
            )

    sets = stored(texts.select("doc_id", "group", "text").mapInArrow(first_shingles, "doc_id long, group long, size long, first array<long>"), "rare-firsts")
    entries = sets.select("doc_id", "group", "size", F.posexplode("first").alias("place", "shingle"))
    several = entries.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("shingle")
    entries = stored(entries.join(several, "shingle").join(parities, "doc_id"), "rare-entries")

    # The smaller set of a pair needs fewer of its shingles looked up than the larger one.
    small = entries.where(F.col("place") <= F.col("size") - F.ceil(2 * percent * F.col("size") / (100 + percent)))
    small = small.select("shingle", *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "group", "size", "place", "parity")))
    both_sizes = F.col("x_size") + F.col("size")
    # From the first shingle that both have, in the common order, at most this many can be shared.
    enough = (100 + percent) * F.least(F.col("x_size") - F.col("x_place"), F.col("size") - F.col("place")) >= percent * both_sizes
    differing = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("x_parity")[i])) for i in range(longs)), F.lit(0))
    alike = (
        (F.col("x_group") != F.col("group")) & (F.col("x_size") <= F.col("size")) & (100 * F.col("x_size") >= percent * F.col("size"))
        & enough & ((100 + percent) * differing <= (100 - percent) * both_sizes)
    )
    pairs = entries.join(small, "shingle").where(alike)
    return pairs.select(F.least("x_doc_id", "doc_id").alias("a"), F.greatest("x_doc_id", "doc_id").alias("b")).distinct()
