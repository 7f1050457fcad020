"""Near-duplicate documents by one-permutation MinHash.

A text's distinct word shingles are dealt into bins by one hash, and the
smallest of each bin is kept; empty bins borrow from others by hashes that are
the same for all texts (optimal densification). Bands of bins give the keys by
which ``similar_sets`` finds and confirms the links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import text as tx
from blotter.llm.similar_sets import linked_sets
from blotter.llm.storage import stored

#: Bands, and bins in a band: of pairs of similarity 0.8, one in a hundred million shares no band.
BANDS, BAND_BINS = 48, 5


def densified_minima(hashes: np.ndarray, rows: np.ndarray, n: int, bins: int) -> np.ndarray:
    """The bins of n texts; a text without shingles has zeros only."""
    out, full = np.zeros((n, bins), np.uint64), np.zeros((n, bins), bool)
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.r_[True, (bin_of[1:] != bin_of[:-1]) | (rows[1:] != rows[:-1])][: len(hashes)]
    out[rows[first], bin_of[first]] = hashes[first]
    full[rows[first], bin_of[first]] = True
    some = np.flatnonzero(full.any(axis=1))
    row, gap = np.nonzero(~full[some])
    row, turn = some[row], 0
    while len(row):
        turn += 1
        donor = (tx.mix(gap.astype(np.uint64) * np.uint64(0x10001) + np.uint64(turn << 40)) % np.uint64(bins)).astype(np.int64)
        found = full[row, donor]
        out[row[found], gap[found]] = out[row[found], donor[found]]
        row, gap = row[~found], gap[~found]
    return out


def band_keys(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One key per band of each text, end to end, and the number of keys of each text."""
    minima = densified_minima(hashes, rows, n, BANDS * BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n, 0)
    for i in range(BAND_BINS):
        keys = tx.mix(keys + minima[:, i::BAND_BINS])
    return keys.ravel(), np.full(n, BANDS)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets whose similarity is ``percent`` or more.

    Words are split at white space, ASCII in lower case; a set holds the distinct
    runs of ``width`` words, or all words as one run if there are fewer. Returns
    per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, itself included) and ``kept`` (it is that
    id). Null and blank texts link with nothing. Rows that share an id are one
    document. A row without an id is in no group: its component is null and it
    is kept.
    """
    found = linked_sets(docs, width, percent, band_keys)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each group of near duplicates (see ``near_duplicates``), and all rows without an id.

    Rows that share an id but not the text are compared like those of different ids.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("key"), F.struct(*docs.columns).alias("row"))
    several = rows.groupBy("doc_id").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").select("doc_id", "first")
    # One text keeps the id; the others get numbers of their own, beyond the usual ids.
    own = F.xxhash64("doc_id", "key").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    node = F.when(F.col("key") > F.col("first"), own).otherwise(F.col("doc_id"))
    rows = rows.join(stored(several, "near-shared-ids"), "doc_id", "left").select(node.alias("node"), "row")
    kept = near_duplicates(rows.select(F.col("node").alias("doc_id"), "row.text"), width, percent).where("kept").select(F.col("doc_id").alias("node")).distinct()
    return rows.join(kept, "node", "left_semi").dropDuplicates(["node"]).select("row.*").union(docs.where("doc_id is null"))
