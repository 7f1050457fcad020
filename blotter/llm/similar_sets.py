"""Groups of texts whose shingle sets are alike, found from keys that such sets share.

An operator gives every set some keys, chosen so that sets alike enough have at
least one in common. In a bucket of equal keys every member is compared with
one centre only, a star instead of all pairs. What the stars leave apart is
compared where two sets share a rare shingle. Every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import text as tx
from blotter.llm.components import connected_components
from blotter.llm.rare_shingles import pairs_by_rare_shingles
from blotter.llm.storage import may_be_in, rows_of_ids, stored

#: Numbers that hold the parity bits of a text's shingles.
PARITY_LONGS = 16

#: Takes the distinct shingle hashes of ``n`` texts in order, their rows and ``n``; returns the texts' keys end to end
#: and how many each text has.
Keys = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def parity_sketch(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """1024 bits of n texts, of which each distinct shingle flips one.

    Two texts' bits differ in no more places than their sets have shingles that
    the other lacks, so too many of them rule a similarity out for certain.
    """
    out = np.zeros((n, PARITY_LONGS), np.uint64)
    bit = hashes >> np.uint64(4)
    np.bitwise_xor.at(out, (rows, (bit >> np.uint64(6) & np.uint64(PARITY_LONGS - 1)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return out


def _signed(docs: DataFrame, width: int, keys: Keys) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``low`` and ``high`` (equal for equal sets), ``keys`` and ``parity``."""

    def lists(parts: list[np.ndarray], sizes: np.ndarray) -> pa.ListArray:
        flat = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(flat))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            flat, parities = [], []
            for begin, end, data, at in tx.slices(batch.column(1)):
                hashes, rows = tx.distinct_shingles(data, at, width)
                n = end - begin
                size = np.bincount(rows, minlength=n)
                edges = np.r_[0, np.cumsum(size)]
                for sums, salt in ((low, 1), (high, 2)):
                    total = np.r_[np.uint64(0), np.cumsum(tx.mix(hashes + np.uint64(salt)))]
                    sums.append(total[edges[1:]] - total[edges[:-1]])
                sizes.append(size)
                found, count = keys(hashes, rows, n)
                flat.append(found)
                counts.append(count)
                parities.append(parity_sketch(hashes, rows, n).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes)), *(pa.array(np.concatenate(x).view(np.int64)) for x in (low, high)),
                 lists(flat, np.concatenate(counts)), lists(parities, np.full(len(batch), PARITY_LONGS))],
                ["doc_id", "n_shingles", "low", "high", "keys", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, low long, high long, keys array<long>, parity array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose shingle sets are alike."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for begin, end, data, at in tx.slices(column):
                hashes, rows = tx.distinct_shingles(data, at, width)
                yield from np.split(hashes, np.searchsorted(rows, np.arange(1, end - begin)))

        for batch in batches:
            alike = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_text", "b_text").mapInArrow(confirm, "a long, b long")


def _apart(met: DataFrame, groups: DataFrame, kinds: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of texts of different groups that met the same centre, in ``met``, but not each other, and may be alike."""
    crowds = met.groupBy("bucket").count().where("count > 1").select("bucket")
    members = met.join(crowds, "bucket").select("bucket", F.explode(F.array("member", "centre")).alias("member"))
    placed = members.join(groups, F.col("member") == F.col("node"), "left").select("bucket", "member", F.coalesce("component", "member").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
    members = stored(placed.join(mixed, "bucket").select(F.col("member").alias("doc_id"), "group").distinct(), "sets-apart")
    if members.isEmpty():
        return members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    parities = kinds.select(F.col("a").alias("doc_id"), "parity")
    return pairs_by_rare_shingles(texts.join(members, "doc_id"), parities, PARITY_LONGS, width, percent)


def _kinds(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct set, with its smallest id ``a``, and the pairs ``a``, ``b`` of that and each other id.

    Most sets stand in one row only. Those stay where they are; rows of the
    others, and the few that a filter takes for such, are moved and grouped.
    """
    kind = ["n_shingles", "low", "high"]
    several = stored(signed.groupBy(*kind).count().where("count > 1").select("low"), "sets-several")
    shared = may_be_in(several, "low")
    grouped = signed.where(shared).groupBy(*kind).agg(F.min("doc_id").alias("a"), F.first("keys").alias("keys"), F.first("parity").alias("parity"))
    grouped = stored(grouped, "sets-kinds")
    copies = signed.where(shared).join(grouped.select(*kind, "a"), kind).select("a", F.col("doc_id").alias("b")).where("a != b")
    return signed.where(~shared).select(*kind, F.col("doc_id").alias("a"), "keys", "parity").union(grouped), copies


def linked_sets(docs: DataFrame, width: int, percent: int, keys: Keys) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it reaches by links.

    Two documents link when their sets of ``width``-word shingles have a
    similarity of ``percent`` or more. Texts without words link with nothing.
    Rows that share an id are one document; a row without an id has no
    component.
    """
    signed = stored(_signed(docs, width, keys), "sets-signed")
    usable = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    kinds, copies = _kinds(usable)

    members = kinds.select(F.explode("keys").alias("bucket"), F.col("a").alias("member"))
    met = members.withColumn("centre", F.min("member").over(Window.partitionBy("bucket"))).where("centre < member")
    met = stored(met, "sets-buckets")
    stars = stored(met.select(F.col("centre").alias("a"), F.col("member").alias("b")).distinct(), "sets-stars")
    ids = stored(stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "sets-ids")
    texts = stored(rows_of_ids(docs.select("doc_id", "text"), ids, "doc_id"), "sets-texts")
    links = stored(_confirmed(stars, texts, width, percent).union(copies), "sets-links")
    groups = stored(connected_components(links), "sets-groups")

    rest = stored(_apart(met, groups, kinds, texts, width, percent), "sets-rest")
    if not rest.isEmpty():
        more = stored(_confirmed(rest, texts, width, percent), "sets-links")
        if not more.isEmpty():
            groups = connected_components(more.union(groups.select("component", "node")))
    found = signed.join(groups, F.col("doc_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
