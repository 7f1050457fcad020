"""Packing tokenised documents into fixed-length training sequences.

Only the number of pieces of each length reaches the planner, so its input and
its plan stay bounded by the capacity at any corpus size. The plan first fixes
small sets that provably dominate every alternative for their largest member
(the Martello-Toth reduction), then places what is left best-fit, largest
first. Pieces find their place in the plan by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.bpe import shared_bpe
from blotter.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


class _Sizes:
    """How many items of each size are left, with the sizes in order."""

    def __init__(self, counts: dict[int, int]):
        self.count = {s: n for s, n in counts.items() if n > 0}
        self.order = sorted(self.count)
        self.used = dict.fromkeys(self.count, 0)

    def take(self, size: int, n: int) -> int:
        """Remove ``n`` items and return the rank of the first of them."""
        rank = self.used[size]
        self.used[size] += n
        self.count[size] -= n
        if not self.count[size]:
            self.order.remove(size)
        return rank

    def smallest(self, n: int, without: int) -> int | None:
        """Sum of the ``n`` smallest items besides one of size ``without``; None if there are fewer."""
        total = 0
        for s in self.order:
            k = min(n, self.count[s] - (s == without))
            total, n = total + k * s, n - k
            if not n:
                return total
        return None

    def largest(self, most: int, without: int) -> int | None:
        """The largest size up to ``most`` with an item besides one of size ``without``."""
        i = bisect_left(self.order, most + 1) - 1
        if i >= 0 and self.order[i] == without and self.count[without] == 1:
            i -= 1
        return self.order[i] if i >= 0 else None

    def best_pair(self, most: int, without: int) -> int:
        """The largest sum up to ``most`` of two items besides one of size ``without``; 0 if none fits."""
        best, i, k = 0, 0, len(self.order) - 1
        spare = lambda s: self.count[s] - (s == without)
        while i <= k:
            a, b = self.order[i], self.order[k]
            if not spare(a):
                i += 1
            elif not spare(b) or a + b > most:
                k -= 1
            else:
                if a != b or spare(a) > 1:
                    best = max(best, a + b)
                i += 1
        return best


def pack_plan(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, ...]], int]:
    """Plan sequences for ``counts[size]`` items of each size (1 to capacity).

    Returns rows of ``PLAN`` and the number of sequences. A row places the items
    of a size whose ranks it covers: ``per_sequence`` in each of consecutive
    sequences, one behind the other from ``first_offset``.
    """
    left, plan, sequences = _Sizes(counts), [], 0

    def fix(sizes: list[int], n: int) -> None:
        """n sequences that hold one item of each of the (different or equal) sizes."""
        nonlocal sequences
        offset = 0
        for s in sizes:
            rank = left.take(s, n)
            plan.append((s, rank, rank + n, 1, sequences, offset))
            offset += s
        sequences += n

    def fits(n: int, beside: int, room: int) -> bool:
        least = left.smallest(n, beside)
        return least is not None and least <= room

    # Fixing a set only shrinks what else could fit, so each argument holds for all its copies at once.
    changed = True
    while changed:
        changed = False
        for size in left.order[::-1]:
            while left.count[size]:
                room = capacity - size
                partner = left.largest(room, size)
                if partner is None:
                    fix([size], left.count[size])
                elif partner == room or not fits(2, size, room) or not fits(3, size, room) and left.best_pair(room, size) <= partner:
                    # it fills the sequence, or only one item fits, or no two that fit weigh more
                    fix([size, partner], left.count[size] // 2 if partner == size else min(left.count[size], left.count[partner]))
                else:
                    break
                changed = True

    open_rooms: list[int] = []  # rooms with sequences, in order
    groups: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, how many)

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in groups:
                insort(open_rooms, room)
                groups[room] = []
            groups[room].append((first, n))

    for size in left.order[::-1]:
        while n := left.count[size]:
            at = bisect_left(open_rooms, size)
            if at < len(open_rooms):
                room = open_rooms[at]
                first, bins = groups[room].pop()
                if not groups[room]:
                    del groups[room]
                    open_rooms.pop(at)
            else:
                room, each = capacity, capacity // size
                first, bins = sequences, -(-n // each)
                sequences += bins
            each = room // size
            full = min(bins, n // each)
            if full:
                rank = left.take(size, full * each)
                plan.append((size, rank, rank + full * each, each, first, capacity - room))
                put(room - each * size, first, full)
            rest = n - full * each if full < bins else 0
            if rest:
                rank = left.take(size, rest)
                plan.append((size, rank, rank + rest, rest, first + full, capacity - room))
                put(room - rest * size, first + full, 1)
            put(room, first + full + bool(rest), bins - full - bool(rest))
    return plan, sequences


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each tokenised document, with its rank among equal lengths of its task."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = shared_bpe(vocabulary.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row, out = 0, []
            for ids, cuts in bpe.encode(batch.column(1)):
                cuts = cuts.tolist()
                for a, b in zip(cuts, cuts[1:], strict=False):
                    tokens = np.append(ids[a:b], np.uint32(end_id))
                    begin, end, piece = 0, len(tokens) % capacity or capacity, 0
                    while begin < len(tokens):
                        rank = seen[end - begin]
                        seen[end - begin] += 1
                        out.append((row, piece, begin, end - begin, zlib.crc32(tokens[begin:end]), rank))
                        begin, end, piece = end, end + capacity, piece + 1
                    row += 1
            rows, piece, start, length, crc, rank = np.array(out, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc, np.full(len(rows), task), rank))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, f"{PIECES}, task long, task_rank long")


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as the plan finds.

    A document is its text's ids and ``end_id``. Longer ones are cut into pieces
    of ``capacity``, of which the first may be shorter. Returns per piece
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. A null text is empty and packs as its end id; repeated rows
    are packed each; no documents give no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, vocabulary_file, capacity, end_id), "packing")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most `capacity` rows reach the driver.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = pack_plan(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = F.broadcast(spark.createDataFrame(plan, PLAN).withColumnRenamed("length", "of_length"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("task_rank"))
    placed = ranked.join(places, (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    step = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
    )
