"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then indexed in the leaf
it descends to. A search walks the tree best bin first: a priority queue always
opens the nearest branch or leaf seen so far. How many leaves a search visits is
widened until sample queries, checked against all vectors, reach the recall asked
for. Neighbouring leaves share a block of bounded size, larger ones are cut into
several, and a query goes once to each block that holds a leaf it visits. Equal
vectors are kept once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.storage import stored

RESULT = "query_id long, rank int, vec_id long, score double"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class KMeansTree:
    """Nested k-means centres of unit vectors, with leaves numbered from 0."""

    def __init__(self, sample: np.ndarray, branches: int, leaf_size: float, rounds: int = 8, seed: int = 1):
        self.rng, self.branches, self.leaf_size, self.rounds = np.random.default_rng(seed), branches, leaf_size, rounds
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # below 0: a leaf, as -1 - number
        self.leaves = 0
        self.root = self._grow(sample)
        del self.rng

    def _grow(self, x: np.ndarray) -> int:
        k = min(self.branches, int(np.ceil(len(x) / self.leaf_size)))  # no more branches than full leaves
        if len(x) <= self.leaf_size or k < 2:
            self.leaves += 1
            return -self.leaves
        centres = x[self.rng.choice(len(x), k, replace=False)]
        for _ in range(self.rounds):
            near = (x @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, x)
            size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
            centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
        near = (x @ centres.T).argmax(axis=1)
        parts = [np.flatnonzero(near == i) for i in range(k)]
        used = [i for i in range(k) if len(parts[i])]
        if len(used) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres[used])
        self.children.append([])
        self.children[node] = [self._grow(x[parts[i]]) for i in used]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector descends to."""
        at = np.full(len(x), self.root)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                rows = np.flatnonzero(at == node)
                at[rows] = np.array(self.children[node])[(x[rows] @ self.centres[node].T).argmax(axis=1)]
        return -1 - at

    def visits(self, q: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a unit vector, nearest branch or leaf first."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
            else:
                for far, child in zip((-(self.centres[node] @ q)).tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (far, child))
        return found


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return few[np.lexsort((ids[few], -scores[few]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _blocks(counts: list[int], most: int) -> tuple[list[int], list[int]]:
    """The first block of each leaf, and its number of blocks. Small leaves in a row share one of up to ``most`` vectors."""
    first, parts, block, room = [], [], -1, 0
    for count in counts:
        if count > room:
            block, room = block + 1, most
        first.append(max(block, 0))
        parts.append(max(1, -(-count // most)))
        if count > most:
            block, room = block + parts[-1] - 1, 0
        else:
            room -= count
    return first, parts


def nearest_neighbours(
    vectors: DataFrame, k: int = 5, every: int = 50, recall: float = 0.97,
    sample_rows: int = 20_000, trial_queries: int = 400, leaf_rows: int = 256, branches: int = 12, block_rows: int = 2048, query_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest others by cosine for vectors whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the cosine in double precision), ties to
    the smaller id. Ids or vectors that are null, and vectors that are empty,
    zero or hold null or non-finite components, take no part; nor do those whose
    length is not the most frequent. A query never finds its own id. The tree is
    fitted on about ``sample_rows`` vectors and the number of leaves to visit on
    about ``trial_queries``, compared with all vectors. A task holds about
    ``block_rows`` vectors and ``query_rows`` queries.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    )
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    if not usual:
        return spark.createDataFrame([], RESULT)
    usable = usable.where(F.size("embedding") == usual[0]["n"])
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest others.
    ranked = usable.distinct().withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    points = stored(ranked.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "neighbours-points")
    n = points.count()
    dealt = (F.xxhash64("embedding") % (1 << 40) + (1 << 40)) % (1 << 40) / float(1 << 40)
    sample = _unit(_matrix(points.where(dealt < sample_rows / n).select("embedding").toArrow().column(0))) if n > 1 else np.ones((1, usual[0]["n"]))
    tree = spark.sparkContext.broadcast(KMeansTree(sample, branches, max(8, leaf_rows * len(sample) / n)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = tree.value.leaf_of(_unit(_matrix(batch.column(0))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int64))], ["embedding", "ids", "leaf"])

    indexed = stored(points.mapInArrow(index, "embedding array<double>, ids array<long>, leaf long"), "neighbours-index")
    visits = _calibrated_visits(indexed, tree, dealt, trial_queries / n, k, recall)

    counts = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # a row per leaf of the tree
    first, parts = _blocks([counts.get(leaf, 0) for leaf in range(tree.value.leaves)], block_rows)
    queries = usable.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    groups = max(1, -(-queries.count() // query_rows))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, blocks, visited = [], [], []
            for row, q in enumerate(_unit(_matrix(batch.column(2)))) if len(batch) else ():
                leaves_in: dict[int, list[int]] = {}
                for leaf in tree.value.visits(q, visits):
                    for block in range(first[leaf], first[leaf] + parts[leaf]):
                        leaves_in.setdefault(block, []).append(leaf)
                rows += [row] * len(leaves_in)
                blocks += leaves_in.keys()
                visited += leaves_in.values()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(blocks, pa.int64()), pa.array(visited, pa.list_(pa.int64()))], ["queries", "query_id", "embedding", "block", "leaves"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            ids = right.column("ids").combine_chunks()
            counts = np.diff(ids.offsets.to_numpy())
            flat, leaf_at = ids.flatten().to_numpy(), np.repeat(right.column("leaf").to_numpy(), counts)
            others = _unit(_matrix(right.column("embedding"))).T
            for some in left.to_batches(max_chunksize=256):
                scores = _unit(_matrix(some.column("embedding"))) @ others
                for q, own, leaves in zip(some.column("query_id").to_numpy(), scores, some.column("leaves"), strict=True):
                    score = np.repeat(own, counts)
                    other = np.flatnonzero((flat != q) & np.isin(leaf_at, leaves.values.to_numpy()))
                    best = other[_best(score[other], flat[other], k)]
                    out.append((np.full(len(best), q), flat[best], score[best]))
        q, v, s = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    # A vector's place among the blocks of its leaf follows from the vector itself. Each group of queries meets every block.
    block = F.lit(first)[F.col("leaf").cast("int")] + F.pmod(F.xxhash64("embedding"), F.lit(parts)[F.col("leaf").cast("int")])
    asked = queries.withColumn("queries", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).select("queries", "vec_id", "embedding")
    searched = indexed.withColumn("block", block).withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    found = (
        asked.mapInArrow(walk, "queries long, query_id long, embedding array<double>, block long, leaves array<long>").groupBy("queries", "block")
        .cogroup(searched.groupBy("queries", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(indexed: DataFrame, tree, dealt, share: float, k: int, recall: float) -> int:
    """The fewest leaves to visit for which trial queries find ``recall`` of their true neighbours."""
    trial = _matrix(indexed.orderBy(F.xxhash64("embedding")).where(dealt < share).select("embedding").toArrow().column(0)) if share < 1 else _matrix(indexed.select("embedding").toArrow().column(0))
    if not len(trial):
        trial = _matrix(indexed.select("embedding").limit(1).toArrow().column(0))
    queries = indexed.sparkSession.sparkContext.broadcast(_unit(trial))

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores, leaf = queries.value @ _unit(_matrix(batch.column(0))).T, batch.column(1).to_numpy()
                best = np.argsort(-scores, axis=1)[:, : k + 1]
                rows = np.repeat(np.arange(len(scores)), best.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.take_along_axis(scores, best, 1).ravel()), pa.array(leaf[best.ravel()])], ["query", "score", "leaf"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    nearest = indexed.select("embedding", "leaf").mapInArrow(brute_force, "query long, score double, leaf long").withColumn("rank", F.row_number().over(order))
    # The first is the trial query itself.
    truth = nearest.where((F.col("rank") > 1) & (F.col("rank") <= k + 1)).select("query", "leaf").collect()
    walks = [{leaf: i for i, leaf in enumerate(tree.value.visits(q, tree.value.leaves))} for q in queries.value]
    needed = np.array([walks[r["query"]][r["leaf"]] + 1 for r in truth])
    visits = 1
    while len(needed) and (needed <= visits).mean() < recall:
        visits += 1
    return visits
