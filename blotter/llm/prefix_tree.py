"""The tree of turns that conversations have in common from their start.

Every turn gets an id of fixed width, so a conversation is a byte string and the
tree of conversations is a radix tree, whose branches may part within an id but
only count as nodes where an id ends. The strings are dealt to partitions in
their order and each partition builds the tree of its own share. Only nodes on
the edges between partitions are in several trees. What a partition adds to them
is summed afterwards, so a beginning that very many conversations share costs no
task more than its share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.radix_tree import Node, common_length, insert
from blotter.llm.storage import stored

#: Bytes of a turn's id: twelve of a digest, then the size of its text.
ID_BYTES = 16
#: Turns of one partition's tree, and the most partitions; beyond them the trees grow.
TREE_TURNS, MOST_TREES = 20_000, 10_000

_PIECE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary, part int, ends string"
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32()}
_PIECE_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in _PIECE.split(", "))])
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_ids(turns: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id`` and ``ids``, the ids of its turns in hexadecimal digits, in order.

    ``turns`` has ``conv_id``, ``turn`` (its place; null comes first), ``role`` and
    ``text``, where null reads as empty. Turns at the same place are ordered by
    id. Rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), 1, 2 * ID_BYTES - 8)
    turn_id = F.concat(digest, F.lpad(F.lower(F.hex(F.octet_length(text))), 8, "0"))
    placed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id.alias("id")).alias("placed"))
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("placed"))["id"].alias("ids"))


class _Share:
    """What lies below a point of the tree, as far as this partition knows it."""

    __slots__ = ("n", "first", "tops", "children", "leaves", "saved")

    def __init__(self, values: list[int]):
        self.n, self.first = len(values), min(values, default=None)
        self.tops: list[dict] = []  # the nearest nodes below
        self.children = self.leaves = self.saved = 0

    def add(self, other: _Share) -> None:
        self.n += other.n
        self.first = other.first if self.first is None else min(self.first, other.first)
        self.tops += other.tops
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved


def _tree_nodes(keys: list[bytes], ids: list[int], part: int, before: int, after: int) -> Iterator[dict]:
    """The nodes of the tree of ``keys``; those that other partitions have too carry the digest of their path.

    ``before`` and ``after`` tell how many turns the first key shares with the
    partition before and the last one with the next; -1 if there is none.
    """
    root, low, high = Node(b""), min(keys), max(keys)
    for key, value in zip(keys, ids, strict=True):
        insert(root, key, value)

    def path_digests(key: bytes, turns: int) -> list[bytes]:
        path, found = hashlib.md5(), []
        for depth in range(turns + 1):
            path.update(key[(depth - 1) * ID_BYTES : depth * ID_BYTES] if depth else b"")
            found.append(path.digest())
        return found

    on_low, on_high = path_digests(low, before), path_digests(high, after)

    def emit(share: _Share, depth: int, size: int, values: list[int], is_low: bool, is_high: bool) -> dict:
        seen_before, goes_on = is_low and depth <= before, is_high and depth <= after
        share.saved += (share.n - (not seen_before)) * size
        if not share.tops and not goes_on:
            share.leaves += 1
        digests = on_low if seen_before else on_high if goes_on else None
        ends = ",".join(map(str, sorted(values)))
        row = {"conv_id": share.first, "depth": depth, "parent_conv_id": None, "n_convs": share.n, "n_children": share.children, "n_leaves": share.leaves, "saved_tokens": share.saved,
               "ends_sha256": None, "node": None, "parent": None, "part": part, "ends": None}
        if digests:
            row |= {"node": digests[depth], "parent": digests[depth - 1] if depth else None, "ends": ends}
        else:
            row["ends_sha256"] = hashlib.sha256(ends.encode()).hexdigest()
        for top in share.tops:
            if top["parent"] is None:
                if digests:
                    top["parent"] = digests[depth]
                else:
                    top["parent_conv_id"] = share.first
        share.tops, share.children = [row], int(not seen_before)
        return row

    # Each entry: node, its byte depth before and after, the keys' bytes on its edge, whether the first and the last key
    # pass it, what is below it, and the nodes still to visit.
    path = [(root, 0, 0, b"", True, True, _Share(root.values), root.following())]
    while path:
        node, above, depth, edge, is_low, is_high, share, left = path[-1]
        if left:
            byte, below = left.pop()
            path.append((below, depth, depth + 1 + len(below.shared), bytes([byte]) + below.shared, is_low and low[depth : depth + 1] == bytes([byte]), is_high and high[depth : depth + 1] == bytes([byte]), _Share(below.values), below.following()))
            continue
        path.pop()
        values = node.values
        for turn in range(depth // ID_BYTES, above // ID_BYTES, -1):
            # Ids part within their digests, so the size that ends this one stands on the edge.
            size = int.from_bytes(edge[: turn * ID_BYTES - above][-4:])
            yield emit(share, turn, size, values if turn * ID_BYTES == depth else [], is_low, is_high)
        if path:
            path[-1][6].add(share)
        else:
            yield emit(share, 0, 0, values, True, True)


def _merged(pieces: DataFrame) -> DataFrame:
    """One row for each node that several partitions have, from what each of them adds, in the order of the partitions."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = digest = None
        any_ends = False

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest(), "ends": None}], _PIECE_SCHEMA)

        for batch in batches:
            for piece in batch.to_pylist():
                if row is None or piece["node"] != row["node"]:
                    if row is not None:
                        yield done()
                    row, digest, any_ends = piece, hashlib.sha256(piece["ends"].encode()), bool(piece["ends"])
                    continue
                row["conv_id"] = min(row["conv_id"], piece["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    row[name] += piece[name]
                if piece["ends"]:
                    digest.update((("," if any_ends else "") + piece["ends"]).encode())
                    any_ends = True
        if row is not None:
            yield done()

    return pieces.repartition("node").sortWithinPartitions("node", "part").mapInArrow(merge, _PIECE)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree of ``conversations``: one for each distinct sequence of first turns, the empty one included.

    ``conversations`` has one row per ``conv_id`` with ``ids``, its turns as
    ``turn_ids`` gives them; null or empty for a conversation without turns, which
    belongs to the root alone. A node is named by ``conv_id``, the smallest member
    (conversation that starts with it), and ``depth``, its number of turns.
    Returned with it: ``parent_conv_id`` (null for the root); ``n_convs``, its
    members; ``n_children``; ``n_leaves``, the childless nodes of its subtree,
    itself included; ``saved_tokens``, the bytes of turns that need no second
    reading if every node of the subtree is read once; and ``ends_sha256``, the
    digest of the ids of the conversations that end there, in ascending order
    with commas between them. An empty table has no nodes.
    """
    keys = stored(conversations.select("conv_id", F.coalesce(F.unhex(F.array_join("ids", "")), F.lit(b"")).alias("key")), "tree-keys")
    turns = keys.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    trees = min(MOST_TREES, 1 + turns // ID_BYTES // TREE_TURNS)
    dealt = stored(keys.repartitionByRange(trees, "key", "conv_id").withColumn("part", F.spark_partition_id()), "tree-parts")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [-1 if y is None else common_length(x, y) // ID_BYTES for x, y in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, pa.int32())], ["part", "turns"])

    ends = dealt.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    ends = ends.select("part", "low", F.lag("high").over(Window.orderBy("part")).alias("before"))
    before = {r["part"]: r["turns"] for r in sorted(ends.mapInArrow(shared, "part int, turns int").collect())}
    after = dict(zip(before, list(before.values())[1:]))

    def nodes(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part = group[0].as_py()
        return pa.Table.from_pylist(list(_tree_nodes(table["key"].to_pylist(), table["conv_id"].to_pylist(), part, before[part], after.get(part, -1))), _PIECE_SCHEMA)

    pieces = stored(dealt.groupBy("part").applyInArrow(nodes, _PIECE), "tree-pieces")
    edges = stored(_merged(pieces.where("node is not null")), "tree-edges")
    found = pieces.where("node is null").union(edges)
    first = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("first"))
    below_edges = found.where("parent is not null").drop("parent_conv_id").join(first, "parent").withColumnRenamed("first", "parent_conv_id")
    return found.where("parent is null").select(_COLUMNS).union(below_edges.select(_COLUMNS))
