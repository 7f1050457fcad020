"""An adaptive radix tree over byte strings, for one partition's share of the keys."""

from __future__ import annotations


class Node:
    """A branch: the bytes that all keys below it share, the values that end there, and the next nodes by byte.

    A few next nodes stand in a list beside their bytes. Beyond ``LISTED`` an
    index of 256 bytes leads to the list; beyond ``INDEXED`` the list itself has
    256 places.
    """

    __slots__ = ("shared", "values", "used", "nodes")
    LISTED, INDEXED = 16, 48

    def __init__(self, shared: bytes):
        self.shared = shared
        self.values: list[int] = []
        self.used: bytearray | None = bytearray()
        self.nodes: list[Node | None] = []

    def next(self, byte: int) -> Node | None:
        if self.used is None:
            return self.nodes[byte]
        if len(self.used) <= self.LISTED:
            at = self.used.find(byte)
            return self.nodes[at] if at >= 0 else None
        at = self.used[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace a next node, in a larger layout if this one is full."""
        if self.used is None:
            self.nodes[byte] = node
            return
        listed = len(self.used) <= self.LISTED
        at = self.used.find(byte) if listed else self.used[byte] - 1
        if at >= 0:
            self.nodes[at] = node
            return
        if len(self.nodes) == self.INDEXED:
            nodes: list[Node | None] = [None] * 256
            for known, at in enumerate(self.used):
                if at:
                    nodes[known] = self.nodes[at - 1]
            nodes[byte] = node
            self.used, self.nodes = None, nodes
            return
        if listed and len(self.nodes) == self.LISTED:
            index = bytearray(256)
            for at, known in enumerate(self.used):
                index[known] = at + 1
            self.used, listed = index, False
        self.nodes.append(node)
        if listed:
            self.used.append(byte)
        else:
            self.used[byte] = len(self.nodes)

    def following(self) -> list[tuple[int, Node]]:
        """All next nodes with their bytes."""
        if self.used is None:
            return [(byte, node) for byte, node in enumerate(self.nodes) if node is not None]
        if len(self.used) <= self.LISTED:
            return list(zip(self.used, self.nodes, strict=True))
        return [(byte, self.nodes[at - 1]) for byte, at in enumerate(self.used) if at]


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: int) -> None:
    """Put ``value`` under ``key``. The root shares no bytes, so it is never split."""
    node, depth = root, 0
    while depth < len(key):
        byte = key[depth]
        found = node.next(byte)
        depth += 1
        if found is None:
            found = Node(key[depth:])
            node.put(byte, found)
        elif not key.startswith(found.shared, depth):
            same = common_length(found.shared, key[depth:])
            upper = Node(found.shared[:same])
            upper.put(found.shared[same], found)
            found.shared = found.shared[same + 1 :]
            node.put(byte, upper)
            found = upper
        node = found
        depth += len(node.shared)
    node.values.append(value)
