"""Bounds that the near-duplicate and neighbour operators rely on."""

import random

import numpy as np

from blotter.llm import near_duplicates as near
from blotter.llm.neighbours import _blocks
from blotter.llm.similar_sets import parity_sketch


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for shared, own in ((0, 0), (1, 0), (40, 10), (900, 200), (5000, 1)):
        hashes = rng.integers(0, 1 << 63, shared + 2 * own, np.uint64)
        a, b = hashes[: shared + own], np.r_[hashes[:shared], hashes[shared + own :]]
        sketches = parity_sketch(np.r_[a, b], np.repeat([0, 1], [len(a), len(b)]), 2)
        differing = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        assert differing <= 2 * own
        assert differing % 2 == 0


def test_short_texts_apart_from_their_centres_are_linked(spark):
    # invented: of each two texts one has five shingles and the other four of them; the longer ones share the others' words
    rnd = random.Random(6)
    word = lambda: f"w{rnd.randrange(10**9)}"
    words = [word() for _ in range(8)]
    centres = [(i, " ".join([*words[:7], word(), word()])) for i in range(300)]
    docs = spark.createDataFrame([*centres, (1000, " ".join(words)), (1001, " ".join(words[:7]))], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs, width=4).collect()}
    assert found[1000] == found[1001] == 1000 and found[5] == 5


def test_texts_that_share_an_id_are_compared(spark):
    # invented: 1 has two texts, one of them twice; 2 copies the other
    one, other = "a clean text about the sea and the hills", "quite another text about roads and trees"
    docs = spark.createDataFrame([(1, one), (1, other), (1, one), (2, other), (3, "third")], "doc_id long, text string")
    assert sorted(r["text"] for r in near.one_of_each(docs).collect()) == sorted([one, other, "third"])


def test_every_leaf_has_room_in_its_blocks():
    counts = [0, 3, 4, 25, 0, 10, 1, 9, 30, 2]
    first, parts = _blocks(counts, 10)
    held: dict[int, float] = {}
    for count, start, n in zip(counts, first, parts, strict=True):
        for block in range(start, start + n):
            held[block] = held.get(block, 0) + count / n
    assert max(held.values()) <= 10
    assert sorted(held) == list(range(len(held)))
