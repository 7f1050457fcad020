"""Documents linked by similar shingle sets, against a comparison of all pairs."""

import random
import time

import numpy as np
import pytest

from blotter.llm import jaccard_join, near_duplicates
from blotter.llm.similar_sets import _kinds


def shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(texts, width, percent=80):
    """Set size and smallest linked id of every text."""
    sets = {i: shingles(t, width) for i, t in texts}
    root = {i: i for i in sets}
    ids = sorted(sets)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return sorted((i, len(sets[i]), top(i)) for i in ids)


def invented_texts(seed):
    """Copies, edited copies, a shared passage and short texts; all words are made up."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randrange(4000)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "é è", "a b c d", "a b c d e"]
    for _ in range(40):
        size = rnd.choice([5, 6, 7, 9, 12, 20, 40, 90, 200])
        base = [word() for _ in range(size)]
        for _ in range(rnd.randint(1, 5)):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, size // 40, size // 25])):
                copy[rnd.choice([0, -1, rnd.randrange(size)])] = word()
            texts.append(" ".join(copy))
    for _ in range(60):
        texts.append(" ".join([word() for _ in range(rnd.randint(0, 30))] + passage + [word() for _ in range(rnd.randint(0, 9))]))
    rnd.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("find", [near_duplicates.near_duplicates, jaccard_join.similar_documents])
@pytest.mark.parametrize("width", [4, 5])
def test_links_equal_a_comparison_of_all_pairs(spark, find, width):
    texts = invented_texts(width)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, keys string, size int").repartition(3)
    found = find(docs, width=width).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == all_pairs(texts, width)


def test_alike_sets_share_a_signature():
    sign = jaccard_join.signatures(80)
    rng = np.random.default_rng(3)
    for size in (5, 6, 8, 9, 10, 19, 45, 80, 130, 400, 2000):
        for shift in (size - -(-8 * size // 9), 0):
            for _ in range(100):
                hashes = rng.integers(0, 1 << 63, 2 * size, np.uint64) * np.uint64(2)
                # as different as the similarity allows: both sets have their own, or one has more than the other
                x, y = hashes[:size], hashes[shift : shift + size] if shift else hashes[: -(-4 * size // 5)]
                keys, counts = sign(np.r_[np.sort(x), np.sort(y)], np.repeat([0, 1], [len(x), len(y)]), 2)
                assert len(np.intersect1d(keys[: counts[0]], keys[counts[0] :]))


def test_rows_without_id_and_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(none).collect() == []
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    found = [tuple(r) for r in jaccard_join.similar_documents(rows).collect()]
    assert sorted(found, key=str) == [(1, 1, 1), (1, 1, 1), (None, 1, None)]


@pytest.mark.parametrize("find", [near_duplicates.near_duplicates, jaccard_join.similar_documents])
def test_a_shared_page_template_costs_no_more_than_its_texts(spark, find):
    # invented pages of 200 words, 120 of which all have in common
    rnd = random.Random(9)
    template = " ".join(f"t{i}" for i in range(120))

    def seconds(n):
        texts = [(i, f"{template} {' '.join(f'w{rnd.randrange(10**9)}' for _ in range(80))}") for i in range(n)]
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        start = time.monotonic()
        assert find(docs).where("component_id != doc_id").count() == 0
        return time.monotonic() - start

    seconds(100)
    few, many = seconds(1500), seconds(6000)
    assert many < 8 * few


def test_one_row_per_distinct_set(spark):
    # invented: ids 1, 3 and a repeated row have one set; 3 has another set of its own, too
    rows = [(1, 7, 70), (3, 7, 70), (1, 7, 70), (3, 8, 80), (4, 9, 90), (5, 9, 91)]
    signed = spark.createDataFrame([(i, 2, low, high, [low], [high]) for i, low, high in rows], "doc_id long, n_shingles long, low long, high long, keys array<long>, parity array<long>")
    kinds, copies = _kinds(signed)
    assert sorted((r["a"], r["keys"], r["parity"]) for r in kinds.collect()) == [(1, [7], [70]), (3, [8], [80]), (4, [9], [90]), (5, [9], [91])]
    assert [tuple(r) for r in copies.collect()] == [(1, 3)]
