"""Runs of repeated words, against a search of every period."""

import hashlib
import random

from blotter.llm.periodic_runs import collapse_runs, run_digests


def every_run(words):
    """Start, length and period of all runs, by trying every period at every word."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                stretch = words[i - q : j]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    found.append((i - q, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_text(rnd):
    """Made up: a few words, so that many periods overlap, nest and meet."""
    words = []
    for _ in range(rnd.randint(1, 6)):
        unit = [rnd.choice("ab" if rnd.random() < 0.5 else "abcdefgh") for _ in range(rnd.choice([1, 2, 3, 5, 8, 9, 16, 17, 33, 40]))]
        if rnd.random() < 0.3:
            unit = unit * rnd.randint(2, 4) + [rnd.choice("abc")]
        words += (unit * rnd.randint(1, 12))[: rnd.randint(1, 160)]
    return words


def test_runs_equal_a_search_of_every_period(spark):
    rnd = random.Random(8)
    cases = [repetitive_text(rnd) for _ in range(250)] + [["x"] * n for n in (23, 24, 25, 3000)] + [[], ["é"] * 30, ["A", "a"] * 20]
    rows = [(i, rnd.choice([" ", "\n\t "]).join(w) + " ", "x", 1) for i, w in enumerate(cases)] + [(None, None, "x", 1), (0, " \r\n", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        found = every_run(words)
        gone = {w for s, m, q in found for w in range(s + q, s + m)}
        want.append((i, len(words), found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(r[2]) for r in want) > 300


def test_digests_name_the_most_repetitive_run(spark):
    words = ["s"] + ["a", "b", "c"] * 9 + ["t"] + ["d"] * 30
    row = run_digests(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(row) == (1, 2, 29, 30, 1, 30000, sha("1,27,3\n29,30,1\n"), sha("s a b c t d"))
    none = run_digests(spark.createDataFrame([(2, None)], "doc_id long, text string")).first()
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_an_empty_table_has_no_runs(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
