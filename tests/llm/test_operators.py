"""Corpus operators on small invented rows, odd ones included, against plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import bpe, fingerprints, language_model, licenses, near_duplicates, neighbours, packing, quality, repeats, url_rules

LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(9000))
PASSAGE = "this sentence of the invented passage stands in several of the texts, word for word, and is over one hundred bytes long. "
#: Made up for the tests.
TEXTS = [
    (5, "the cat sat on the mat and looked at the dog"), (1, None), (2, ""), (3, " \t\n"), (4, "word"),
    (6, "the cat sat on the mat and looked at the dog"), (7, LONG), (8, LONG + " end"), (9, PASSAGE + "é one"), (10, "à " + PASSAGE + PASSAGE),
    (11, "Released under the MIT License. <|endoftext|> aaaaaaaaaaa"), (11, "Released under the MIT License. <|endoftext|> aaaaaaaaaaa"), (None, "no id"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names the operators use themselves
    rows = [(i, t, "x", 1, [0]) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, place int, spans array<int>").repartition(3)


def test_encoding_equals_the_tokenizers_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    want = []
    for i, t in TEXTS:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in bpe.encode_digests(docs, vocabulary).collect())


def test_packed_pieces_fill_sequences_without_gaps(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, capacity=512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1].tolist()] and ends[-1] <= 512
    assert len({(r["doc_id"], r["piece"]) for r in rows if r["doc_id"] == 7}) == max(r["piece"] for r in rows if r["doc_id"] == 7) + 1


def test_near_duplicates(docs):
    found = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[6] == (5, False) and found[8] == (7, False) and found[5] == (5, True)
    assert found[2] == (2, True) and found[3] == (3, True) and found[None] == (None, True)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, 2, 3, 4, 5, 7, 9, 10, 11, None]))


def brute_force_repeats(texts, length=repeats.LENGTH):
    seen, out = set(), []
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            window = data[a : a + length]
            if window in seen:
                gone[a : a + length] = True
            seen.add(window)
        out.append((i, len(data), int(gone.sum()), hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()))
    return out


def test_repeats_equal_brute_force(spark, docs):
    rnd = random.Random(4)
    blocks = ["".join(rnd.choice("abé ") for _ in range(rnd.randint(60, 260))) for _ in range(6)] + ["a" * 150]
    texts = [(i, "".join(rnd.choice(blocks)[rnd.randint(0, 30) :] for _ in range(rnd.randint(0, 6)))) for i in range(60)]
    found = repeats.repeat_digests(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found) == brute_force_repeats(texts)
    shorter = repeats.without_repeats(docs)
    assert shorter.columns == docs.columns and shorter.count() == len(TEXTS)
    assert {r["doc_id"]: r["text"] for r in shorter.collect()}[1] is None


def test_model_scores(docs):
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    assert rows[1]["n_tokens"] == 1 and rows[4]["n_tokens"] == 2 and not rows[None]["held_out"]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 10 == 0) for i, r in rows.items() if i is not None)
    assert all(r["score"] < 0 for r in rows.values())


def test_mixture_weights_follow_the_better_estimate():
    level = np.array([0, 3, 3, 5])
    weights = language_model.learn_weights(level, np.array([0, 0.5, 0.4, 1e-6]), np.array([0.1, 1e-3, 1e-3, 0.3]), 1e-6, np.array([50, 80, 80, 90]))
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0 and weights[3, 0] > 0.9 and weights[5, 1] > 0.9


def test_words_that_reach_a_new_frequency_class_keep_their_weights(spark):
    # invented: with the texts that teach the weights, "the" is seen more than 1024 times, without them less often
    folds = [zlib.crc32(str(i).encode()) % 10 for i in range(1200)]
    assert sum(f > 1 for f in folds) < 1024 <= sum(f > 0 for f in folds)
    texts = spark.createDataFrame([(i, "the cat sat") for i in range(1200)], "doc_id long, text string")
    assert language_model.score_documents(texts).agg({"score": "min"}).first()[0] > -0.5


def test_fingerprints(docs):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert rows[5]["fingerprint"] == rows[6]["fingerprint"] and rows[7]["near_next"] > 0.95 and rows[1]["n_chars"] == 0
    edited = "the cat sat on the mat" + "the cat sat on the mat"
    assert rows[5]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_licenses(docs):
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[11]["labels"], rows[11]["n_base"], rows[11]["first_word"], rows[11]["score"]) == ("mit", 1, 1, 1.0)
    assert rows[1]["n_words"] == 0 and rows[5]["labels"] == ""


def test_license_variants_are_told_apart(spark):
    # invented texts around the wording of common notices
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    want = {
        cc.format(""): "cc-by", cc.format(" (CC BY)"): "cc-by", cc.format("-NonCommercial"): "cc-by-nc", cc.format("-ShareAlike"): "cc-by-sa", cc.format("-NoDerivatives"): "cc-by-nd",
        cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa", cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd", cc.format("-NonCommercial-ShareAlike (see below)"): "cc-by-nc-sa",
        cc.format("-Non-Commercial"): "cc-by-nc", "Licensed under the GNU General Public License version 2": "gpl-2", "Licensed under the GNU General Public License, version 3": "gpl-3",
        "Licensed under the GNU General Public License version 1": "", gnu.format(""): "gpl", gnu.format("Lesser "): "lgpl", gnu.format("Affero "): "agpl",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert dict(zip(want, (r["labels"] for r in found), strict=True)) == want


def test_grades_separate_held_out_texts(spark):
    # invented ratings: "vile" marks what is toxic
    rnd = random.Random(2)
    text = lambda bad: " ".join(rnd.choice(["sun", "sea", "hill", "tree", "road"]) for _ in range(20)) + (" vile" if bad else "")
    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    graded = quality.grade_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("doc_id >= 300").collect()
    assert sum(r["kept"] == (r["doc_id"] % 4 != 0) for r in graded) > 290
    assert all(r["kept"] for r in quality.grade_documents(spark.createDataFrame(rows[:5], "doc_id long, text string"), labels.limit(0)).collect())


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8))
    vectors[700:760] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8), (5150, [1.0]), (None, [1.0] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf_rows=50).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.lexsort((np.arange(1500), -scores))[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://B.A.org/xy?q", "http://a.org/y", "https://aa.org/x", "a.org/x", None, "http://org", "http://c.com/"]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["a.org/x", "org/", "org/", None, None, None, None] and found[0]["verdict"] == "block" and found[3]["host"] == ""


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    for made in (bpe.encode_digests(none, vocabulary), packing.pack_documents(none, vocabulary), near_duplicates.near_duplicates(none), repeats.repeat_digests(none), language_model.score_documents(none), fingerprints.fingerprint_documents(none), licenses.scan_licenses(none)):
        assert made.count() == 0
