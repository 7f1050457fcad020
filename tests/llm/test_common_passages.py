"""Passages that very many texts share."""

import random

from pyspark.sql import functions as F

from blotter.llm import repeats
from tests.llm.test_operators import brute_force_repeats


def test_surroundings_of_a_common_passage_do_not_meet_in_one_place(spark, monkeypatch):
    # invented: every text holds the passage between letters of its own
    rnd = random.Random(8)
    letters = lambda: "".join(rnd.choice("abcdefgh ") for _ in range(90))
    passage = letters() + letters()
    texts = [(i, letters() + passage + letters()) for i in range(3000)]
    tables = []

    def stored(df, name, store=repeats.stored):
        tables.append(store(df, name))
        return tables[-1]

    monkeypatch.setattr(repeats, "stored", stored)
    found = repeats.repeat_digests(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found) == brute_force_repeats(texts)
    together = tables[0].where("not whole").groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
    assert together < 1000
