"""The stages of the corpus pipeline on small invented tables."""

import random

import pytest

import corpus_pipeline


def tables(spark, folder, texts):
    """Write ``documents`` with a column of its own and ``labels`` that rate none of them."""
    spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, place string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_copies_and_repeats_go_and_the_rest_is_packed(spark, scratch_dir):
    rnd = random.Random(7)
    text = lambda n: " ".join(f"word{rnd.randrange(10**6)}" for _ in range(n))
    one, passage = text(80), text(40)
    texts = [(1, one), (2, one), (3, f"{text(60)} {passage}"), (4, f"{text(60)} {passage}"), (5, None), (6, ""), (7, text(3000))]
    pieces = corpus_pipeline.run(spark, tables(spark, scratch_dir, texts)).collect()
    assert {r["doc_id"] for r in pieces} == {1, 3, 4, 5, 6, 7}
    tokens = {i: sum(r["length"] for r in pieces if r["doc_id"] == i) for i in (3, 4, 5, 6, 7)}
    assert tokens[4] < 0.7 * tokens[3] and tokens[5] == tokens[6] == 1 and tokens[7] > 2048


def test_no_documents_give_no_pieces(spark, scratch_dir):
    assert corpus_pipeline.run(spark, tables(spark, scratch_dir, [])).collect() == []


@pytest.mark.parametrize("stage", range(3))
def test_filtering_stages_keep_the_columns(spark, scratch_dir, stage):
    folder = tables(spark, scratch_dir, [(1, "a clean text about the sea and the hills"), (None, "no id")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.STAGES[stage][1](spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == 2
