"""Rows picked by id: the filter before the join drops no row that counts."""

from blotter.llm import storage


def test_rows_of_ids_equal_a_plain_join(spark, monkeypatch):
    rows = spark.range(-2000, 2000).selectExpr("id * 7919 as doc_id", "cast(id as string) as text").unionByName(
        spark.createDataFrame([(None, "no id"), (7919, "again")], "doc_id long, text string"))
    ids = spark.range(-2000, 4000, 13).selectExpr("id * 7919 as doc_id")
    want = sorted(map(tuple, rows.join(ids, "doc_id", "left_semi").collect()))
    assert len(want) > 300
    assert sorted(map(tuple, storage.rows_of_ids(rows, ids, "doc_id").collect())) == want
    # More ids than the filter has room for.
    monkeypatch.setattr(storage, "MOST_FILTER_BITS", 64)
    assert sorted(map(tuple, storage.rows_of_ids(rows, ids, "doc_id").collect())) == want


def test_no_ids_no_rows(spark):
    rows = spark.range(10).withColumnRenamed("id", "doc_id")
    assert storage.rows_of_ids(rows, rows.limit(0), "doc_id").count() == 0 == storage.rows_of_ids(rows.limit(0), rows, "doc_id").count()
