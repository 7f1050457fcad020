"""One-pass estimates stay inside their stated error against exact counts."""

from pyspark.sql import functions as F

from blotter.operators import sketches as sk
from blotter.plans import analyses as an
from blotter.plans import jobs


def test_category_estimates_bound_the_truth(spark, data_dir):
    current = jobs.current_incidents(spark, f"{data_dir}/sf0.01")
    exact = {r["category"]: r["n"] for r in an.category_ranking(current).collect()}
    total = sum(exact.values())
    est = {r["category"]: r["n_est"] for r in sk.approx_category_counts(current, max_items_tracked=64).collect()}
    for cat, n_est in est.items():
        assert cat in exact and exact[cat] <= n_est <= exact[cat] + 0.001 * total + 3.5 * total / 64
    for cat, n in exact.items():
        if n >= 0.005 * total:
            assert cat in est


def test_distinct_positions_estimate(spark, data_dir):
    current = jobs.current_incidents(spark, f"{data_dir}/sf0.01")
    exact = {r["category"]: r["c"] for r in current.where(F.col("lat").isNotNull() & F.col("category").isNotNull())
             .groupBy("category").agg(F.countDistinct("lat", "lon").alias("c")).collect()}
    est = {r["category"]: r["positions_est"] for r in sk.approx_distinct_positions(current).collect()}
    assert est.keys() == exact.keys()
    for cat, c in exact.items():
        assert est[cat] == c if c < 100 else abs(est[cat] - c) <= 0.08 * c


def test_heavy_blocks(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r["block"]: r["n_est"] for r in jobs.approx_top_blocks(spark, tables).collect()}
    counts = {r["block"]: r["n"] for r in jobs.sort_by_count(spark, tables).collect()}
    total = sum(counts.values())
    for block, n in counts.items():
        if n >= 0.01 * total:
            assert block in got and abs(got[block] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert block not in got


def test_category_counts_are_within_a_thousandth(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r["category"]: r["n"] for r in jobs.category_ranking(spark, tables).collect()}
    found = {r["category"]: r["n_est"] for r in jobs.approx_category_counts(spark, tables).collect()}
    allowed = sum(exact.values()) / 1000
    assert all(abs(found.get(c, 0) - n) <= allowed for c, n in exact.items()) and set(found) <= set(exact)
