"""Centres saved by the zone refit label the feed."""

import glob

from blotter.plans import jobs
from blotter.session import shared_dir
from blotter.streaming.feed import feed_table_source, start_zone_assignment


def test_refit_centres_start_the_labelling(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    runs = f"{shared_dir(spark).removeprefix('file:')}/blotter/refresh_zone_fit/*/centres"
    before = set(glob.glob(runs))
    zones = {r["zone_id"] for r in jobs.refresh_zone_fit(spark, tables).collect()}
    (centres,) = set(glob.glob(runs)) - before
    start_zone_assignment(spark, centres_path=centres, out_dir=scratch_dir, **feed_table_source(spark, f"{tables}/report_feed.parquet")).awaitTermination()
    labels = spark.read.parquet(f"{scratch_dir}/labels")
    assert labels.count() > 0
    assert {r["zone_id"] for r in labels.select("zone_id").distinct().collect()} <= zones
