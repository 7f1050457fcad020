"""The stored deliveries hold no repeats of what arrived in earlier batches."""

from blotter.streaming.feed import FeedTables, start_feed_dedup


def test_repeats_are_not_stored_again(spark, data_dir, scratch_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/report_feed.parquet").where("id is not null and updated_on is not null").limit(50)
    for _ in range(2):  # the same messages arrive twice, in two files
        feed.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    start_feed_dedup(spark, f"{scratch_dir}/feed", f"{scratch_dir}/work", max_files_per_trigger=1).awaitTermination()
    table = FeedTables(spark, f"{scratch_dir}/work").deliveries
    stored = [spark.read.schema(table.schema).parquet(path).count() for path in table.deltas()]
    assert stored == [feed.select("id", "updated_on").distinct().count(), 0]
    assert table.read().count() == stored[0]
