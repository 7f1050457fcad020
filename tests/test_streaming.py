"""Streams over the feed and the export files equal their batch counterparts, stops included."""

import glob
import time

from pyspark.sql import functions as F

from blotter.operators.feed import feed_current_records, first_deliveries
from blotter.plans import analyses as an
from blotter.plans.batch import ingest_export_files
from blotter.sources.tables import read_table
from blotter.streaming.feed import (
    FeedTables,
    start_feed_dedup,
    start_feed_upsert,
    start_windowed_counts,
    windowed_counts_table,
)
from tests.helpers import as_bag, rows_of


def _split_feed(spark, data_dir, out, parts=6):
    feed = read_table(spark, f"{data_dir}/odd", "report_feed")
    feed.repartition(parts, F.pmod(F.xxhash64("msg_id"), F.lit(parts))).write.parquet(out)
    return feed


def test_feed_upsert_equals_batch(spark, data_dir, scratch_dir):
    feed = _split_feed(spark, data_dir, f"{scratch_dir}/in")
    q = start_feed_upsert(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", max_files_per_trigger=1)
    q.awaitTermination()
    tables = FeedTables(spark, f"{scratch_dir}/work")
    files = glob.glob(f"{scratch_dir}/in/*.parquet")
    assert len(files) > 1 and len(tables.current.deltas()) == len(files)
    batch = feed_current_records(feed)
    assert as_bag(rows_of(tables.current.read())) == as_bag(rows_of(batch))
    counts = tables.category_counts.read()
    assert as_bag(rows_of(counts)) == as_bag(rows_of(an.category_ranking(batch)))
    bands = tables.band_counts.read()
    assert as_bag(rows_of(bands)) == as_bag(rows_of(an.time_band_counts(batch)))


def test_feed_upsert_survives_stops(spark, data_dir, scratch_dir):
    feed = _split_feed(spark, data_dir, f"{scratch_dir}/in", parts=8)
    for wait in (1.5, 2.5):
        q = start_feed_upsert(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", max_files_per_trigger=1,
                              available_now=False, processing_time="0 seconds", with_counts=False)
        deadline = time.time() + wait
        while q.isActive and time.time() < deadline:
            time.sleep(0.05)
        q.stop()
    q = start_feed_upsert(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", max_files_per_trigger=1,
                          with_counts=False)
    q.awaitTermination()
    got = FeedTables(spark, f"{scratch_dir}/work").current.read()
    assert as_bag(rows_of(got)) == as_bag(rows_of(feed_current_records(feed)))


def test_feed_dedup_keeps_first_arrival(spark, data_dir, scratch_dir):
    feed = _split_feed(spark, data_dir, f"{scratch_dir}/in")
    q = start_feed_dedup(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", max_files_per_trigger=2)
    q.awaitTermination()
    got = FeedTables(spark, f"{scratch_dir}/work").deliveries.read()
    want = first_deliveries(feed).select("id", "updated_on", "msg_id", "received_at")
    assert as_bag(rows_of(got)) == as_bag(rows_of(want))


def test_compaction_keeps_the_table(spark, data_dir, scratch_dir):
    from blotter.streaming.feed import UpsertSink

    feed = _split_feed(spark, data_dir, f"{scratch_dir}/in", parts=8)
    tables = FeedTables(spark, f"{scratch_dir}/work")
    q = start_feed_upsert(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", max_files_per_trigger=1,
                          with_counts=False)
    q.awaitTermination()
    before = as_bag(rows_of(tables.current.read()))
    tables.current.compact(10_000)
    assert tables.current.deltas() == [] and tables.current.latest()[0] == 10_000
    assert as_bag(rows_of(tables.current.read())) == before == as_bag(rows_of(feed_current_records(feed)))
    # Replaying a batch after compaction changes nothing.
    UpsertSink(tables.current, prepare=None)(tables.current.read(), 10_001)
    assert as_bag(rows_of(tables.current.read())) == before


def test_upsert_twice_changes_nothing(spark, data_dir):
    from blotter.operators.feed import upsert_feed_into_incidents

    from blotter.plans import jobs

    feed = read_table(spark, f"{data_dir}/odd", "report_feed")
    once = upsert_feed_into_incidents(jobs.current_incidents(spark, f"{data_dir}/odd"), feed)
    twice = upsert_feed_into_incidents(once.drop("source"), feed)
    assert as_bag(rows_of(once.drop("source"))) == as_bag(rows_of(twice.drop("source")))


def test_replayed_batch_does_not_double_count(spark, data_dir, scratch_dir):
    from blotter.streaming.feed import UpsertSink

    feed = read_table(spark, f"{data_dir}/odd", "report_feed")
    parts = feed.randomSplit([0.5, 0.5], seed=3)
    tables = FeedTables(spark, f"{scratch_dir}/work")
    derived = {"category_counts": (tables.category_counts, an.category_ranking),
               "outcomes": (tables.outcome_counts, an.outcomes_by_location)}
    from blotter.operators.feed import canonical_feed

    sink = UpsertSink(tables.current, prepare=canonical_feed, derived=derived)
    sink(parts[0], 0)
    sink(parts[1], 1)
    sink(parts[1], 1)  # the same batch again, as after a stop before its commit
    want = feed_current_records(feed)
    assert as_bag(rows_of(tables.current.read())) == as_bag(rows_of(want))
    assert as_bag(rows_of(tables.category_counts.read())) == as_bag(rows_of(an.category_ranking(want)))
    assert as_bag(rows_of(tables.outcome_counts.read())) == as_bag(rows_of(an.outcomes_by_location(want)))


def test_windowed_counts_add_up_over_batches(spark, data_dir, scratch_dir):
    feed = _split_feed(spark, data_dir, f"{scratch_dir}/in", parts=3)
    # An allowance longer than the data keeps every day open.
    start_windowed_counts(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", lateness="20000 days",
                          max_files_per_trigger=1).awaitTermination()
    timed = feed.where("occurred_at is not null")
    want = timed.groupBy(F.to_date("occurred_at").alias("day"), F.expr("nullif(primary_type, '')").alias("category")).count()
    assert as_bag(rows_of(windowed_counts_table(spark, f"{scratch_dir}/work"))) == as_bag(rows_of(want))
