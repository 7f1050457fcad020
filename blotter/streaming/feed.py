"""Structured Streaming jobs over the report feed.

The feed is read as a file stream of Parquet files (new files are new
messages). Every job keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch and never loses or repeats a
file. Keyed tables are maintained by :class:`UpsertSink` from
``foreachBatch``: each batch writes only its own winners per key, readers merge
the stored batches by a max per key, and older batches are merged into ever
larger folders (see :mod:`blotter.sources.versioned`); because the merge is
idempotent, a batch replayed after a stop mid-write changes nothing further. Result tables that
depend on the current records (category counts, band counts, outcome counts)
are kept by differences: each batch counts the old and new versions of the
records it touches and adds the difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.feed import FEED_VERSION_ORDER, canonical_feed
from blotter.operators.zones import ZoneModel, with_nearest_zone
from blotter.functions.parsing import has_micro_degrees, micro_degrees
from blotter.plans import analyses as an
from blotter.sources.tables import FEED_SCHEMA
from blotter.sources.versioned import VersionedTable

FEED_RECORD_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("solved", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

WINDOWED_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("n", T.LongType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("updated_on", T.TimestampNTZType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def feed_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed messages as a stream from the Parquet files in ``source_dir`` (optionally filtered by ``glob``)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def feed_table_source(spark: SparkSession, table: str) -> dict[str, str | None]:
    """Where a stream finds the files of a stored feed table: ``source_dir`` and ``glob``.

    A table may be a folder of part files or a single file, which a stream can
    only name by a filter on its folder. A table that is absent raises an error.
    """
    files = spark.read.schema(FEED_SCHEMA).parquet(table).inputFiles()
    folder, _, name = table.rstrip("/").rpartition("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}"):
        return {"source_dir": folder, "glob": name}
    return {"source_dir": table, "glob": None}


def count_changes(new: DataFrame, old: DataFrame, count: str = "n") -> DataFrame:
    """Per key, counts of ``new`` minus counts of ``old``; keys whose count did not change are dropped."""
    keys = [c for c in new.columns if c != count]
    signed = new.unionByName(old.withColumn(count, -F.col(count)))
    return signed.groupBy(*keys).agg(F.sum(count).alias(count)).where(F.col(count) != 0)


class UpsertSink:
    """``foreachBatch`` function merging each micro-batch into a keyed table.

    The batch's own winners per key are written as a delta of ``table``;
    every ``compact_every`` batches the deltas are merged.
    ``derived`` maps a name to a count table and a counting function of
    current rows. Count tables are kept by differences: the previous rows of
    the keys the batch touches are looked up (as of the previous batch, so a
    replay sees the same state), both they and their new versions are
    counted, and the difference is written as a delta of the count table.
    With ``only_changes`` a batch leaves out winners that the table's own rows
    beat or equal. Writes and shuffles follow the batch; looking up previous
    rows reads the pieces of the table in which the batch's keys can be.
    """

    def __init__(
        self,
        table: VersionedTable,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        derived: dict[str, tuple[VersionedTable, Callable[[DataFrame], DataFrame]]] | None = None,
        compact_every: int = 10,
        only_changes: bool = False,
    ):
        self.table = table
        self.columns = [f.name for f in table.schema.fields]
        self.prepare = prepare
        self.derived = derived or {}
        self.compact_every = compact_every
        self.only_changes = only_changes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        table = self.table
        winners = table.pick(rows.select(*self.columns), table.keys, table.order, self.columns).persist()
        try:
            if self.derived:
                old = table.read_keys(winners.select(*table.keys), as_of=batch_id - 1).persist()
                new = table.pick(old.unionByName(winners), table.keys, table.order, self.columns)
                for counts, fn in self.derived.values():
                    counts.write_delta(count_changes(fn(new), fn(old)), batch_id)
                old.unpersist()
            changes = winners
            if self.only_changes:
                known = table.read_keys(winners.select(*table.keys), as_of=batch_id - 1)
                changes = table.pick(known.unionByName(winners), table.keys, table.order, self.columns).subtract(known)
            table.write_delta(changes, batch_id)
        finally:
            winners.unpersist()
        for stored in (table, *(counts for counts, _ in self.derived.values())):
            stored.settle(batch_id, self.compact_every)


def _start(stream: DataFrame, sink: Callable, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


CATEGORY_COUNT_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("n", T.LongType()),
])
BAND_COUNT_SCHEMA = T.StructType([
    T.StructField("band_start", T.IntegerType()),
    T.StructField("band", T.StringType()),
    T.StructField("n", T.LongType()),
])
OUTCOME_COUNT_SCHEMA = T.StructType([
    T.StructField("solved", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


class FeedTables:
    """The tables of one feed-processing deployment below ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        base = work_dir.rstrip("/")
        self.spark = spark
        self.base = base
        self.current = VersionedTable(spark, f"{base}/current_records", FEED_RECORD_SCHEMA,
                                      ["incident_id"], FEED_VERSION_ORDER)
        self.category_counts = VersionedTable(spark, f"{base}/category_counts", CATEGORY_COUNT_SCHEMA,
                                              ["category"], pick="sum", pieces=1)
        self.band_counts = VersionedTable(spark, f"{base}/time_band_counts", BAND_COUNT_SCHEMA,
                                          ["band_start", "band"], pick="sum", pieces=1)
        self.outcome_counts = VersionedTable(spark, f"{base}/outcomes_by_location", OUTCOME_COUNT_SCHEMA,
                                             ["solved", "lat", "lon"], pick="sum", pieces=1)
        self.deliveries = VersionedTable(spark, f"{base}/first_deliveries", DELIVERY_SCHEMA,
                                         ["id", "updated_on"], ["received_at", "msg_id"], pick="earliest")
        self.windowed = VersionedTable(spark, f"{base}/windowed_counts", WINDOWED_SCHEMA, ["day", "category"], ["n"],
                                       pieces=1)
        self.checkpoint = f"{base}/_checkpoints"


def start_feed_upsert(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    with_counts: bool = True,
) -> StreamingQuery:
    """Start the stream that upserts feed messages into the current-records table.

    The latest ``updated_at`` wins, ties to the greatest ``msg_id``; older
    versions arriving late and repeated deliveries change nothing. With
    ``with_counts`` the category, band and outcome counts of the current
    records are kept up to date in the same batches.
    """
    tables = FeedTables(spark, work_dir)
    derived = {}
    if with_counts:
        derived = {
            "category_counts": (tables.category_counts, an.category_ranking),
            "time_band_counts": (tables.band_counts, an.time_band_counts),
            "outcomes_by_location": (tables.outcome_counts, an.outcomes_by_location),
        }
    sink = UpsertSink(tables.current, prepare=canonical_feed, derived=derived)
    stream = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    return _start(stream, sink, f"{tables.checkpoint}/upsert", available_now, processing_time)


def start_feed_dedup(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream keeping the first arrival of every delivery (``id``, ``updated_on``).

    The earliest ``received_at`` wins, ties to the smallest ``msg_id``, so the
    result does not depend on batch boundaries or processing order.
    """
    tables = FeedTables(spark, work_dir)
    sink = UpsertSink(tables.deliveries, only_changes=True)
    stream = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    return _start(stream, sink, f"{tables.checkpoint}/dedup", available_now, None)


def start_windowed_counts(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    lateness: str = "7 days",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count messages per category and event-time day, closing a day once the watermark passes it.

    A streaming aggregation with a watermark on ``occurred_at``: Spark keeps
    one running count per open (day, category) in its state store and drops
    messages older than the lateness allowance. Updated counts are merged
    into a snapshot table keyed by (day, category); counts only grow, so the
    greatest count is the current one.
    """
    tables = FeedTables(spark, work_dir)
    ts = F.col("occurred_at")
    # The instant whose UTC wall clock equals the zone-less time, so day windows
    # are calendar days as written whatever the session time zone.
    seconds = (F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600
               + F.minute(ts) * 60 + F.second(ts))
    counts = (
        feed_stream(spark, source_dir, glob, max_files_per_trigger)
        .where(ts.isNotNull())
        .select(F.timestamp_seconds(seconds).alias("event_time"),
                F.when(F.col("primary_type") != "", F.col("primary_type")).alias("category"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
            "category", "n",
        )
    )
    sink = UpsertSink(tables.windowed)
    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{work_dir.rstrip('/')}/_checkpoints/windowed"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def windowed_counts_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return FeedTables(spark, work_dir).windowed.read()


def save_centres(model: ZoneModel, path: str) -> None:
    """Save fitted centres (micro-degrees and degrees) for later scoring."""
    spark = SparkSession.getActiveSession()
    rows = [(i, cx, cy, cx / 1e6, cy / 1e6) for i, (cx, cy) in enumerate(model.centres)]
    spark.createDataFrame(rows, "zone_id int, cx double, cy double, center_lat double, center_lon double") \
        .coalesce(1).write.parquet(path)


def load_centres(spark: SparkSession, path: str) -> list[tuple[float, float]]:
    """Centres saved by :func:`save_centres`, in zone order (k rows)."""
    rows = spark.read.parquet(path).orderBy("zone_id").collect()
    return [(float(r["cx"]), float(r["cy"])) for r in rows]


def start_zone_assignment(
    spark: SparkSession,
    source_dir: str,
    centres_path: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Label every feed message that has a finite position with its nearest saved zone centre.

    The centres are loaded once at start (k rows) and compiled into the
    query; labelled messages are appended to a Parquet file sink, whose commit
    log makes every batch land exactly once.
    """
    centres = load_centres(spark, centres_path)
    if not centres:
        raise ValueError(f"no zone centres saved at {centres_path}")
    msgs = canonical_feed(feed_stream(spark, source_dir, glob, max_files_per_trigger)).where(
        has_micro_degrees("lat", "lon")
    ).select("msg_id", F.col("incident_id").alias("id"), "lat", "lon")
    x = micro_degrees("lat").cast("double")
    y = micro_degrees("lon").cast("double")
    labelled = with_nearest_zone(msgs, {0: centres}, x, y).select("msg_id", "id", "zone_id")
    writer = (labelled.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir.rstrip('/')}/labels")
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/labels"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
