"""Incremental ingest of export files as they arrive.

New export files land in an incoming folder as Parquet files of raw lines
(``line_id, file_name, line_no, line``), each export file whole inside one
Parquet file. A file stream picks up the files not yet ingested; its
checkpoint records which ones are done, so a restart resumes where the last
committed batch ended and a file is never applied twice or skipped. Each
batch is classified as in the batch ingest (headers, blank and bad lines);
its good lines become a delta of the current incident table, merged on read
by ``incident_id`` (latest ``updated_at``, then greatest file name and line
number), and its bad lines a delta of the quarantine. The merges are
idempotent, so a batch replayed after a stop mid-write changes nothing
further, and the final table equals one batch ingest of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.sources import export as ex
from blotter.sources.tables import EXPORT_LINES_SCHEMA
from blotter.sources.versioned import VersionedTable

INCIDENT_TABLE_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("solved", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class ExportIngest:
    """Tables of one incremental ingest below ``work_dir`` and its ``foreachBatch`` step.

    Each batch writes only its own rows: the current version of every record
    it contains (a delta of the incident table) and its bad lines (a delta of
    the quarantine). Every ``compact_every`` batches those of both tables are
    merged.
    """

    def __init__(self, spark: SparkSession, work_dir: str, layout: ex.ExportLayout = ex.STANDARD_LAYOUT,
                 compact_every: int = 10):
        base = work_dir.rstrip("/")
        self.spark = spark
        self.layout = layout
        self.compact_every = compact_every
        self.incidents = VersionedTable(spark, f"{base}/incidents", INCIDENT_TABLE_SCHEMA,
                                        ["incident_id"], ex.EXPORT_VERSION_ORDER)
        self.quarantine = VersionedTable(spark, f"{base}/quarantine", QUARANTINE_SCHEMA,
                                         ["line_id"], ["file_name", "line_no"], pieces=1)
        self.checkpoint = f"{base}/_checkpoints/ingest"

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = ex.classify_lines(batch, self.layout).persist()
        try:
            self.quarantine.write_delta(ex.bad_rows(classified), batch_id)
            self.incidents.write_delta(ex.current_from_export(ex.good_rows(classified, self.layout)), batch_id)
        finally:
            classified.unpersist()
        self.quarantine.settle(batch_id, self.compact_every)
        self.incidents.settle(batch_id, self.compact_every)

    def table(self) -> DataFrame:
        return self.incidents.read()

    def quarantined(self) -> DataFrame:
        return self.quarantine.read()


def start_export_ingest(
    spark: SparkSession,
    incoming_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    layout: ex.ExportLayout = ex.STANDARD_LAYOUT,
) -> StreamingQuery:
    """Start (or resume) the incremental ingest of the files in ``incoming_dir``."""
    ingest = ExportIngest(spark, work_dir, layout)
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(incoming_dir).writeStream.foreachBatch(ingest.merge_batch).option(
        "checkpointLocation", ingest.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
