"""Schemas of the input tables and a typed reader for them.

Tables are read with an explicit schema, never inferred, so a scan only ever
reads the columns a query uses (Spark prunes the Parquet columns and pushes
filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 columns of the incident export, in export order, as the snapshot stores them.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.StringType()),
    T.StructField("domestic", T.StringType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.IntegerType()),
    T.StructField("y_coordinate", T.IntegerType()),
    T.StructField("incident_year", T.IntegerType()),
    T.StructField("updated_on", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("location", T.StringType()),
])

# Raw export files, one row per physical line.
EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Typed messages of the report feed.
FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("updated_on", T.TimestampNTZType()),
])

# The canonical incident row every analysis works on.
CANONICAL_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("solved", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

SCHEMAS = {
    "incident_reports": SNAPSHOT_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "report_feed": FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
