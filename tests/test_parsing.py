"""Field parsing: times, flags and coordinates, including the export's dirt."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import temporal as tf
from blotter.functions.parsing import parse_decimal, parse_flag, parse_wall_clock
from blotter.sources.snapshot import to_canonical


def test_wall_clock(spark):
    cases = {
        "01/05/2016 12:00:00 AM": dt.datetime(2016, 1, 5, 0, 0, 0),
        "03/15/2016 12:00:00 PM": dt.datetime(2016, 3, 15, 12, 0, 0),
        "03/13/2016 02:30:00 AM": dt.datetime(2016, 3, 13, 2, 30, 0),
        "12/31/2016 11:59:59 PM": dt.datetime(2016, 12, 31, 23, 59, 59),
        "1/5/2016 1:02:03 pm": dt.datetime(2016, 1, 5, 13, 2, 3),
        "02/30/2016 01:00:00 AM": None,
        "02/29/2015 01:00:00 AM": None,
        "13/01/2016 01:00:00 AM": None,
        "01/01/2016 13:00:00 PM": None,
        "01/01/2016 00:30:00 AM": None,
        "01/01/2016 01:60:00 AM": None,
        "01/05/2016 03:15:00 PM\n": None,
        "01/05/2016 03:15:00 PM\r\n": None,
        "2016-01-05T10:00:00": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_wall_clock("t").alias("ts")).collect()}
    assert got == cases
    hours = df.select(tf.hour_of(parse_wall_clock("t")).alias("h")).where(F.col("h").isNotNull())
    assert sorted(r["h"] for r in hours.collect()) == [0, 2, 12, 13, 23]


def test_flags_and_coordinates(spark):
    flags = {"true": True, "false": False, "TRUE": None, "False": None, "Y": None, "": None, " true": None}
    df = spark.createDataFrame([(k,) for k in flags] + [(None,)], "f string")
    got = {r["f"]: r["v"] for r in df.select("f", parse_flag("f").alias("v")).collect()}
    assert got == {**flags, None: None}
    nums = {"41.70": 41.7, " 41.7 ": 41.7, "0": 0.0, "-87.6": -87.6, "n/a": None, "NaN": None,
            "Infinity": None, "": None, " ": None, "1e999": None}
    df = spark.createDataFrame([(k,) for k in nums], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_decimal("s").alias("v")).collect()}
    assert got == nums


def test_coordinates_are_kept_only_in_pairs(spark):
    rows = [(1, "41.7", "n/a"), (2, "NaN", "-87.6"), (3, "41.70", "-87.60"), (4, "0", "0")]
    df = spark.createDataFrame(rows, "id bigint, latitude string, longitude string").select(
        "id", F.lit(None).cast("string").alias("date_text"), F.lit("X").alias("primary_type"),
        F.lit("true").alias("arrest"), "latitude", "longitude", F.lit(None).cast("string").alias("updated_on"))
    got = {r["incident_id"]: (r["lat"], r["lon"]) for r in to_canonical(df).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (41.7, -87.6), 4: (0.0, 0.0)}


def test_bands_and_months(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = {r["h"]: r["b"] for r in df.select("h", tf.band_label("h").alias("b")).collect()}
    assert got[0] == "0-4" and got[3] == "0-4" and got[4] == "4-8" and got[20] == "20-00" and got[23] == "20-00"
    months = spark.range(0, 14).select(F.col("id").cast("int").alias("m"))
    names = {r["m"]: r["n"] for r in months.select("m", tf.month_name("m").alias("n")).collect()}
    assert names[1] == "January" and names[12] == "December" and names[0] is None and names[13] is None


def test_quality_threshold(spark, data_dir):
    import pytest

    from blotter.operators.cleaning import DataQualityError, data_quality_summary, enforce_quality
    from blotter.sources.tables import read_table

    summary = data_quality_summary(read_table(spark, f"{data_dir}/odd", "incident_reports")).collect()
    shares = {r["check_name"]: r["share"] for r in summary}
    assert shares["rows"] == 1.0 and 0 < shares["repeated_row"] < 1
    assert enforce_quality(summary, 1.0) == []
    with pytest.raises(DataQualityError):
        enforce_quality(summary, {"no_point": 0.0})
    assert enforce_quality(summary, {"no_point": 0.0}, action="warn")[0][0] == "no_point"
