"""The daily update: what moved is listed once, and results and report are replaced."""

import os

import pytest

from blotter.plans import batch as bt
from blotter.sources.tables import FEED_SCHEMA

INCIDENTS = "incident_id bigint, occurred_at timestamp_ntz, category string, solved boolean, lat double, lon double, updated_at timestamp_ntz"


@pytest.fixture
def incidents(spark):
    rows = [(1, "2024-01-05 01:00:00", "THEFT", False, 41.5, -87.5), (2, "2024-02-05 01:00:00", "THEFT", True, 41.5, -87.5),
            (3, None, None, None, None, None)]
    return spark.createDataFrame([(*r, "2024-03-01 00:00:00") for r in rows], INCIDENTS.replace("timestamp_ntz", "string")).selectExpr(
        "incident_id", "cast(occurred_at as timestamp_ntz) occurred_at", "category", "solved", "lat", "lon",
        "cast(updated_at as timestamp_ntz) updated_at")


@pytest.fixture
def feed(spark):
    """Record 1 is solved and renamed, record 9 is new; both arrive twice. Record 2 comes with an old version."""
    rows = [(1, "2024-01-05 01:00:00", "ROBBERY", True, "2024-03-02 00:00:00"), (9, "2024-02-09 13:00:00", "THEFT", False, "2024-03-02 00:00:00"),
            (2, "2024-02-05 01:00:00", "ARSON", True, "2024-02-06 00:00:00")]
    sent = [(i, *row) for i, row in enumerate([*rows, *rows])]
    typed = spark.createDataFrame(sent, "msg_id bigint, id bigint, at string, kind string, arrest boolean, changed string").selectExpr(
        "msg_id", "cast(changed as timestamp_ntz) received_at", "id", "'' case_number", "cast(at as timestamp_ntz) occurred_at", "kind primary_type",
        "arrest", "41.5D latitude", "-87.5D longitude", "cast(changed as timestamp_ntz) updated_on")
    return typed.select(*FEED_SCHEMA.fieldNames())


def test_moved_counts_are_listed_and_results_replaced(spark, scratch_dir, incidents, feed):
    out = f"{scratch_dir}/results"
    bt.update_results_run(incidents, feed.limit(0), out)
    before = open_lines(f"{out}/q1")
    moved = bt.update_results_run(incidents, feed, out, mode="overwrite")
    assert {tuple(r) for r in moved.collect()} == {
        ("q1", "ROBBERY", None, None, None, None, 1),
        ("q2", "12-16", None, None, None, None, 1),
        ("q4", None, True, 41.5, -87.5, 1, 2),
        ("q5", "February", None, None, None, 1, 2),
    }
    assert len(before) == 1 and len(open_lines(f"{out}/q1")) == 2
    assert {"q1", "q2", "q3-plus-dangereux", "q3-moins-dangereux", "q4", "q5", "report", "moved"} <= set(os.listdir(out))
    # The same reports again, on the merged table, move nothing.
    merged = spark.read.parquet(f"{out}/_incidents")
    assert bt.update_results_run(merged, feed, f"{scratch_dir}/again").count() == 0


def open_lines(folder):
    found = []
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(f"{folder}/{name}") as lines:
                found += lines.read().splitlines()
    return found
