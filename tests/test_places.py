"""Danger areas, private map cells, recovered positions and chances on small invented rows."""

import datetime as dt
import random

import pytest

from blotter.plans.analyses import current_incidents
from blotter.plans.trends import category_spellings, solved_chance
from blotter.sources.snapshot import parse_report_snapshot

CANONICAL = "incident_id long, occurred_at timestamp_ntz, category string, solved boolean, lat double, lon double, updated_at timestamp_ntz"


def test_spellings_differ_in_case_and_marks_only(spark):
    rows = [("Theft", 2), (" THEFT", 5), ("the-ft", 5), ("DAÑO", 1), ("DAÑO", 3), ("DANO", 1), ("?", 1), ("", 4)]
    found = {r["category"]: (r["main_category"], r["main_n"]) for r in category_spellings(spark.createDataFrame(rows, "category string, n long")).collect()}
    assert found["Theft"] == found["the-ft"] == (" THEFT", 12)
    assert found["DAÑO"] == ("DAÑO", 4) and found["DANO"] == ("DANO", 1) and found["?"] == ("", 5)


def test_chance_follows_what_was_known_before(spark):
    old, new, cutoff = dt.datetime(2023, 5, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1)
    rows = [(i, old, "A" if i % 2 else "B", bool(i % 2), None, None, old) for i in range(200)]
    later = [(i, old, "A", False, None, None, new) for i in range(1, 200, 2)]  # must not be read
    scored = [(1000, new, "A", None, None, None, new), (1001, new, "B", True, None, None, new), (1002, cutoff, "C", None, None, None, new), (1003, new, None, None, None, None, new)]
    frame = lambda r: spark.createDataFrame(r, CANONICAL)
    chance = {r["incident_id"]: r["chance"] for r in solved_chance(frame(rows + later + scored), frame(scored + rows[:3])).collect()}
    assert chance == {1000: pytest.approx(1, abs=0.1), 1001: pytest.approx(0, abs=0.1), 1002: 0.5, 1003: 0.5}
    assert [r["chance"] for r in solved_chance(frame(scored), frame(scored)).collect()] == [None] * 4


def test_chance_reads_every_time_text_once(spark):
    # made up for the test: one known outcome and its later correction, one incident to score, one without a time
    rows = [(1, "05/01/2023 01:00:00 AM", "true", "05/02/2023 01:00:00 AM"), (1, "05/01/2023 01:00:00 AM", "false", "02/01/2024 01:00:00 AM"), (2, "01/01/2024 12:00:00 AM", "false", "02/01/2024 01:00:00 AM"), (3, None, "false", "05/02/2023 01:00:00 AM")]
    reports = spark.createDataFrame([(i, at, "A", solved, None, None, updated) for i, at, solved, updated in rows], "id long, date_text string, primary_type string, arrest string, latitude string, longitude string, updated_on string")
    parsed = parse_report_snapshot(reports)
    found = solved_chance(parsed, current_incidents(parsed, ["occurred_at", "category"]))
    assert [tuple(r) for r in found.collect()] == [(2, 1.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
