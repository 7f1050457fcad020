"""Physical plans stay JVM-side, prune their scans and never pair every row with every row."""

import pytest

from blotter.plans import analyses as an
from blotter.plans import jobs
from blotter.sources.snapshot import parse_report_snapshot
from blotter.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANNED = [
    "category_ranking", "time_band_counts", "outcomes_by_location", "top_months", "current_incidents",
    "count_by", "sort_by_count", "top_k", "bottom_k", "read_incidents", "quarantine_bad_lines",
    "drop_header_rows", "data_quality_summary", "exact_duplicate_rows", "feed_current_records",
    "upsert_feed_into_incidents", "late_arrivals_by_day", "location_markers", "cap_per_layer",
    "chart_series", "approx_category_counts", "approx_distinct_positions", "grid_cell_counts",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def question_plan(spark, tables, name, *fields) -> str:
    """The plan of a question's own work; its job returns the table that it wrote."""
    parsed = parse_report_snapshot(read_table(spark, tables, "incident_reports"))
    return plan_of(getattr(an, name)(an.current_incidents(parsed, fields)))


QUESTIONS = {"category_ranking": ["category"], "time_band_counts": ["occurred_at"], "top_months": ["occurred_at"],
             "outcomes_by_location": ["solved", "lat", "lon"]}


@pytest.mark.parametrize("name", QUESTIONS)
def test_questions_use_no_python_and_no_pairing(spark, data_dir, name):
    plan = question_plan(spark, f"{data_dir}/odd", name, *QUESTIONS[name])
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_pairing(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/odd"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_top_k_is_take_ordered(spark, data_dir):
    for name in ("top_k", "bottom_k", "location_markers", "location_hotspots"):
        assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, f"{data_dir}/odd")), name
    assert "TakeOrderedAndProject" in question_plan(spark, f"{data_dir}/odd", "top_months", "occurred_at")


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = question_plan(spark, f"{data_dir}/odd", "category_ranking", "category")
    assert "description" not in plan and "location_description" not in plan
    plan = question_plan(spark, f"{data_dir}/odd", "top_months", "occurred_at")
    assert "primary_type" not in plan and "latitude" not in plan
    plan = plan_of(jobs.count_by(spark, f"{data_dir}/odd"))
    assert "ReadSchema" in plan and "block" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_zone_jobs_use_no_pairing(spark, data_dir):
    from blotter.operators import zones as zn

    current = jobs.current_incidents(spark, f"{data_dir}/odd")
    model = zn.fit_zones(zn.point_features(current))
    for df in (zn.assign_zones(current, model), zn.points_with_zones(current, model)):
        plan = plan_of(df)
        for op in FORBIDDEN:
            assert op not in plan
