"""Every job that has a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from blotter.plans import jobs
from blotter.plans.oracles import ORACLE_SQL
from tests.helpers import as_bag, duck, rows_of

ORDERED = {"category_ranking", "time_band_counts", "top_months", "hourly_counts", "monthly_counts",
           "daily_counts", "solved_share_by_category", "solved_share_by_time_band", "location_hotspots",
           "bottom_k", "sort_by_count", "top_k", "late_arrivals_by_day", "densest_zones", "sparsest_zones", "repeat_locations", "zone_fit_k_sweep"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


# Every statement whose query is a library job (queries that first cut the
# tables into arriving files are checked with the entry points).
JOBS = {"write_result": jobs.write_result_lines, "read_result": jobs.read_result_rows}
NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n) or n in JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables, name):
    job = JOBS.get(name) or getattr(jobs, name)
    got = rows_of(job(spark, tables))
    want = duck(tables).execute(ORACLE_SQL[name]).fetchall()
    assert as_bag(got) == as_bag(want)
    if name in ORDERED:
        # Same rows in the same order (counts tie-break on the key).
        assert [r for r in got] == [tuple(as_bag([w])[0]) for w in want]
