"""Percentiles, near repeats, hot cells, histories and forecasts on small invented rows."""

import datetime as dt
import random

import pytest

from blotter.operators.comparison import compare_tables
from blotter.operators.feed import record_version_history
from blotter.operators.hot_cells import significant_hot_cells
from blotter.operators.near_repeats import near_repeats
from blotter.operators.percentiles import exact_percentiles
from blotter.plans.trends import clearance_time_by_category, forecast_category_months, weekly_category_alerts

CANONICAL = "incident_id long, occurred_at timestamp_ntz, category string, solved boolean, lat double, lon double, updated_at timestamp_ntz"
START = dt.datetime(2020, 1, 1)


def test_percentiles_of_even_odd_and_large_groups(spark):
    rnd = random.Random(1)
    # one group holds nearly all rows, one a single repeated value, one only nulls
    groups = {"large": [rnd.randint(-10**6, 10**6) for _ in range(20001)], "even": [1, 2, 4, 10], "one": [7], "same": [5] * 900, "none": [None] * 3}
    rows = [(g, v) for g, values in groups.items() for v in values]
    rnd.shuffle(rows)
    found = {r["g"]: r for r in exact_percentiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", [0, 50, 90, 99, 100]).collect()}
    assert set(found) == set(groups) - {"none"}
    for g, row in found.items():
        values = sorted(groups[g])
        assert row["n"] == len(values)
        for p in (0, 50, 90, 99, 100):
            low, rest = divmod(p * (len(values) - 1), 100)
            high = values[min(low + 1, len(values) - 1)]
            assert row[f"p{p}"] == pytest.approx(values[low] + (high - values[low]) * rest / 100)


def forerunners(rows, radius, days):
    """The contributing incidents of every row, counted pair by pair."""
    out = []
    for i, t, c, _, lat, lon, _ in rows:
        if None in (t, c, lat):
            continue
        near = lambda a, b: round((a - lat) * 1e6) ** 2 + round((b - lon) * 1e6) ** 2 <= radius**2
        n = sum(c == d and u is not None and a is not None and dt.timedelta(0) < t - u <= dt.timedelta(days=days) and near(a, b) for _, u, d, _, a, b, _ in rows)
        if n:
            out.append((i, c, n))
    return sorted(out)


def test_near_repeats_equal_a_count_of_all_pairs(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(900):
        # many share one position and some share moments; distances of exactly the radius and times of exactly the window occur
        lat, lon = (41.5, -87.5) if rnd.random() < 0.4 else (41.5 + rnd.choice([0, 0.001, 0.002, -0.002, 0.0015, 0.004]), -87.5 + rnd.choice([0, 0.001, 0.002, 0.0021]))
        when = START + dt.timedelta(days=rnd.randrange(60), hours=rnd.choice([0, 0, 5]), microseconds=rnd.choice([0, 0, 1]))
        rows.append((i, when, rnd.choice(["A", "B", "a"]), None, lat, lon, START))
    rows += [(2000, None, "A", None, 41.5, -87.5, START), (2001, START, None, None, 41.5, -87.5, START), (2002, START, "A", None, None, None, START), (2003, START, "A", None, 8e12, 8e12, START)]
    current = spark.createDataFrame(rows, CANONICAL)
    for radius, days in ((2000, 14), (0, 3)):
        assert sorted(tuple(r) for r in near_repeats(current, radius, days).collect()) == forerunners(rows, radius, days)
    assert near_repeats(current.limit(0)).collect() == []


def test_near_repeats_send_no_incidents_to_every_machine(spark):
    rows = [(i, START + dt.timedelta(hours=i), "A", None, 41.5, -87.5, START) for i in range(50)]
    found = near_repeats(spark.createDataFrame(rows, CANONICAL))
    assert len(found.collect()) == 49
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_hot_cells_of_a_small_grid(spark):
    # four cells in a row with 1, 1, 1 and 9 incidents: mean 3, spread sqrt(12)
    cells = spark.createDataFrame([(0, c, n) for c, n in enumerate([1, 1, 1, 9])], "cell_row long, cell_col long, n long")
    rows = {r["cell_col"]: r for r in significant_hot_cells(cells, min_z=1.0).collect()}
    assert (rows[3]["cells"], rows[3]["total"], rows[3]["hot"]) == (2, 10, True)
    assert rows[3]["z"] == pytest.approx((10 - 2 * 3) / (12**0.5 * ((4 * 2 - 4) / 3) ** 0.5))
    assert rows[1]["z"] == pytest.approx((3 - 3 * 3) / (12**0.5 * ((4 * 3 - 9) / 3) ** 0.5)) and not rows[1]["hot"]
    # equal counts, all cells in reach, one cell and no cell: nothing can stand out
    for grid in ([(0, 0, 5), (0, 5, 5)], [(0, 0, 1), (1, 1, 9)], [(3, 3, 3)], []):
        found = significant_hot_cells(spark.createDataFrame(grid, "cell_row long, cell_col long, n long")).collect()
        assert [(r["z"], r["hot"]) for r in found] == [(None, False)] * len(grid)


def test_version_history_spans(spark):
    day = lambda n: START + dt.timedelta(days=n)
    snapshot = [(1, day(0), "OLD", False, 1.0, 2.0, day(1)), (1, day(0), "OLD", False, 1.0, 2.0, day(1)), (1, day(0), "NEW", True, 1.0, 2.0, day(3)), (2, day(0), "X", None, None, None, None)]
    feed = [(10, day(9), 1, "J", day(0), "FEED", True, 1.0, 2.0, day(3)), (11, day(9), 1, "J", day(0), "LATER", True, 1.0, float("nan"), day(3)), (12, day(9), 3, "J", None, "", None, None, None, day(2))]
    feed = spark.createDataFrame(feed, "msg_id long, received_at timestamp_ntz, id long, case_number string, occurred_at timestamp_ntz, primary_type string, arrest boolean, latitude double, longitude double, updated_on timestamp_ntz")
    found = record_version_history(spark.createDataFrame(snapshot, CANONICAL), feed).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 1, day(1), day(3), day(0), "OLD", False, 1.0, 2.0),
        (1, 2, day(3), None, day(0), "LATER", True, None, None),
        (3, 1, day(2), None, None, None, None, None, None),
    ]


def test_swapping_the_sides_swaps_added_and_missing(spark):
    one = spark.createDataFrame([(1, "a", 1.0, 7), (2, "b", None, 7), (3, None, 0.0, 7), (4, "d", 1.0, 7)], "id long, name string, x double, at int")
    two = spark.createDataFrame([(2, "b", 2.0, 8), (3, None, -0.0, 8), (4, "D", 2.0, 8), (5, "e", 1.0, 8)], "id long, name string, x double, at int")
    rows = lambda old, new: {r["id"]: (r["change"], r["fields"], r["old_at"], r["new_at"]) for r in compare_tables(old, new, "id", ["name", "x"], ["at"]).collect()}
    assert rows(one, two) == {1: ("missing", [], 7, None), 2: ("changed", ["x"], 7, 8), 4: ("changed", ["name", "x"], 7, 8), 5: ("added", [], None, 8)}
    assert rows(two, one) == {1: ("added", [], None, 7), 2: ("changed", ["x"], 8, 7), 4: ("changed", ["name", "x"], 8, 7), 5: ("missing", [], 8, None)}
    assert rows(one, one) == {}


def incidents(spark, times, category="A"):
    rows = [(i, t, category if isinstance(category, str) else category[i], True, None, None, t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, CANONICAL)


def test_clearance_counts_the_first_solved_version(spark):
    day = lambda n: START + dt.timedelta(days=n)
    rows = [(1, day(0), "A", False, None, None, day(1)), (1, day(0), "A", True, None, None, day(4)), (1, day(0), "A", True, None, None, day(9)),
            (2, day(0), "A", True, None, None, day(31)), (3, day(0), "A", True, None, None, day(2)), (3, day(0), "A", False, None, None, day(3)),
            (4, day(5), "B", True, None, None, day(3)), (5, day(0), "B", True, None, None, None), (6, None, "B", True, None, None, day(1))]
    found = clearance_time_by_category(spark.createDataFrame(rows, CANONICAL)).collect()
    assert sorted(tuple(r) for r in found) == [("A", 2, 17.5, 1), ("B", 1, -2.0, 1)]


def test_alerts_count_absent_weeks_as_none(spark):
    monday = dt.datetime(2020, 1, 6)
    weeks = {0: 3, 7: 1, 8: 10, 15: 2, 20: 9, 30: 12}
    times = [monday + dt.timedelta(weeks=w, days=6, hours=23) for w, n in weeks.items() for _ in range(n)]
    found = {(r["week"] - monday.date()).days // 7: (r["n"], r["expected"], r["alert"]) for r in weekly_category_alerts(incidents(spark, times)).collect()}
    assert found == {8: (10, 0.5, True), 15: (2, 11 / 8, False), 20: (9, 0.25, False), 30: (12, 0.0, True)}
    early = weekly_category_alerts(incidents(spark, [t for t in times if t < monday + dt.timedelta(weeks=16)])).count()
    assert early == 2 and weekly_category_alerts(incidents(spark, [])).collect() == []


def test_forecast_reads_the_past_alone_and_beats_last_year(spark):
    rnd = random.Random(3)
    times, names = [], []
    for month in range(60):
        for name, level in (("A", 40), ("B", 6), ("C", 1)):
            for _ in range(rnd.randrange(int(level * (1.5 if month % 12 in (5, 6, 7) else 0.8)) + 2)):
                times.append(dt.datetime(2019 + month // 12, month % 12 + 1, rnd.randint(1, 28)))
                names.append(name)
    found = {(r["category"], r["month"]): r for r in forecast_category_months(incidents(spark, times, names), dt.date(2023, 1, 1)).collect()}
    assert len(found) == 36 and sum(r["actual"] for r in found.values()) == sum(t.year == 2023 for t in times)
    last = lambda c, m: sum(n == c and (t.year, t.month) == (m.year - 1, m.month) for n, t in zip(names, times, strict=True))
    assert sum(abs(r["forecast"] - r["actual"]) for r in found.values()) <= sum(abs(last(*key) - r["actual"]) for key, r in found.items())
    past = [k for k, t in enumerate(times) if t.year < 2023]
    blind = forecast_category_months(incidents(spark, [times[k] for k in past], [names[k] for k in past]), dt.date(2023, 1, 1)).collect()
    assert {(r["category"], r["month"]): (0, pytest.approx(r["forecast"])) for r in blind} == {k: (0, r["forecast"]) for k, r in found.items()}
    assert forecast_category_months(incidents(spark, [])).collect() == []
