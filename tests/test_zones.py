"""The repeatable zone fit against a brute-force NumPy version of the same rule."""

import hashlib
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import zones as zn
from blotter.plans import jobs
from blotter.plans.oracles import CURRENT_INCIDENTS
from tests.helpers import duck


def micro(v: float) -> int:
    return int(Decimal(v * 1e6).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def brute_fit(points: dict[tuple[int, int], int], k: int = 9, rounds: int = 20):
    keys = sorted(points, key=lambda p: hashlib.md5(f"{p[0]},{p[1]}".encode()).hexdigest())
    centres = [(float(x), float(y)) for x, y in keys[:k]]
    xy = np.array(list(points), dtype=np.int64)
    w = np.array([points[p] for p in points], dtype=np.int64)
    X, Y = xy[:, 0].astype(float), xy[:, 1].astype(float)
    history = []
    r = 0
    while True:
        d = np.stack([(X - cx) * (X - cx) + (Y - cy) * (Y - cy) for cx, cy in centres])
        z = d.argmin(axis=0)
        sizes = [int(w[z == i].sum()) for i in range(len(centres))]
        history.append(float((d.min(axis=0) * w).sum()))
        moved = []
        for i, c in enumerate(centres):
            sw = int(w[z == i].sum())
            if sw == 0:
                moved.append(c)
            else:
                moved.append((float(int((xy[z == i, 0] * w[z == i]).sum())) / float(sw),
                              float(int((xy[z == i, 1] * w[z == i]).sum())) / float(sw)))
        if r == rounds or moved == centres:
            return centres, sizes, history
        centres = moved
        r += 1


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_fit_matches_brute_force(spark, odd):
    rows = duck(odd).execute(f"SELECT lat, lon FROM ({CURRENT_INCIDENTS}) WHERE lat IS NOT NULL").fetchall()
    points: dict[tuple[int, int], int] = {}
    for lat, lon in rows:
        key = (micro(lat), micro(lon))
        points[key] = points.get(key, 0) + 1
    centres, sizes, history = brute_fit(points)
    current = jobs.current_incidents(spark, odd)
    model = zn.fit_zones(zn.point_features(current))
    assert model.centres == centres
    assert model.sizes == sizes
    costs = [c for _, _, c in model.rounds]
    assert np.allclose(costs, history, rtol=1e-9)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))
    zones = {r["zone_id"]: r["n"] for r in model.zones(spark).collect()}
    assigned = {r["zone_id"]: r["n"] for r in zn.zone_sizes(zn.assign_zones(current, model)).collect()}
    assert {z: n for z, n in zones.items() if n} == assigned


def test_fit_ignores_partitioning(spark, odd):
    pts = zn.point_features(jobs.current_incidents(spark, odd)).persist()
    one = zn.fit_zones(pts.coalesce(1))
    seven = zn.fit_zones(pts.repartition(7))
    assert one.centres == seven.centres and one.sizes == seven.sizes


def test_sweep_reproduces_single_fit(spark, odd):
    pts = zn.point_features(jobs.current_incidents(spark, odd)).persist()
    many = zn.fit_zones_many(pts, [3, 9])
    assert many[9].centres == zn.fit_zones(pts, 9).centres
    assert many[3].centres == zn.fit_zones(pts, 3).centres


def test_fewer_points_than_zones_and_no_points(spark):
    rows = [(1, 41.7, -87.6), (2, 41.7, -87.6), (3, 41.8, -87.7), (4, None, None)]
    current = spark.createDataFrame(rows, "incident_id bigint, lat double, lon double")
    model = zn.fit_zones(zn.point_features(current))
    assert len(model.centres) == 2 and sorted(model.sizes) == [1, 2]
    empty = current.where(F.lit(False))
    model = zn.fit_zones(zn.point_features(empty))
    assert model.centres == [] and model.zones(spark).count() == 0


def test_zone_cost_uses_degrees(spark):
    rows = [(1, 41.0, -87.0), (2, 41.0, -87.0), (3, 43.0, -87.0)]
    current = spark.createDataFrame(rows, "incident_id bigint, lat double, lon double")
    pts = zn.point_features(current)
    model = zn.fit_zones(pts, k=1)
    assert model.centres[0][0] == pytest.approx(41.666666666e6)
    cost = zn.zone_cost(model, pts).first()
    expected = 2 * (41.0 - 41666666.666666664 / 1e6) ** 2 + (43.0 - 41666666.666666664 / 1e6) ** 2
    assert cost["points"] == 3 and cost["cost"] == pytest.approx(expected)


def test_unseeded_fit_properties(spark, odd):
    pts = zn.point_features(jobs.current_incidents(spark, odd))
    out = zn.unseeded_zone_fit(pts).collect()
    total = pts.agg(F.sum("weight")).first()[0]
    box = pts.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    assert 0 < len(out) <= 9
    assert sum(r["n"] for r in out) == total
    assert len({r["cost"] for r in out}) == 1
    for r in out:
        assert box[0] <= r["center_lat"] <= box[1] and box[2] <= r["center_lon"] <= box[3]


def test_sampled_fit_sizes_all_incidents(spark, odd):
    current = jobs.current_incidents(spark, odd)
    _, out = zn.sampled_zone_fit(zn.point_features(current), fraction=0.3, seed=5)
    rows = out.collect()
    located = current.where(F.col("lat").isNotNull()).count()
    box = current.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    assert 0 < len(rows) <= 9 and sum(r["n"] for r in rows) == located
    # The fit works in rounded micro-degrees, so a centre may sit up to half a
    # micro-degree outside the box of the raw coordinates.
    eps = 0.5e-6
    assert all(box[0] - eps <= r["center_lat"] <= box[1] + eps and box[2] - eps <= r["center_lon"] <= box[3] + eps
               for r in rows)
    assert 0 < rows[0]["sample_points"] < located
    _, again = zn.sampled_zone_fit(zn.point_features(current), fraction=0.3, seed=5)
    assert sorted(again.collect()) == sorted(rows)
