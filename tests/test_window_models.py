"""The direct forecaster and the two-way autoencoder. All trips are made up for the tests."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.functions import window_networks as W
from wakeline.functions.geo import project_array
from wakeline.operators import features as FE
from wakeline.plans import window_models as WM
from wakeline.plans.datasets import kth_smallest

TRIPS = ("imo long, start_time timestamp, mmsi long, length long, lon array<double>, lat array<double>, sog array<double>, "
         "cog array<double>, start_loc_name string, stop_loc_name string")


def worst_gradient_error(loss_grad, p, rng):
    _, grads = loss_grad(p)
    worst = 0.0
    for name in p:
        for _ in range(6):
            at = tuple(rng.integers(0, s) for s in p[name].shape)
            losses = []
            for step in (1e-6, -1e-6):
                moved = {k: v.copy() for k, v in p.items()}
                moved[name][at] += step
                losses.append(loss_grad(moved)[0])
            slope = (losses[0] - losses[1]) / 2e-6
            worst = max(worst, abs(slope - grads[name][at]) / (abs(slope) + abs(grads[name][at]) + 1e-8))
    return worst


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    p = W.init_direct(rng, 12, 4, 3, 5, hidden=9)
    p["w2"] = rng.normal(size=p["w2"].shape)
    batch = rng.normal(size=(7, 8)), rng.normal(size=(7, 12)), rng.integers(0, 5, 7), rng.normal(size=(7, 3, 2))
    assert worst_gradient_error(lambda q: W.direct_loss_grad(q, *batch), p, rng) < 1e-3
    p = W.init_two_way(rng, np.array([0.3, 0.6]), 5, (3, 4), states=4, hidden=9)
    batch = rng.uniform(size=(7, 5, 2)), rng.integers(0, 3, 7), rng.integers(0, 4, 7)
    assert np.allclose(W.rebuild(p, *batch)[0], [0.3, 0.6])
    p["w2"] = rng.normal(size=p["w2"].shape)
    assert worst_gradient_error(lambda q: W.two_way_loss_grad(q, *batch), p, rng) < 1e-3


def test_both_directions_matter():
    rng = np.random.default_rng(2)
    p = W.init_two_way(rng, np.zeros(2), 6, (1, 1))
    p["w2"] = rng.normal(size=p["w2"].shape)
    x, code = rng.uniform(size=(1, 6, 2)), np.zeros(1, int)
    for way in ("ahead", "back"):
        deaf = p | {f"{way}_w_ih": np.zeros_like(p[f"{way}_w_ih"])}
        assert not np.allclose(W.rebuild(p, x, code, code)[0], W.rebuild(deaf, x, code, code)[0])


@pytest.fixture(scope="module")
def trips(spark):
    """Ships on bends of their own, each wider or narrower; one trip makes an impossible jump."""
    rng, rows = np.random.default_rng(3), []
    for i in range(90):
        speed, course, bend = rng.uniform(0.002, 0.004), rng.uniform(0, 360), rng.uniform(-4, 4)
        courses = (course + bend * np.arange(60)) % 360
        lon = (10.5 + np.cumsum(2 * speed * np.sin(np.radians(courses))) + rng.normal(0, 2e-5, 60)).tolist()
        lat = (59.4 + np.cumsum(speed * np.cos(np.radians(courses))) + rng.normal(0, 1e-5, 60)).tolist()
        if i == 0:
            lon[30], lat[30] = 181.0, 89.0
        start = datetime.fromtimestamp(1_709_251_200 + i * 7200, timezone.utc)
        rows.append((9_000_000 + i, start, i % 7, 100, lon, lat, [12.0] * 60, courses.tolist(), "XNA", "XNB"))
    return spark.createDataFrame(rows, TRIPS).cache()


def test_direct_forecasts_beat_constant_movement(trips):
    found = WM.direct_forecasts(trips).toPandas()
    tests = trips.filter(FE.split_column() == "test")
    assert len(found) == tests.count() * 41
    last = FE.supervised_windows(tests, FE.projected_path(tests), 10, 10).toPandas().merge(found, on=["imo", "start_time", "start_step"])
    path, actual, ahead = (np.array([np.stack(x) for x in last[c]]) for c in ("x", "actual", "prediction"))
    assert np.allclose(actual, np.array([np.stack(x) for x in last["y"]]), atol=1e-3)
    steady = path[:, -1:] + (path[:, -1:] - path[:, :1]) / 9 * np.arange(1, 11)[:, None]
    errors = [np.median(np.linalg.norm(p - actual, axis=2), axis=0) for p in (ahead, steady)]
    assert (errors[0] < errors[1]).all(), errors


def test_flagged_windows(trips):
    low, high = ([float(v) for v in project_array(np.array(lon), np.array(lat))] for lon, lat in ((9.8, 59.1), (11.2, 59.7)))
    found = WM.flag_windows(trips, FE.MinMax(("x", "y"), tuple(low), tuple(high)))
    rows = found.toPandas()
    assert len(rows) == 90 * 51 and rows["threshold"].nunique() == 1
    assert (rows["anomaly"] == (rows["error"] > rows["threshold"])).all()
    jump = (rows["imo"] == 9_000_000) & rows["start_step"].between(21, 30)
    assert rows[jump]["anomaly"].all() and rows[~jump]["anomaly"].mean() < 0.05
    usual = rows[(rows["split"] == "val") & ~jump]["error"].sort_values().to_numpy()
    assert rows["threshold"][0] == usual[math.ceil(0.995 * len(usual)) - 1]


def test_no_trips(trips):
    none = trips.limit(0)
    assert WM.direct_forecasts(none).count() == 0
    assert WM.flag_windows(none, FE.MinMax(("x", "y"), (0.0, 0.0), (1.0, 1.0))).count() == 0


@pytest.mark.parametrize("values", [lambda x: x, lambda x: x % 3, lambda x: x * 0 + 5, lambda x: np.where(x == 7, 1e300, x * 1e-9)])
def test_rank_selection_with_ties_and_extremes(spark, monkeypatch, values):
    monkeypatch.setattr("wakeline.plans.datasets.SORT_ROWS", 20)
    errors = values(np.random.default_rng(4).permutation(30_000)).astype(float)
    rows = spark.createDataFrame([(v,) for v in errors.tolist()], "error double").union(spark.createDataFrame([(None,)], "error double"))
    for num in (1, 995, 1000):
        row = kth_smallest(rows, num, 1000).first()
        assert (row.n, row.threshold) == (30_000, np.sort(errors)[math.ceil(num * 30_000 / 1000) - 1])
