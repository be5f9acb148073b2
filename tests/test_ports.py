from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wakeline.functions.geo import project_array
from wakeline.operators import ports as P
from wakeline.operators.components import components
from wakeline.operators.dbscan import dbscan

T0 = datetime(2024, 3, 1)


def brute_dbscan(xy: np.ndarray, order: list, eps: float, min_samples: int) -> np.ndarray:
    """Textbook DBSCAN by full distance matrix; clusters numbered by first core point in order."""
    n = len(xy)
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    near = d <= eps
    core = near.sum(axis=1) >= min_samples
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    firsts = {}
    for idx in sorted(range(n), key=lambda i: order[i]):
        if core[idx] and comp[idx] not in firsts:
            firsts[comp[idx]] = len(firsts)
    labels = -np.ones(n, dtype=int)
    for i in range(n):
        if core[i]:
            labels[i] = firsts[comp[i]]
    for i in range(n):
        if not core[i]:
            adj = [labels[k] for k in np.nonzero(near[i] & core)[0]]
            if adj:
                labels[i] = min(adj)
    return labels


def _points(spark, xy):
    rows = [(i, T0 + timedelta(minutes=i), "start" if i % 2 == 0 else "stop", float(x), float(y))
            for i, (x, y) in enumerate(xy)]
    return spark.createDataFrame(rows, "imo bigint, start_time timestamp, role string, x double, y double")


def _spark_labels(spark, xy, eps, ms):
    df = _points(spark, xy)
    out = P.cluster_endpoints(df, eps, ms).orderBy("imo").collect()
    return np.array([r["label"] for r in out])


def _order(xy):
    return [(0 if i % 2 == 0 else 1, i) for i in range(len(xy))]


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [3000, 0], [3000, 900], [8000, 8000]])
    xy = np.concatenate([c + rng.normal(0, 250, size=(60, 2)) for c in centres] +
                        [rng.uniform(-2000, 10000, size=(80, 2))])
    for eps, ms in [(600.0, 25), (400.0, 10), (900.0, 40)]:
        want = brute_dbscan(xy, _order(xy), eps, ms)
        got = _spark_labels(spark, xy, eps, ms)
        assert (got == want).all(), (eps, ms)


def test_dbscan_min_samples_boundary(spark):
    xy24 = np.zeros((24, 2))
    assert (_spark_labels(spark, xy24, 600.0, 25) == -1).all()
    xy25 = np.zeros((25, 2))
    assert (_spark_labels(spark, xy25, 600.0, 25) == 0).all()


def test_border_point_takes_lowest_label(spark):
    # Two 6-point clusters; the middle point is within eps of one core point of each.
    a = np.array([[-10.0 * i, 0.0] for i in range(6)])
    b = np.array([[1000.0 + 10.0 * i, 0.0] for i in range(6)])
    border = np.array([[500.0, 0.0]])
    xy = np.concatenate([a, b, border])
    got = _spark_labels(spark, xy, 500.0, 6)
    assert list(got[:6]) == [0] * 6 and list(got[6:12]) == [1] * 6 and got[12] == 0


def test_nearest_port_threshold_strict(spark):
    centres = spark.createDataFrame([("start", 0, 1000.0, 0.0), ("stop", 1, 0.0, 0.0)],
                                    "role string, label int, cx double, cy double")
    # Gazetteer codes are made up for the test.
    gaz = spark.createDataFrame([("ZZAAA", 0.0, 0.0, 3000.0, 0.0), ("ZZBBB", 0.0, 0.0, 1000.0, 1999.0),
                                 ("ZZCCC", 0.0, 0.0, 1000.0, -1999.0)],
                                "locode string, lon double, lat double, x double, y double")
    got = {(r["role"], r["label"]): r["locode"] for r in P.nearest_port(centres, gaz).collect()}
    assert got == {("start", 0): "ZZBBB"}


def test_exit_side_tie_order(spark):
    bounds = spark.createDataFrame([(0.0, 100.0, 0.0, 100.0)], "min_x double, max_x double, min_y double, max_y double")
    c = spark.createDataFrame([("start", 0, 100.0, 100.0), ("stop", 1, 50.0, -10.0), ("stop", 2, 120.0, 40.0),
                               ("start", 3, -5.0, 50.0)], "role string, label int, cx double, cy double")
    got = {r["label"]: r["name"] for r in P.exit_side(c, bounds).collect()}
    assert got == {0: "OUT_NORTH", 1: "OUT_SOUTH", 2: "OUT_EAST", 3: "OUT_WEST"}


def test_trip_endpoints_projected(spark):
    trips = spark.createDataFrame([(1, T0, 10.0, 52.0, 5.0, 50.0)],
                                  "imo bigint, start_time timestamp, start_lon double, start_lat double, "
                                  "stop_lon double, stop_lat double")
    rows = {r["role"]: (r["x"], r["y"]) for r in P.trip_endpoints(trips).collect()}
    assert rows["start"] == (4321000.0, 3210000.0)
    x, y = project_array([5.0], [50.0])
    assert abs(rows["stop"][0] - x[0]) < 1e-6 and abs(rows["stop"][1] - y[0]) < 1e-6


def test_trip_job_names_every_kept_trip(spark, sf001):
    from wakeline.plans import preprocessing as pre
    s = pre.trip_stages(spark, sf001)
    named = s.named
    assert named.filter(F.col("start_loc_name").isNull() | F.col("stop_loc_name").isNull()).count() == 0
    assert named.count() == s.kept.count()
    assert s.kept.filter(F.col("length") < 45).count() == 0


def test_a_busy_port_is_one_cluster(spark):
    # Made-up endpoints: 100,000 in a disc of 1.5 km, and a chain of small groups that is one cluster of its own.
    rng = np.random.default_rng(3)
    radius, angle = 1500 * np.sqrt(rng.random(100_000)), 2 * np.pi * rng.random(100_000)
    port = np.stack([radius * np.cos(angle), radius * np.sin(angle)], axis=1)
    chain = np.repeat(np.stack([10_000 + 590.0 * np.arange(60), np.zeros(60)], axis=1), 30, axis=0)
    xy = np.concatenate([port, chain])
    points = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(xy)), "x": xy[:, 0], "y": xy[:, 1]}))
    labels = dbscan(points, ["id"], [F.col("id")], 600.0, 25)
    assert {(r["label"], r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 100_000), (1, 1800)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(edges).collect()
    assert len(found) == 200 and {r["component"] for r in found} == {1}
    assert components(edges.limit(0)).count() == 0
