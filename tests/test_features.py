from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wakeline.operators import features as FE
from wakeline.plans import datasets as ds

T0 = datetime(2024, 3, 1)


def _trips(spark, lengths):
    # Trip positions and port names are made up for the test.
    rows = []
    for i, n in enumerate(lengths):
        rows.append((1000 + i, T0 + timedelta(hours=i), 50 + i, [10.3 + 0.001 * k for k in range(n)],
                     [59.4 + 0.0005 * k for k in range(n)], [8.0] * n, [90.0] * n,
                     "ZZB" if i % 2 else "ZZA", "ZZC"))
    return spark.createDataFrame(rows, "imo bigint, start_time timestamp, length bigint, lon array<double>, "
                                       "lat array<double>, sog array<double>, cog array<double>, "
                                       "start_loc_name string, stop_loc_name string")


def test_window_counts_follow_formulas(spark):
    lens = [3, 9, 10, 11, 25, 61, 70]
    trips = _trips(spark, lens)
    path = FE.projected_path(trips)
    sl = {r["imo"]: r["c"] for r in FE.sliding_windows(trips, path, 10).groupBy("imo").agg(F.count("*").alias("c")).collect()}
    sv = {r["imo"]: r["c"] for r in FE.supervised_windows(trips, path, 10, 1).groupBy("imo").agg(F.count("*").alias("c")).collect()}
    lib = {r["imo"]: r["c"] for r in FE.supervised_windows(trips, path, 11, 50).groupBy("imo").agg(F.count("*").alias("c")).collect()}
    for i, n in enumerate(lens):
        assert sl.get(1000 + i, 0) == max(0, n - 9)
        assert sv.get(1000 + i, 0) == max(0, n - 10)
        assert lib.get(1000 + i, 0) == max(0, n - 60)


def test_windows_are_consecutive_steps(spark):
    trips = _trips(spark, [12])
    path = FE.projected_path(trips)
    steps = FE.dynamic_features(trips).orderBy("step").collect()
    w = FE.supervised_windows(trips, path, 10, 1).orderBy("start_step").collect()
    assert [p[0] for p in w[1]["x"]] == [s["x"] for s in steps[1:11]]
    assert w[1]["y"][0][0] == steps[11]["x"]


def test_scaler_constant_feature_and_no_clipping(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = FE.fit_min_max(df, ["a", "b"])
    out = df.select(s.scale(F.col("a"), 0).alias("a"), s.scale(F.col("b"), 1).alias("b"),
                    s.scale(F.lit(5.0), 0).alias("above")).collect()
    assert [r["a"] for r in out] == [0.0, 1.0] and [r["b"] for r in out] == [0.0, 0.0] and out[0]["above"] == 2.0


def test_vocabulary_codes_in_code_point_order(spark):
    trips = _trips(spark, [12, 12]).withColumn("stop_loc_name", F.when(F.col("imo") == 1000, "b").otherwise("B"))
    vocab = {(r["column"], r["value"]): r["code"] for r in FE.fit_vocabulary(trips).collect()}
    assert vocab[("destination", "B")] == 0 and vocab[("destination", "b")] == 1


def test_split_is_stable_and_balanced(spark):
    rows = [(i, T0 + timedelta(minutes=i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "imo bigint, start_time timestamp")
    a = FE.split_trips(df)
    b = FE.split_trips(df.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0
    frac = {r["split"]: r["count"] / 4000 for r in a.groupBy("split").count().collect()}
    assert abs(frac["train"] - 0.6) < 0.03 and abs(frac["val"] - 0.2) < 0.03 and abs(frac["test"] - 0.2) < 0.03


def test_minibatches_cover_every_window_once(spark):
    rows = [(i % 13, T0, i, "train" if i % 3 else "test") for i in range(500)]
    df = spark.createDataFrame(rows, "imo bigint, start_time timestamp, start_step int, split string")
    out = FE.minibatches(df, batch_size=16)
    assert out.count() == 500
    sizes = [r["count"] for r in out.groupBy("split", "batch_no").count().collect()]
    assert max(sizes) == 16
    test_rows = out.filter(F.col("split") == "test").orderBy("batch_no", "batch_pos").collect()
    keys = [(r["imo"], r["start_step"]) for r in test_rows]
    assert keys == sorted(keys)


def test_kth_smallest_is_the_exact_order_statistic(spark):
    import numpy as np

    from wakeline.plans.datasets import kth_smallest
    rng = np.random.default_rng(0)
    for n in [1, 7, 200, 1000, 1234]:
        v = rng.exponential(size=n)
        got = kth_smallest(spark.createDataFrame([(float(x),) for x in v], "error double"), 995, 1000).collect()[0]
        k = -(-n * 995 // 1000)
        assert got["n"] == n and got["threshold"] == np.sort(v)[k - 1]


def test_motion_windows_hold_scaled_steps_and_codes(spark, sf001):
    trips = ds.named_trips(spark, sf001).cache()
    rows = ds.motion_windows(trips).cache()
    expected = trips.agg(F.sum(F.greatest(F.size("ts") - 19, F.lit(0)))).first()[0]
    assert rows.count() == expected > 0
    vessels = {v: i for i, v in enumerate(sorted({r["mmsi"] for r in trips.select("mmsi").collect()}))}
    speeds = [v for r in trips.select("sog").collect() for v in r["sog"]]
    trip = trips.filter(F.size("ts") >= 20).orderBy("imo", "start_time").first()
    row = rows.filter((F.col("imo") == trip["imo"]) & (F.col("start_time") == F.lit(trip["start_time"])) & (F.col("start_step") == 0)).first()
    assert row["x_cat"] == [vessels[trip["mmsi"]]] and len(row["x"]) == len(row["y"]) == 10
    scaled = [(v - min(speeds)) / (max(speeds) - min(speeds)) for v in trip["sog"][:20]]
    assert [p[2] for p in row["x"] + row["y"]] == pytest.approx(scaled)
    assert all(0 <= v <= 1 for p in row["x"] for v in p)
