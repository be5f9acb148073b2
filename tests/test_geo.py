import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import laea_forward, laea_inverse, project_array, unproject_array
from wakeline.functions.wkt import parse_wkb_linestring, parse_wkb_point, plain_number, wkb_linestring, wkb_point, wkt_linestring, wkt_point


def test_projection_reference_points():
    x, y = project_array([5.0, 10.0], [50.0, 52.0])
    assert abs(x[0] - 3962799.45) < 0.01 and abs(y[0] - 2999718.85) < 0.01
    assert (x[1], y[1]) == (4321000.0, 3210000.0)


def test_inverse_round_trip_within_a_millimetre():
    rng = np.random.default_rng(1)
    lon, lat = rng.uniform(-10, 35, 5000), rng.uniform(30, 72, 5000)
    x, y = project_array(lon, lat)
    lo, la = unproject_array(x, y)
    x2, y2 = project_array(lo, la)
    assert np.abs(x2 - x).max() < 1e-3 and np.abs(y2 - y).max() < 1e-3
    assert unproject_array([4321000.0], [3210000.0]) == (10.0, 52.0)


def test_spark_and_numpy_agree(spark):
    rng = np.random.default_rng(2)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(10.2, 10.9, 50), rng.uniform(59.2, 59.6, 50))]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = laea_forward(F.col("lon"), F.col("lat"))
    rows = df.select("lon", "lat", x.alias("x"), y.alias("y")).collect()
    nx, ny = project_array([r["lon"] for r in rows], [r["lat"] for r in rows])
    assert np.allclose([r["x"] for r in rows], nx, rtol=0, atol=1e-6)
    back = df.select(x.alias("x"), y.alias("y")).select(*[c.alias(n) for c, n in zip(laea_inverse(F.col("x"), F.col("y")), ["lon", "lat"])]).collect()
    assert np.allclose([r["lon"] for r in back], [p[0] for p in pts], atol=1e-9)


@pytest.mark.parametrize("v,text", [(10.0, "10"), (59.123456789012344, "59.123456789012344"), (1e-4, "0.0001"),
                                    (12345678.9, "12345678.9"), (-0.5, "-0.5"), (1e21, "1000000000000000000000")])
def test_plain_numbers(v, text):
    assert plain_number(v) == text
    assert float(text) == v


def test_wkt_and_wkb(spark):
    df = spark.createDataFrame([(10.5, 59.25, [10.5, 10.75], [59.25, 59.5])],
                               "lon double, lat double, lons array<double>, lats array<double>")
    r = df.select(wkt_point("lon", "lat").alias("p"), wkt_linestring("lons", "lats").alias("l"),
                  wkb_point("lon", "lat").alias("bp"), wkb_linestring("lons", "lats").alias("bl")).collect()[0]
    assert r["p"] == "POINT (10.5 59.25)"
    assert r["l"] == "LINESTRING (10.5 59.25, 10.75 59.5)"
    assert parse_wkb_point(bytes(r["bp"])) == (10.5, 59.25)
    assert parse_wkb_linestring(bytes(r["bl"])) == [(10.5, 59.25), (10.75, 59.5)]
    assert bytes(r["bp"])[:5] == struct.pack("<BI", 1, 1)
