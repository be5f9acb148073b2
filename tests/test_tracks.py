from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wakeline.operators import tracks as T
from wakeline.plans import preprocessing as pre
from wakeline.plans import trips_sql as S

T0 = datetime(2024, 3, 1, 12, 0, 0)
FIX_SCHEMA = "imo bigint, ts timestamp, mmsi bigint, length bigint, lon double, lat double, sog double, cog double"


def fixes_df(spark, rows):
    # Positions and identities are made up for the test.
    return spark.createDataFrame(rows, FIX_SCHEMA)


def fix(imo, seconds, lon=10.5, lat=59.4, sog=8.0, cog=90.0, mmsi=257000001, length=80):
    return (imo, T0 + timedelta(seconds=seconds), mmsi, length, lon, lat, sog, cog)


def test_clean_reports_boundaries(spark):
    rows = [fix(0, 0), fix(1, 1, sog=40.0), fix(2, 2, cog=360.0), fix(3, 3, cog=360.1),
            fix(4, 4, sog=-0.1), fix(5, 5, lon=181.0, lat=91.0), fix(6, 6, cog=-1.0)]
    kept = sorted(r["imo"] for r in T.clean_reports(fixes_df(spark, rows)).collect())
    assert kept == [2, 4, 5, 6]


def test_drop_stationary_is_strict(spark):
    rows = [fix(1, 0, sog=0.2), fix(2, 0, sog=0.3), fix(3, 0, sog=0.2000001)]
    kept = sorted(r["imo"] for r in T.drop_stationary(fixes_df(spark, rows)).collect())
    assert kept == [2, 3]


def test_drop_incomplete_counts_nan(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (2, float("nan"), "b"), (3, 1.0, None)], "k int, v double, s string")
    assert [r["k"] for r in T.drop_incomplete(df).collect()] == [1]


def test_dedupe_keeps_least_fix(spark):
    rows = [fix(1, 0, lon=10.6), fix(1, 0, lon=10.5, lat=59.5), fix(1, 0, lon=10.5, lat=59.4), fix(1, 0, lon=10.5, lat=59.4)]
    out = T.dedupe_fixes(fixes_df(spark, rows)).collect()
    assert len(out) == 1 and (out[0]["lon"], out[0]["lat"]) == (10.5, 59.4)


@pytest.mark.parametrize("bucket", [600, 3600, 6 * 3600, 10 ** 7])
def test_segment_gap_boundary_any_bucket(spark, bucket):
    # 600 s keeps the segment, 600.000001 s splits it; bucket size must not matter.
    times = [0, 600, 1200, 1800.000001, 2400, 2400 + 601]
    rows = [(1, T0 + timedelta(seconds=t), 1, 80, 10.5, 59.4, 8.0, 90.0) for t in times]
    seg = T.segment_tracks(fixes_df(spark, rows), bucket_seconds=bucket).orderBy("ts").collect()
    assert [r["seg"] for r in seg] == [0, 0, 0, 1, 1, 2]
    assert [r["n_fixes"] for r in seg] == [3, 3, 3, 2, 2, 1]


def test_segments_span_many_buckets(spark):
    # One vessel reporting every 100 s for 5 hours, then a 2-hour hole, then 1 hour more.
    times = list(range(0, 5 * 3600, 100)) + list(range(7 * 3600, 8 * 3600, 100))
    rows = [fix(7, t, lon=10.5 + t * 1e-5) for t in times] + [fix(8, t) for t in range(0, 3000, 300)]
    small = T.segment_tracks(fixes_df(spark, rows), bucket_seconds=900)
    big = T.segment_tracks(fixes_df(spark, rows), bucket_seconds=10 ** 8)
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0
    segs = {(r["imo"], r["seg"]): r["c"] for r in small.groupBy("imo", "seg").agg(F.count("*").alias("c")).collect()}
    assert segs == {(7, 0): 180, (7, 1): 36, (8, 0): 10}


def test_short_segments_dropped(spark):
    rows = [fix(1, 60 * i) for i in range(10)] + [fix(2, 60 * i) for i in range(11)]
    kept = T.drop_short_segments(T.segment_tracks(fixes_df(spark, rows)))
    assert sorted({r["imo"] for r in kept.collect()}) == [2]


def test_resample_example(spark):
    rows = [fix(1, 0, lon=0.0), fix(1, 90, lon=9.0), fix(1, 150, lon=21.0)] + \
           [fix(1, 150 + 10 * i, lon=21.0) for i in range(1, 9)]
    grid = T.resample_tracks(fixes_df(spark, rows)).orderBy("step").collect()
    assert [r["lon"] for r in grid[:3]] == [0.0, 6.0, 15.0]
    assert [(r["ts"] - T0).total_seconds() for r in grid] == [0.0, 60.0, 120.0, 180.0]


def test_resample_course_is_plain_number(spark):
    rows = [fix(1, 0, cog=350.0), fix(1, 120, cog=10.0)] + [fix(1, 120 + i, cog=10.0) for i in range(1, 10)]
    grid = T.resample_tracks(fixes_df(spark, rows)).orderBy("step").collect()
    assert grid[1]["cog"] == 180.0
    circ = T.resample_tracks(fixes_df(spark, rows), circular_cog=True).orderBy("step").collect()
    assert circ[1]["cog"] == 0.0


def test_last_fix_only_on_grid(spark):
    rows = [fix(1, 30 * i) for i in range(11)] + [fix(2, 30 * i) for i in range(10)] + [fix(2, 301)]
    grid = T.resample_tracks(fixes_df(spark, rows))
    steps = {i: sorted(r["step"] for r in grid.filter(F.col("imo") == i).collect()) for i in (1, 2)}
    assert steps[1] == [0, 1, 2, 3, 4, 5]
    assert steps[2] == [0, 1, 2, 3, 4, 5]


def test_trip_needs_three_grid_points(spark):
    # 11 fixes within 119 s give two grid points: no trip.
    rows = [fix(1, 11.9 * i) for i in range(11)] + [fix(2, 20 * i) for i in range(11)]
    trips = T.build_trips(T.resample_tracks(fixes_df(spark, rows))).collect()
    assert [r["imo"] for r in trips] == [2]
    assert trips[0]["sog"] == [8.0, 8.0, 8.0, 8.0]


@pytest.mark.parametrize("name", ["clean_reports", "drop_stationary", "dedupe_fixes", "segment_tracks",
                                  "drop_short_segments", "time_grid", "resample_tracks", "build_trips",
                                  "vessel_trip_summary", "normalize_reports", "drop_incomplete",
                                  "read_ais_reports"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_chain_matches_sql(spark, data_root, name, folder):
    data = f"{data_root}/{folder}"
    sql = getattr(S, f"{name.upper()}_SQL")
    assert_same(getattr(pre, name)(spark, data), data, sql)


def test_stage_counts_are_consistent(spark, sf001):
    rows = {r["stage"]: (r["rows_in"], r["rows_out"]) for r in pre.data_quality_report(spark, sf001).collect()}
    assert rows["incomplete"][1] == rows["implausible"][0]
    assert rows["implausible"][1] == rows["stationary"][0]
    assert rows["stationary"][1] == rows["duplicate_instant"][0]
    assert rows["noise"][1] == rows["short_vessel"][0]
    assert all(a >= b for a, b in rows.values())
