import pytest

from tests.oracle import assert_same
from wakeline.plans import datasets
from wakeline.plans import ports_sql as S
from wakeline.plans import preprocessing as pre

CASES = [
    ("cluster_endpoints", pre.cluster_endpoints),
    ("label_trips", pre.label_trips),
    ("filter_vessel_length", pre.filter_vessel_length),
    ("cluster_centres", pre.cluster_centres),
    ("coverage_bounds", pre.coverage_bounds),
    ("nearest_port", pre.nearest_port),
    ("exit_side", pre.exit_side),
    ("name_trip_ends", pre.name_trip_ends),
    ("od_trip_matrix", pre.od_trip_matrix),
    ("embedding_sizes", datasets.embedding_sizes),
    ("encode_categories", datasets.encode_categories),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_port_naming_matches_sql(spark, data_root, name, job):
    data = f"{data_root}/sf0.01"
    assert_same(job(spark, data), data, getattr(S, f"{name.upper()}_SQL"), rel=1e-9)


@pytest.mark.parametrize("name,job", [c for c in CASES if c[0] in ("cluster_endpoints", "od_trip_matrix")])
def test_port_naming_on_dirty_rows(spark, data_root, name, job):
    data = f"{data_root}/odd"
    assert_same(job(spark, data), data, getattr(S, f"{name.upper()}_SQL"), rel=1e-9)


def test_port_dwell_times_match_sql(spark, data_root):
    data = f"{data_root}/sf0.01"
    assert_same(pre.port_dwell_times(spark, data), data, S.PORT_DWELL_TIMES_SQL, rel=1e-9)


def test_previous_row_ignores_bucket_size(spark):
    from datetime import datetime, timedelta

    from wakeline.operators.tracks import previous_row
    t0 = datetime(2024, 3, 1)
    # Trip times and ports are made up for the test.
    rows = [(1, t0 + timedelta(hours=7 * i), f"P{i % 3}") for i in range(40)] + [(2, t0, "P0")]
    df = spark.createDataFrame(rows, "imo bigint, start_time timestamp, stop_loc_name string")
    small = previous_row(df, "imo", "start_time", ["stop_loc_name"], bucket_seconds=3600)
    big = previous_row(df, "imo", "start_time", ["stop_loc_name"], bucket_seconds=10 ** 9)
    assert small.exceptAll(big).count() == 0 and small.filter("prev is null").count() == 2
