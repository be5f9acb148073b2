import pytest

from tests.oracle import assert_same
from wakeline.plans import analogue, serving
from wakeline.plans import preprocessing as pre
from wakeline.plans import serving_sql as S

CASES = [
    ("read_requests", serving.read_requests, S.READ_REQUESTS_SQL, 1e-12),
    ("slice_horizon", serving.slice_horizon, S.SLICE_HORIZON_SQL, 0),
    ("project_tracks", serving.project_tracks, S.PROJECT_TRACKS_SQL, 1e-9),
    ("model_tables", serving.model_tables, S.MODEL_TABLES_SQL, 0),
    ("read_route_library", analogue.read_route_library, S.READ_ROUTE_LIBRARY_SQL, 0),
    ("route_candidates", analogue.route_candidates, S.ROUTE_CANDIDATES_SQL, 0),
    ("track_distance", analogue.track_distance, S.TRACK_DISTANCE_SQL, 1e-9),
    ("nearest_tracks", analogue.nearest_tracks, S.NEAREST_TRACKS_SQL, 1e-9),
    ("neighbour_weights", analogue.neighbour_weights, S.NEIGHBOUR_WEIGHTS_SQL, 1e-9),
    ("read_ports", pre.read_ports, S.READ_PORTS_SQL, 1e-9),
    ("project_points", pre.project_points, S.PROJECT_POINTS_SQL, 1e-9),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql, rel):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), data, sql, rel=max(rel, 1e-15))


MORE = [
    ("scale_requests", serving.scale_requests, S.SCALE_REQUESTS_SQL),
    ("unscale", serving.unscale, S.UNSCALE_SQL),
    ("embed_categories", serving.embed_categories, S.EMBED_CATEGORIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_scaling_matches_sql(spark, data_root, folder, name, job, sql):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), data, sql, rel=1e-9)


@pytest.mark.parametrize("name", ["trip_endpoints", "trip_geometry"])
def test_trip_shapes_match_sql(spark, data_root, name):
    from wakeline.plans import trips_sql as TS
    data = f"{data_root}/sf0.01"
    assert_same(getattr(pre, name)(spark, data), data, getattr(TS, f"{name.upper()}_SQL"), rel=1e-9)
