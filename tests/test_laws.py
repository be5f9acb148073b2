"""Stated laws of the queries, checked on the sample tables."""

import numpy as np
from pyspark.sql import functions as F

from wakeline.functions.geo import project_array
from wakeline.functions.wkt import parse_wkb_linestring, parse_wkb_point
from wakeline.plans import analogue, datasets, serving
from wakeline.plans import preprocessing as pre


def test_unprojected_library_points_project_back(spark, sf001):
    rows = analogue.unproject_points(spark, sf001).collect()
    x, y = project_array([r["lon"] for r in rows], [r["lat"] for r in rows])
    assert np.abs(x - np.array([r["x"] for r in rows])).max() < 1e-3
    assert np.abs(y - np.array([r["y"] for r in rows])).max() < 1e-3


def test_named_trip_features(spark, sf001):
    trips = pre.named_trips(spark, sf001)
    sizes = {(r["imo"], r["start_time"]): len(r["lon"]) for r in trips.select("imo", "start_time", "lon").collect()}
    dyn = datasets.dynamic_features(spark, sf001)
    assert dyn.count() == sum(sizes.values())
    course = datasets.encode_course(spark, sf001).select(
        F.max(F.abs(F.col("cos_cog") ** 2 + F.col("sin_cog") ** 2 - 1)).alias("m")).collect()[0]["m"]
    assert course < 1e-12
    span = datasets.scale_dynamic(spark, sf001).agg(F.min("sx"), F.max("sx"), F.min("sy"), F.max("sy")).collect()[0]
    assert tuple(span) == (0.0, 1.0, 0.0, 1.0)

    def counts(df):
        return {(r["imo"], r["start_time"]): r["count"] for r in df.groupBy("imo", "start_time").count().collect()}

    slid = counts(datasets.sliding_windows(spark, sf001))
    sup = counts(datasets.supervised_windows(spark, sf001))
    lib = counts(datasets.build_route_library(spark, sf001))
    for key, t in sizes.items():
        assert slid.get(key, 0) == max(0, t - 9)
        assert sup.get(key, 0) == max(0, t - 10)
        assert lib.get(key, 0) == max(0, t - 60)
    prepared = datasets.prepare_dataset(spark, sf001)
    assert prepared.count() == sum(sup.values())
    assert prepared.filter(F.size("x") != 10).count() == 0


def test_written_trips_read_back_with_geometry(spark, sf001):
    back = pre.named_trips(spark, sf001).collect()
    assert back
    for r in back:
        assert parse_wkb_point(bytes(r["start_geom"])) == (r["start_lon"], r["start_lat"])
        assert parse_wkb_point(bytes(r["stop_geom"])) == (r["stop_lon"], r["stop_lat"])
        assert parse_wkb_linestring(bytes(r["line_geom"])) == list(zip(r["lon"], r["lat"]))


def test_neighbour_weights_and_moments(spark, sf001):
    sums = analogue.neighbour_weights(spark, sf001).groupBy("request_id").agg(F.sum("w").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1) < 1e-12 for r in sums)
    stages = analogue.AnalogueStages(spark, sf001)
    rows = stages.neighbours.select("request_id", "w", "trg_f").collect()
    moments = {r["request_id"]: r for r in analogue.A.weighted_moments(stages.neighbours).collect()}
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append((r["w"], np.asarray(r["trg_f"])))
    for rid, items in by_request.items():
        w = np.array([a for a, _ in items])
        f = np.stack([b for _, b in items])
        mean = w @ f
        assert np.allclose(moments[rid]["mean"], mean, rtol=0, atol=1e-6)
        denom = 1 - (w * w).sum()
        if denom > 0:
            cov = ((f - mean).T * w) @ (f - mean) / denom
            assert np.allclose(np.stack(moments[rid]["cov"]), cov, rtol=1e-9, atol=1e-6)
        else:
            assert moments[rid]["cov"] is None


def test_forecast_samples_are_centred_on_the_mean(spark, sf001):
    stages = analogue.AnalogueStages(spark, sf001)
    moments = analogue.A.weighted_moments(stages.neighbours).filter(F.col("cov").isNotNull())
    samples = analogue.A.sample_forecasts(moments).collect()
    means = {r["request_id"]: (np.asarray(r["mean"]), np.stack(r["cov"])) for r in moments.collect()}
    draws = {}
    for r in samples:
        draws.setdefault(r["request_id"], []).append(np.asarray(r["path"]))
    assert draws
    for rid, ds in draws.items():
        mean, cov = means[rid]
        assert len(ds) == 100
        bound = 4 * np.sqrt(np.clip(np.diag(cov), 0, None) / 100) + 1e-6
        assert (np.abs(np.mean(ds, axis=0) - mean) <= bound).all()


def test_unscale_returns_the_projected_track(spark, sf001):
    back = {(r["request_id"], r["track_no"]): r["track_3035"] for r in serving.unscale(spark, sf001).collect()}
    proj = {(r["request_id"], r["track_no"]): r["track_3035"] for r in serving.project_tracks(spark, sf001).collect()}
    assert back
    for key, track in back.items():
        assert np.allclose(np.array(track), np.array(proj[key]), rtol=0, atol=1e-6)


def test_model_tables_round_trip(spark, sf001):
    checked = serving.model_tables(spark, sf001).collect()
    assert len(checked) == 29 and all(r["ok"] for r in checked)


def _tensors(spark, data_dir, model):
    from wakeline.sources.library import load_model, read_model_params
    return load_model(read_model_params(spark, f"{data_dir}/model_params.parquet"), model).tensors


def test_spark_network_stages_match_direct_numpy(spark, sf001):
    from wakeline.functions import kernels as K
    scaled = serving.scale_requests(spark, sf001).filter(F.col("status") == "ok").collect()
    parsed = {(r["request_id"], r["track_no"]): r for r in serving.read_requests(spark, sf001).collect()}
    fc = _tensors(spark, sf001, "forecaster")
    ae = _tensors(spark, sf001, "autoencoder")
    pred = {(r["request_id"], r["track_no"]): r["pred"] for r in serving.rollout_forecast(spark, sf001).collect()}
    err = {(r["request_id"], r["track_no"]): r["error"] for r in serving.reconstruction_error(spark, sf001).collect()}
    checked = 0
    for r in scaled:
        key = (r["request_id"], r["track_no"])
        x = np.array(r["sx"])[None]
        oc, dc = np.array([r["origin_code"]]), np.array([r["destination_code"]])
        if parsed[key]["endpoint"] == "trajectory_prediction":
            static = np.concatenate([K.embeddings(fc, oc, dc), [[r["s_length"]]]], axis=1)
            want = K.rollout(fc, x, static, parsed[key]["horizon"])[0]
            assert np.allclose(np.array(pred[key]).reshape(-1, 2), want, rtol=1e-9, atol=1e-12)
        else:
            recon = K.decode(ae, K.encode(ae, x), K.embeddings(ae, oc, dc), 10)
            assert abs(err[key] - K.reconstruction_error(recon, x)[0]) < 1e-12
        checked += 1
    assert checked > 0


def test_region_flag_matches_numpy(spark, sf001):
    from wakeline.functions.geo import unproject_array
    flags = {r["request_id"]: r["in_region"] for r in serving.flag_valid_region(spark, sf001).collect()}
    rows = serving.read_requests(spark, sf001).filter(
        (F.col("endpoint") == "route_prediction") & (F.col("status") == "ok")).collect()
    for r in rows:
        t = np.array(r["track"])
        lon, lat = (t[:, 0], t[:, 1]) if r["epsg"] == 4326 else unproject_array(t[:, 0], t[:, 1])
        want = bool(((lon >= 10.205) & (lon <= 10.817) & (lat >= 59.206) & (lat <= 59.598)).all())
        assert flags[r["request_id"]] == want
