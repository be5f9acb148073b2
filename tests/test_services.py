"""The service jobs from posted bodies to answers, against one request at a time in plain Python."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.functions import kernels as K
from wakeline.functions.geo import project_array, unproject_array
from wakeline.plans import datasets, serving
from wakeline.sources import requests as R
from wakeline.sources.library import load_model, read_model_params


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def models(spark, folder):
    params = read_model_params(spark, os.path.join(folder, "model_params.parquet"))
    return load_model(params, "forecaster"), load_model(params, "autoencoder")


@pytest.fixture(scope="module")
def bodies(spark, folder):
    found = {}
    for row in spark.read.parquet(os.path.join(folder, "service_requests.parquet")).collect():
        try:
            found[row.request_id] = json.loads(row.body)
        except ValueError:
            pass
    return found


def inputs(body, k, model):
    """One track's scaled window and embeddings."""
    track = np.array(body["trajectory_data"][k], float)
    metres = np.stack(project_array(track[:, 0], track[:, 1]), axis=1) if int(body["EPSG"]) == 4326 else track
    low, high = model["dynamic_min"], model["dynamic_max"]
    codes = [np.array([model.vocab[c].index(body[c][k])]) for c in ("origin", "destination")]
    return ((metres - low) / (high - low))[None], K.embeddings(model.tensors, *codes)


def test_neural_forecasts(spark, folder, models, bodies):
    model = models[0]
    rows = serving.predict_route_nn(spark, folder).collect()
    assert {r.status for r in rows} >= {"ok", "unknown_category"}
    for row in rows:
        assert (row.predictions is not None) == (row.status == "ok")
        if row.status == "ok":
            body = bodies[row.request_id]
            window, emb = inputs(body, row.track_no, model)
            length = (float(np.ravel(body["length"][row.track_no])[0]) - model["cont_min"]) / (model["cont_max"] - model["cont_min"])
            path = K.rollout(model.tensors, window, np.concatenate([emb, [length]], axis=1), int(body["horizon"]))[0]
            path = path * (model["dynamic_max"] - model["dynamic_min"]) + model["dynamic_min"]
            if int(body["EPSG"]) == 4326:
                path = np.stack(unproject_array(path[:, 0], path[:, 1]), axis=1)
            assert np.allclose(np.array(row.predictions).reshape(-1, 2), path, rtol=1e-7)


def test_anomaly_flags(spark, folder, models, bodies):
    model = models[1]
    rows = serving.detect_anomalies(spark, folder).collect()
    for row in rows:
        assert (row.error is not None) == (row.anomaly is not None) == (row.status == "ok")
        if row.status == "ok":
            window, emb = inputs(bodies[row.request_id], row.track_no, model)
            error = K.reconstruction_error(K.decode(model.tensors, K.encode(model.tensors, window), emb, 10), window)[0]
            assert row.error == pytest.approx(error, rel=1e-9) and row.anomaly == (row.error > model["threshold"][0])
    # An error that equals the threshold is no anomaly.
    least = min(r.error for r in rows if r.error is not None)
    model.tensors["threshold"] = np.array([least])
    parsed = R.read_requests(spark, os.path.join(folder, "service_requests.parquet"))
    again = serving.anomaly_rows(parsed, model).filter(F.col("error") <= least).select("anomaly").distinct().collect()
    assert [r.anomaly for r in again] == [False]


def test_every_request_is_answered_once(spark, sf001):
    asked = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    answers = serving.write_responses(spark, sf001).collect()
    assert sorted(r.request_id for r in answers) == sorted(r.request_id for r in asked.select("request_id").collect())
    for row in answers:
        answer = json.loads(row.response)
        if row.endpoint == R.ROUTE:
            assert ("prediction" in answer) == (answer["status"] == "ok")
        else:
            assert len(answer["status"]) >= 1


def test_static_features_of_windows(spark, sf001):
    trips = {(r.imo, r.start_time): r for r in datasets.named_trip_rows(spark, sf001).select(
        "imo", "start_time", "length", "start_loc_name", "stop_loc_name").collect()}
    lengths = [r.length for r in trips.values()]
    names = [sorted({r[c] for r in trips.values()}) for c in ("start_loc_name", "stop_loc_name")]
    scaled = {k: (r.length - min(lengths)) / max(max(lengths) - min(lengths), 1) for k, r in trips.items()}
    assert {(r.imo, r.start_time): r.s_length for r in datasets.scale_continuous(spark, sf001).collect()} == pytest.approx(scaled)
    for r in datasets.attach_static(spark, sf001).collect():
        key = (r.imo, r.start_time)
        assert (names[0][r.origin_code], names[1][r.destination_code]) == (trips[key].start_loc_name, trips[key].stop_loc_name)
        assert r.s_length == pytest.approx(scaled[key])
