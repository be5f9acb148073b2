"""Service jobs over a whole table of posted requests.

The three services (neural route forecast, anomaly detection and analogue
route forecast) answer one request at a time over HTTP in their original
form; here each is a batch job over every posted body, keyed by
(request_id, track_no), with rejected tracks kept and labelled by status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import track_from_3035, track_to_3035, unproject_track
from wakeline.operators import neural as N
from wakeline.plans.analogue import predict_route_knn
from wakeline.session import run_dir, table_path
from wakeline.sources import requests as R
from wakeline.sources.library import Model, check_model_tables, load_model, read_model_params

KEYS = ["request_id", "track_no"]


def _requests(spark: SparkSession, data_dir: str, quarantine: bool = False) -> DataFrame:
    q = run_dir(spark, "request_quarantine") if quarantine else None
    return R.read_requests(spark, table_path(data_dir, "service_requests"), q)


def _models(spark: SparkSession, data_dir: str) -> tuple[Model, Model]:
    params = read_model_params(spark, table_path(data_dir, "model_params"))
    return load_model(params, N.FORECASTER), load_model(params, N.AUTOENCODER)


def projected(parsed: DataFrame) -> DataFrame:
    """Request rows with track_3035 and a projection status."""
    epsg_ok = F.col("epsg").isin(3035, 4326)
    return parsed.select("*", track_to_3035(F.col("track"), F.col("epsg")).alias("track_3035"),
                         F.when(epsg_ok, F.lit("ok")).otherwise(F.lit("bad_epsg")).alias("proj_status"))


def scaled_requests(parsed: DataFrame, forecaster: Model, autoencoder: Model) -> DataFrame:
    """Valid neural-service rows scaled and coded with their service's model."""
    ok = projected(parsed.filter(F.col("status") == "ok"))
    fc = N.scale_and_code(ok.filter(F.col("endpoint") == R.FORECAST), forecaster, with_length=True)
    ae = N.scale_and_code(ok.filter(F.col("endpoint") == R.ANOMALY), autoencoder, with_length=False)
    return fc.unionByName(ae)


# ---------------------------------------------------------------- queries

def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posted body as validated track rows; rejected ones also quarantined."""
    return _requests(spark, data_dir, quarantine=True)


def project_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    p = projected(_requests(spark, data_dir))
    return p.select(*KEYS, "track_3035", F.col("proj_status").alias("status"))


def scale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    fc, ae = _models(spark, data_dir)
    s = scaled_requests(_requests(spark, data_dir), fc, ae)
    return s.select(*KEYS, "sx", "origin_code", "destination_code", "s_length",
                    F.col("scale_status").alias("status"))


def unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    fc, ae = _models(spark, data_dir)
    s = scaled_requests(_requests(spark, data_dir), fc, ae)
    back = F.when(F.col("endpoint") == R.FORECAST, N.unscale_points(F.col("sx"), fc)).otherwise(
        N.unscale_points(F.col("sx"), ae))
    return s.select(*KEYS, back.alias("track_3035"))


def embed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    fc, ae = _models(spark, data_dir)
    s = scaled_requests(_requests(spark, data_dir), fc, ae)
    emb = F.when(F.col("endpoint") == R.FORECAST, N.embedding_column(fc)).otherwise(N.embedding_column(ae))
    return s.select(*KEYS, emb.alias("emb"))


def service_rows(parsed: DataFrame, endpoint: str, model: Model, with_length: bool = False) -> DataFrame:
    """All tracks of one neural service, scaled and coded where their status is ok."""
    rows = parsed.filter(F.col("endpoint") == endpoint).withColumn("track_3035", track_to_3035(F.col("track"), F.col("epsg")))
    rows = N.scale_and_code(rows, model, with_length=with_length)
    rows = rows.withColumn("status", F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("scale_status")))
    return rows.withColumn("sx", F.when(F.col("status") == "ok", F.col("sx")))


def _forecasts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Model]:
    """Scaled forecasts of every forecast-service track, null where its status isn't ok."""
    model = _models(spark, data_dir)[0]
    rows = service_rows(_requests(spark, data_dir), R.FORECAST, model, with_length=True)
    return N.forecast(rows, model, [*KEYS, "epsg", "status"], F.col("horizon")), model


def mlp_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir)[0].filter("status = 'ok'").select(*KEYS, "next")


def rollout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir)[0].filter("status = 'ok'").select(*KEYS, "pred")


def predict_route_nn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast-service track: predictions in request coordinates, or null and a status."""
    scored, model = _forecasts(spark, data_dir)
    back = track_from_3035(N.unscale_points(F.col("pred"), model), F.col("epsg"))
    out = scored.select(*KEYS, F.when(F.col("status") == "ok", back).alias("predictions"), "status")
    path = run_dir(spark, "route_forecasts")
    out.write.parquet(path)
    back = spark.read.parquet(path)
    track_responses(back, R.FORECAST, "predictions", "predictions").write.parquet(run_dir(spark, "forecast_responses"))
    return back


def anomaly_rows(parsed: DataFrame, model: Model) -> DataFrame:
    """Every anomaly-service window with its code, reconstruction, error and flag, null where its status isn't ok."""
    scored = N.autoencode(service_rows(parsed, R.ANOMALY, model), model, [*KEYS, "status", "origin", "destination"])
    return scored.withColumn("anomaly", F.col("error") > F.lit(N.threshold_of(model)))


def _anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_rows(_requests(spark, data_dir), _models(spark, data_dir)[1])


def encode_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalies(spark, data_dir).filter("status = 'ok'").select(*KEYS, "code")


def reconstruct_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalies(spark, data_dir).filter("status = 'ok'").select(*KEYS, "recon")


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalies(spark, data_dir).filter("status = 'ok'").select(*KEYS, "error")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalies(spark, data_dir).filter("status = 'ok'").select(*KEYS, "anomaly")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anomaly-service window: error, flag and status; flags written per request."""
    path = run_dir(spark, "anomaly_flags")
    _anomalies(spark, data_dir).select(*KEYS, "error", "anomaly", "status").write.parquet(path)
    back = spark.read.parquet(path)
    track_responses(back, R.ANOMALY, "anomaly", "anomalies").write.parquet(run_dir(spark, "anomaly_responses"))
    return back


def anomaly_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalies(spark, data_dir).filter("status = 'ok'").groupBy("origin", "destination").agg(
        F.count("*").alias("n_windows"),
        F.sum(F.col("anomaly").cast("bigint")).alias("n_flagged"),
    ).withColumn("rate", F.col("n_flagged") / F.col("n_windows"))


def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every tensor, after a save and read-back of the tables."""
    path = run_dir(spark, "model_tables")
    read_model_params(spark, table_path(data_dir, "model_params")).write.parquet(path)
    return check_model_tables(spark.read.parquet(path))


def flag_valid_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each valid analogue request lies wholly inside the models' area."""
    rows = _requests(spark, data_dir).filter((F.col("endpoint") == R.ROUTE) & (F.col("status") == "ok"))
    deg = F.when(F.col("epsg") == 4326, F.col("track")).otherwise(unproject_track(F.col("track")))
    inside = F.forall(deg, lambda p: p[0].between(10.205, 10.817) & p[1].between(59.206, 59.598))
    return rows.select("request_id", inside.alias("in_region"))


def slice_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _requests(spark, data_dir).filter((F.col("endpoint") == R.ROUTE) & (F.col("status") == "ok"))
    n = F.greatest(F.least(F.col("horizon"), F.lit(50)) - 4, F.lit(0)).cast("int")
    return rows.select("request_id", "horizon", n.alias("n_points"),
                       F.when(n > 0, F.lit(5)).cast("int").alias("first_minute"))


def track_responses(rows: DataFrame, endpoint: str, value: str, name: str) -> DataFrame:
    """One JSON body per request: each track's result and status, in track order."""
    g = rows.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("track_no", value, "status"))).alias("t"))
    body = F.to_json(F.struct(F.col(f"t.{value}").alias(name), F.col("t.status").alias("status")))
    return g.select("request_id", F.lit(endpoint).alias("endpoint"), body.alias("response"))


def responses(route: DataFrame, forecast: DataFrame, anomaly: DataFrame) -> DataFrame:
    """One JSON body per request, results in track order, as each service answers.

    route: request_id, prediction, status; forecast: request_id, track_no,
    predictions, status; anomaly: request_id, track_no, anomaly, status.
    """
    r = route.select("request_id", F.lit(R.ROUTE).alias("endpoint"),
                     F.to_json(F.struct(F.col("prediction").alias("prediction"),
                                        F.col("status").alias("status"))).alias("response"))

    f = track_responses(forecast, R.FORECAST, "predictions", "predictions")
    a = track_responses(anomaly, R.ANOMALY, "anomaly", "anomalies")
    return r.unionByName(f).unionByName(a)


def write_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's JSON response, written as JSON lines ordered by request id."""
    route = predict_route_knn(spark, data_dir)
    forecast = predict_route_nn(spark, data_dir)
    anomaly = detect_anomalies(spark, data_dir)
    out = responses(route, forecast, anomaly)
    path = run_dir(spark, "responses")
    out.repartitionByRange("request_id").sortWithinPartitions("request_id").write.json(path)
    return spark.read.schema("request_id bigint, endpoint string, response string").json(path)
