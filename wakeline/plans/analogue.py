"""Analogue route-forecast jobs: each route request to positions from similar voyages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import laea_inverse, track_from_3035, track_to_3035
from wakeline.operators import analogue as A
from wakeline.operators import track_search
from wakeline.operators.features import dense_index, split_column
from wakeline.operators.neural import flat_to_points
from wakeline.plans.datasets import KEY, library_entries, named_trip_rows
from wakeline.session import cut_lineage, run_dir, table_path
from wakeline.sources import requests as R
from wakeline.sources.library import read_route_library as read_library


def route_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid analogue requests with their track in metres, flattened to 22 values."""
    parsed = R.read_requests(spark, table_path(data_dir, "service_requests"))
    ok = parsed.filter((F.col("endpoint") == R.ROUTE) & (F.col("status") == "ok"))
    metres = track_to_3035(F.col("track"), F.col("epsg"))
    return ok.select("request_id", "destination", "horizon", "epsg", F.flatten(metres).alias("q"))


def library(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    store = run_dir(spark, "route_library") if stored else None
    quarantine = run_dir(spark, "route_library_rejects") if stored else None
    return read_library(spark, table_path(data_dir, "route_library"), store, quarantine)


class AnalogueStages:
    """The analogue job's tables; the nearest tracks and the neighbour set are checkpointed once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.queries = cut_lineage(route_queries(spark, data_dir))
        self.library = library(spark, data_dir)
        self.pairs = A.candidates(self.queries, self.library)
        self.distances = A.track_distances(self.queries, self.library)
        self.nearest = cut_lineage(A.nearest_candidates(self.queries, self.library))
        self.weighted = A.neighbour_weights(self.nearest)
        self.neighbours = cut_lineage(A.neighbour_rows(self.weighted, self.library))

    def forecasts(self) -> DataFrame:
        return A.analogue_forecasts(self.neighbours)


def read_route_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid entries, stored partitioned by destination; invalid ones quarantined."""
    return library(spark, data_dir, stored=True)


def unproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = spark.read.parquet(table_path(data_dir, "route_library")).select("lib_id", "src")
    pts = lib.select("lib_id", F.posexplode("src").alias("i", "p"))
    x, y = F.try_element_at("p", F.lit(1)), F.try_element_at("p", F.lit(2))
    lon, lat = laea_inverse(x, y)
    return pts.select("lib_id", F.col("i").cast("int").alias("i"), x.alias("x"), y.alias("y"),
                      lon.alias("lon"), lat.alias("lat"))


def route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return AnalogueStages(spark, data_dir).pairs


def track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return AnalogueStages(spark, data_dir).distances


def nearest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return AnalogueStages(spark, data_dir).nearest


def neighbour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return AnalogueStages(spark, data_dir).weighted.select("request_id", "lib_id", "w")


def future_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    f = AnalogueStages(spark, data_dir).forecasts()
    z = f.select("request_id", F.explode(F.arrays_zip("lib_ids", "pcs")).alias("z"))
    return z.select("request_id", F.col("z.lib_ids").alias("lib_id"), F.col("z.pcs").alias("pc"))


def cluster_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    f = AnalogueStages(spark, data_dir).forecasts()
    z = f.select("request_id", F.explode(F.arrays_zip("lib_ids", "labels")).alias("z"))
    return z.select("request_id", F.col("z.lib_ids").alias("lib_id"), F.col("z.labels").alias("label"))


def assign_route_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen alternative per request; -1 means every neighbour was noise."""
    f = AnalogueStages(spark, data_dir).forecasts()
    members = F.size(F.filter("labels", lambda lab: lab == F.col("chosen")))
    return f.select("request_id", F.col("chosen").alias("cluster"), members.alias("n_members"),
                    (F.col("chosen") == -1).alias("all_noise"))


def latent_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    f = AnalogueStages(spark, data_dir).forecasts()
    return f.select("request_id", flat_to_points(F.col("forecast")).alias("forecast"))


def weighted_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weighted_moments(AnalogueStages(spark, data_dir).neighbours)


def sample_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    moments = A.weighted_moments(AnalogueStages(spark, data_dir).neighbours)
    s = A.sample_forecasts(moments)
    return s.select("request_id", "sample_no", flat_to_points(F.col("path")).alias("path"))


def predict_route_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route request: forecast minutes 5..horizon in its own coordinates, or a status."""
    parsed = R.read_requests(spark, table_path(data_dir, "service_requests")).filter(
        F.col("endpoint") == R.ROUTE)
    stages = AnalogueStages(spark, data_dir)
    f = stages.forecasts().select("request_id", "chosen", flat_to_points(F.col("forecast")).alias("fc"))
    df = parsed.join(f, "request_id", "left")
    sliced = A.horizon_slice(F.col("fc"), F.col("horizon"))
    status = F.when(F.col("status") != "ok", F.col("status")).when(F.col("fc").isNull(), F.lit("no_candidates")) \
        .otherwise(F.lit("ok"))
    out = df.select("request_id", "horizon", "epsg",
                    F.when(status == "ok", track_from_3035(sliced, F.col("epsg"))).alias("prediction"),
                    F.col("chosen").alias("cluster"), status.alias("status"))
    path = run_dir(spark, "route_responses")
    out.write.parquet(path)
    return spark.read.parquet(path)


def backtest(trips: DataFrame) -> DataFrame:
    """Forecasts of the test trips from the entries of the train trips, beside what happened.

    One row per library entry of a test trip. Without train entries there is none.
    """
    entries = library_entries(trips.withColumn("split", split_column()), keep=["split"])
    entries = cut_lineage(dense_index(entries, KEY, "lib_id"))
    tests, library = (entries.filter(F.col("split") == split) for split in ("test", "train"))
    requests = tests.withColumnRenamed("lib_id", "request_id")
    near, _ = track_search.nearest(requests.select("request_id", "destination", F.flatten("src").alias("q")),
                                   library.select("lib_id", "destination", F.flatten("src").alias("s")))
    forecasts = A.analogue_forecasts(A.neighbour_rows(near, library)).select("request_id", flat_to_points(F.col("forecast")).alias("path"))
    last = F.lit(A.HORIZON_POINTS)
    return requests.join(forecasts, "request_id").select(
        *KEY, "destination", A.horizon_slice(F.col("path"), last).alias("prediction"), A.horizon_slice(F.col("trg"), last).alias("actual"))


def knn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the analogue forecast does on voyages that the library doesn't know."""
    return backtest(named_trip_rows(spark, data_dir))
