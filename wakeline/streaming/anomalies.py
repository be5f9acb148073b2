"""Anomaly scoring of service requests as they arrive.

Scoring a window needs nothing but the window and the fixed model, so the
stream is stateless: parse, project, scale and code, then one Arrow stage
that runs the autoencoder on the rows that passed every check.  The Parquet
sink commits each micro-batch through its own metadata log, which makes the
output exactly-once across stops and restarts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions import kernels as K
from wakeline.functions.geo import track_to_3035
from wakeline.operators import neural as N
from wakeline.sources import requests as R
from wakeline.sources.library import Model

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
])
OUT_COLUMNS = ["request_id", "track_no", "error", "anomaly", "status"]


def score_anomaly_requests(parsed: DataFrame, model: Model) -> DataFrame:
    """Every anomaly-service row with its error, flag and status, in one pass."""
    rows = parsed.filter(F.col("endpoint") == R.ANOMALY)
    rows = rows.withColumn("track_3035", track_to_3035(F.col("track"), F.col("epsg")))
    rows = N.scale_and_code(rows, model)
    status = F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("scale_status"))
    rows = rows.select("request_id", "track_no", status.alias("status"),
                       F.flatten("sx").alias("_x"), "origin_code", "destination_code")
    bc = parsed.sparkSession.sparkContext.broadcast(model.tensors)
    threshold = N.threshold_of(model)

    def run(batches):
        t = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            err = np.full(len(pdf), np.nan)
            ok = (pdf["status"] == "ok").to_numpy()
            if ok.any():
                sub = pdf[ok]
                x = K.stack_rows(sub["_x"], 2 * N.WINDOW).reshape(len(sub), -1, 2)
                emb = K.embeddings(t, sub["origin_code"].to_numpy(np.int64),
                                   sub["destination_code"].to_numpy(np.int64))
                err[ok] = K.reconstruction_error(K.decode(t, K.encode(t, x), emb, x.shape[1]), x)
            out = pdf[["request_id", "track_no", "status"]].copy()
            out["error"] = np.where(ok, err, None)
            yield out

    scored = rows.mapInPandas(run, "request_id bigint, track_no int, status string, error double")
    flag = F.when(F.col("status") == "ok", F.col("error") > F.lit(threshold))
    return scored.select("request_id", "track_no", "error", flag.alias("anomaly"), "status")


def start_anomaly_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         model: Model, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    requests = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                .option("recursiveFileLookup", "true").parquet(source_dir))
    scored = score_anomaly_requests(R.parse_requests(requests), model)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def run_until_caught_up(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        model: Model, files_per_batch: int = 1) -> DataFrame:
    q = start_anomaly_stream(spark, source_dir, out_dir, checkpoint_dir, model, files_per_batch, True)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.parquet(out_dir).select(*OUT_COLUMNS)
