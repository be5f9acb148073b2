"""Scoring with the fitted networks as Spark stages.

Scaling, coding and embedding lookups are column expressions (constants of
the fitted model become literals in the plan).  The networks themselves run
in one ``mapInPandas`` stage per model: no shuffle, weights shipped once per
executor as a broadcast variable, rows batched through Arrow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import kernels as K
from wakeline.sources.library import Model

WINDOW = 10
FORECASTER = "forecaster"
AUTOENCODER = "autoencoder"


def points_to_flat(track: Column) -> Column:
    return F.flatten(track)


def flat_to_points(flat: Column) -> Column:
    """array<double> [x0, y0, x1, y1, ...] -> array<array<double>>."""
    n = F.size(flat) / 2
    idx = F.when(F.size(flat) > 1, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.array(flat[2 * i], flat[2 * i + 1]))


def _scale(v: Column, lo: float, hi: float) -> Column:
    if hi == lo:
        return v * F.lit(0.0)
    return (v - F.lit(lo)) / F.lit(hi - lo)


def _unscale(v: Column, lo: float, hi: float) -> Column:
    return v * F.lit(hi - lo) + F.lit(lo)


def scale_points(track: Column, model: Model) -> Column:
    lo, hi = model["dynamic_min"], model["dynamic_max"]
    return F.transform(track, lambda p: F.array(_scale(p[0], float(lo[0]), float(hi[0])),
                                                _scale(p[1], float(lo[1]), float(hi[1]))))


def unscale_points(track: Column, model: Model) -> Column:
    lo, hi = model["dynamic_min"], model["dynamic_max"]
    return F.transform(track, lambda p: F.array(_unscale(p[0], float(lo[0]), float(hi[0])),
                                                _unscale(p[1], float(lo[1]), float(hi[1]))))


def code_of(value: Column, labels: list[str]) -> Column:
    """Position of the exact value in the vocabulary labels; null when unseen."""
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    return F.try_element_at(mapping, value).cast("int")


def scale_length(length: Column, model: Model) -> Column:
    return _scale(length, float(model["cont_min"][0]), float(model["cont_max"][0]))


def scale_and_code(rows: DataFrame, model: Model, track: str = "track_3035", with_length: bool = False) -> DataFrame:
    """Adds sx (scaled points), origin_code, destination_code, s_length and status."""
    oc = code_of(F.col("origin"), model.vocab["origin"])
    dc = code_of(F.col("destination"), model.vocab["destination"])
    s_len = scale_length(F.col("length"), model) if with_length else F.lit(None).cast("double")
    out = rows.select("*", scale_points(F.col(track), model).alias("sx"), oc.alias("origin_code"),
                      dc.alias("destination_code"), s_len.alias("s_length"))
    status = F.when(F.col("origin_code").isNull() | F.col("destination_code").isNull(),
                    F.lit("unknown_category")).otherwise(F.lit("ok"))
    return out.withColumn("scale_status", status)


def embedding_column(model: Model) -> Column:
    """emb_origin[origin_code] ++ emb_destination[destination_code]; null for a null code."""
    eo = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in model["emb_origin"]])
    ed = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in model["emb_destination"]])
    o = F.try_element_at(eo, F.col("origin_code") + 1)
    d = F.try_element_at(ed, F.col("destination_code") + 1)
    return F.when(o.isNotNull() & d.isNotNull(), F.concat(o, d))


def _broadcast(df: DataFrame, model: Model):
    return df.sparkSession.sparkContext.broadcast(model.tensors)


def _scorable(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[["_x", "origin_code", "destination_code"]].notna().all(axis=1).to_numpy()


def _spread(values, good: np.ndarray) -> np.ndarray:
    """One entry per row: the next of ``values`` where ``good``, else null."""
    out = np.full(len(good), None, dtype=object)
    for i, value in zip(np.flatnonzero(good), values):
        out[i] = value
    return out


def forecast(scored: DataFrame, model: Model, keys: list[str], horizon: Column | int,
             window_col: str = "sx") -> DataFrame:
    """keys + next (first predicted point) + pred (horizon points), scaled units.

    ``keys`` may name any columns to carry along. ``scored`` has a continuous
    column s_length; rows without a window or codes get null.
    """
    bc = _broadcast(scored, model)
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    df = scored.select(*keys, points_to_flat(F.col(window_col)).alias("_x"), "origin_code",
                       "destination_code", F.col("s_length").cast("double").alias("s_length"),
                       h.cast("int").alias("_h"))
    key_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    schema = f"{key_types}, next array<double>, pred array<double>"

    def run(batches):
        t = bc.value
        for whole in batches:
            good = _scorable(whole)
            pdf, n = whole[good], int(good.sum())
            out = whole[keys].copy()
            if n == 0:
                yield out.assign(next=None, pred=None)
                continue
            x = K.stack_rows(pdf["_x"], 2 * WINDOW).reshape(n, -1, 2)
            emb = K.embeddings(t, pdf["origin_code"].to_numpy(np.int64), pdf["destination_code"].to_numpy(np.int64))
            static = np.concatenate([emb, pdf["s_length"].to_numpy(np.float64)[:, None]], axis=1)
            hz = np.maximum(pdf["_h"].fillna(0).to_numpy(np.int64), 0)
            steps = max(int(hz.max()), 1)
            pred = K.rollout(t, x, static, steps)
            out["next"] = _spread(pred[:, 0, :], good)
            out["pred"] = _spread((pred[i, :hz[i]].ravel() for i in range(n)), good)
            yield out

    res = df.mapInPandas(run, schema)
    return res.select(*keys, "next", flat_to_points(F.col("pred")).alias("pred"))


def autoencode(scored: DataFrame, model: Model, keys: list[str], window_col: str = "sx") -> DataFrame:
    """keys + code (encoder state) + recon (decoded window) + error (scaled MSE).

    ``keys`` may name any columns to carry along; rows without a window or codes get null.
    """
    bc = _broadcast(scored, model)
    df = scored.select(*keys, points_to_flat(F.col(window_col)).alias("_x"), "origin_code", "destination_code")
    key_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    schema = f"{key_types}, code array<double>, recon array<double>, error double"

    def run(batches):
        t = bc.value
        for whole in batches:
            good = _scorable(whole)
            pdf, n = whole[good], int(good.sum())
            out = whole[keys].copy()
            if n == 0:
                yield out.assign(code=None, recon=None, error=None)
                continue
            x = K.stack_rows(pdf["_x"], 2 * WINDOW).reshape(n, -1, 2)
            emb = K.embeddings(t, pdf["origin_code"].to_numpy(np.int64), pdf["destination_code"].to_numpy(np.int64))
            code = K.encode(t, x)
            recon = K.decode(t, code, emb, x.shape[1])
            out["code"] = _spread(code, good)
            out["recon"] = _spread(recon.reshape(n, -1), good)
            out["error"] = _spread(K.reconstruction_error(recon, x), good)
            yield out

    res = df.mapInPandas(run, schema)
    return res.select(*keys, "code", flat_to_points(F.col("recon")).alias("recon"), "error")


def threshold_of(model: Model) -> float:
    return float(model["threshold"].ravel()[0])

