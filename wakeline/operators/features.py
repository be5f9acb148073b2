"""Model-ready features from named trips: steps, scalers, codes, splits, windows.

Named trips are one row per trip with ordered arrays, so every window of a
trip is cut from its own row with ``slice``: windows never need a shuffle or
an ordered frame, and a trip is never split across tasks.  Fitted scalers and
vocabularies are tiny tables; their statistics are the only values that
reach the Spark driver, where they become literals in the plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import laea_forward

TRIP_KEY = ["imo", "start_time"]
SPLIT_SEED = 22
TEST_FRACTION = 0.2
VAL_FRACTION = 0.25          # of the trips left after the test split
EMBEDDING_WIDTH = 3
CATEGORICAL = (("origin", "start_loc_name"), ("destination", "stop_loc_name"))


def projected_path(trips: DataFrame) -> Column:
    """array<array<double>> of [x, y] metres along the trip's grid points."""
    def one(p: Column) -> Column:
        x, y = laea_forward(p["lon"], p["lat"])
        return F.array(x, y)
    return F.transform(F.arrays_zip(F.col("lon").alias("lon"), F.col("lat").alias("lat")), one)


def dynamic_features(trips: DataFrame) -> DataFrame:
    """One row per (trip, step): x, y in metres, sog and cog."""
    x, y = laea_forward(F.col("p.lon"), F.col("p.lat"))
    z = F.arrays_zip(F.col("lon").alias("lon"), F.col("lat").alias("lat"),
                     F.col("sog").alias("sog"), F.col("cog").alias("cog"))
    df = trips.select(*TRIP_KEY, F.posexplode(z).alias("step", "p"))
    return df.select(*TRIP_KEY, F.col("step").cast("int").alias("step"), x.alias("x"), y.alias("y"),
                     F.col("p.sog").alias("sog"), F.col("p.cog").alias("cog"))


def step_values(features: tuple[str, ...], scaler: MinMax) -> Column:
    """array<array<double>>: the scaled ``features`` of each grid point, of x, y, sog, cos_cog and sin_cog."""
    def one(p: Column) -> Column:
        x, y = laea_forward(p["lon"], p["lat"])
        course = F.radians(p["cog"])
        known = {"x": x, "y": y, "sog": p["sog"], "cos_cog": F.cos(course), "sin_cog": F.sin(course)}
        return F.array(*[scaler.scale(known[f], i) for i, f in enumerate(features)])
    return F.transform(F.arrays_zip(*[F.col(c).alias(c) for c in ("lon", "lat", "sog", "cog")]), one)


def encode_course(df: DataFrame, to_radians: bool = True) -> DataFrame:
    """Replace cog by cos_cog, sin_cog (in that order)."""
    ang = F.radians("cog") if to_radians else F.col("cog")
    cols = [c for c in df.columns if c != "cog"]
    return df.select(*cols, F.cos(ang).alias("cos_cog"), F.sin(ang).alias("sin_cog"))


@dataclass(frozen=True)
class MinMax:
    """A fitted min-max scaler for some features, mapping [min, max] to [0, 1]."""
    features: tuple[str, ...]
    mins: tuple[float, ...]
    maxs: tuple[float, ...]

    def scale(self, value: Column, i: int) -> Column:
        lo, hi = self.mins[i], self.maxs[i]
        if hi == lo:
            return value * F.lit(0.0)
        return (value - F.lit(lo)) / F.lit(hi - lo)

    def unscale(self, value: Column, i: int) -> Column:
        lo, hi = self.mins[i], self.maxs[i]
        return value * F.lit(hi - lo) + F.lit(lo)

    def to_df(self, spark) -> DataFrame:
        rows = [(f, float(a), float(b)) for f, a, b in zip(self.features, self.mins, self.maxs)]
        return spark.createDataFrame(rows, "feature string, min double, max double")


def fit_min_max(df: DataFrame, features: list[str]) -> MinMax:
    """One aggregate pass; only 2 numbers per feature come back, NaN where there are no values."""
    aggs = [F.min(c).alias(f"min_{c}") for c in features] + [F.max(c).alias(f"max_{c}") for c in features]
    row = df.agg(*aggs).collect()[0]

    def values(stat: str) -> tuple[float, ...]:
        return tuple(math.nan if row[f"{stat}_{c}"] is None else float(row[f"{stat}_{c}"]) for c in features)

    return MinMax(tuple(features), values("min"), values("max"))


def scale_dynamic(steps: DataFrame, scaler: MinMax) -> DataFrame:
    return steps.select(*TRIP_KEY, "step", scaler.scale(F.col("x"), 0).alias("sx"),
                        scaler.scale(F.col("y"), 1).alias("sy"))


def fit_path_scaler(trips: DataFrame) -> MinMax:
    """Min and max of x and y over every grid point of every trip."""
    return fit_min_max(dynamic_features(trips), ["x", "y"])


def scale_continuous(trips: DataFrame, scaler: MinMax) -> DataFrame:
    return trips.select(*TRIP_KEY, scaler.scale(F.col("length").cast("double"), 0).alias("s_length"))


def fit_length_scaler(trips: DataFrame) -> MinMax:
    return fit_min_max(trips.select(F.col("length").cast("double").alias("length")), ["length"])


def fit_vocabulary(trips: DataFrame) -> DataFrame:
    """(column, value, code): each column's distinct values in code-point order, from 0.

    Binary string order is code-point order for UTF-8, so no collation or case
    folding applies.  The table has one row per distinct value.
    """
    parts = [trips.select(F.lit(name).alias("column"), F.col(src).alias("value")).distinct()
             for name, src in CATEGORICAL]
    vocab = parts[0].unionByName(parts[1])
    # One row per distinct category value: a small table, ordered within each column.
    w = Window.partitionBy("column").orderBy("value")
    return vocab.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def fit_codes(trips: DataFrame, column: str) -> DataFrame:
    """(value, code): the distinct values of one column in their own order, from 0."""
    values = trips.select(F.lit(column).alias("column"), F.col(column).alias("value")).distinct()
    return values.select("value", (F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1).alias("code"))


def encode_categories(trips: DataFrame, vocab: DataFrame) -> DataFrame:
    """Trip rows with origin_code and destination_code from the vocabulary."""
    out = trips
    for name, src in CATEGORICAL:
        v = vocab.filter(F.col("column") == name).select(
            F.col("value").alias(src), F.col("code").alias(f"{name}_code"))
        out = out.join(F.broadcast(v), src, "left")
    return out


def embedding_sizes(vocab: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    return vocab.groupBy("column").agg(F.count("*").alias("cardinality")).select(
        "column", "cardinality", F.lit(width).cast("int").alias("width"))


def split_column(seed: int = SPLIT_SEED, test: float = TEST_FRACTION, val: float = VAL_FRACTION) -> Column:
    """'train' / 'val' / 'test' from a seeded hash of the trip key.

    A pure function of (seed, imo, start_time): independent of partitioning,
    row order and reruns.  Test takes ``test``, validation ``val`` of the rest.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("imo"), F.col("start_time")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    val_cut = test + (1.0 - test) * val
    return F.when(u < test, "test").when(u < val_cut, "val").otherwise("train")


def split_trips(trips: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return trips.select(*TRIP_KEY, split_column(seed).alias("split"))


def window_starts(n_steps: Column, span: int) -> Column:
    """Starts 0 .. n_steps - span, empty when the trip is shorter than span."""
    return F.when(n_steps >= span, F.sequence(F.lit(0), n_steps - span)).otherwise(F.array().cast("array<int>"))


def sliding_windows(trips: DataFrame, path: Column, window: int = 10, stride: int = 1,
                    keep: list[str] | None = None) -> DataFrame:
    """All windows of ``window`` steps: imo, start_time, start_step, x (+ kept columns)."""
    return _windows(trips, path, window, 0, stride, keep or []).drop("y")


def supervised_windows(trips: DataFrame, path: Column, window: int = 10, horizon: int = 1,
                       stride: int = 1, keep: list[str] | None = None) -> DataFrame:
    """All (window past steps, horizon next steps) pairs: start_step, x, y."""
    return _windows(trips, path, window, horizon, stride, keep or [])


def _windows(trips: DataFrame, path: Column, window: int, horizon: int, stride: int, keep: list[str]) -> DataFrame:
    starts = window_starts(F.size("path"), window + horizon)
    if stride > 1:
        starts = F.filter(starts, lambda s: s % stride == 0)
    # Windows are cut before the explode: their rows then don't carry the whole path.
    cut = F.transform(starts, lambda s: F.struct(
        s.cast("int").alias("start_step"), F.slice("path", s + 1, window).alias("x"),
        F.slice("path", s + 1 + window, horizon).alias("y")))
    df = trips.select(*TRIP_KEY, *keep, path.alias("path")).select(*TRIP_KEY, *keep, F.explode(cut).alias("w"))
    return df.select(*TRIP_KEY, "w.start_step", *keep, "w.x", "w.y")


def scaled_path(path: Column, scaler: MinMax) -> Column:
    return F.transform(path, lambda p: F.array(scaler.scale(p[0], 0), scaler.scale(p[1], 1)))


def dense_index(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """0-based position of every row in ``order``, computed without one task.

    Sort by range, number rows inside each partition, then shift each
    partition by the row counts of the ones before it (a table with one row
    per partition).
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(*order)
    tagged = tagged.withColumn("_in", F.row_number().over(w) - 1)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    cum = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(cum), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint")).drop("_part", "_in", "_off")


def minibatches(windows: DataFrame, batch_size: int = 64, seed: int = SPLIT_SEED,
                key: list[str] | None = None) -> DataFrame:
    """batch_no and position for every window.

    Train and validation windows are shuffled by a seeded hash, test and
    prediction windows keep their key order; batches are consecutive runs of
    ``batch_size`` in that order.
    """
    key = key or ["imo", "start_time", "start_step"]
    shuffled = F.col("split").isin("train", "val")
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    df = windows.withColumn("_shuffle", F.when(shuffled, h).otherwise(F.lit(0)))
    df = dense_index(df, ["split", "_shuffle", *key], "_pos")
    first = df.groupBy("split").agg(F.min("_pos").alias("_first"))
    df = df.join(F.broadcast(first), "split")
    rel = F.col("_pos") - F.col("_first")
    return df.select(*windows.columns, (rel / batch_size).cast("bigint").alias("batch_no"),
                     (rel % batch_size).cast("int").alias("batch_pos"))
