"""Jobs that fit a network to whole windows of past trips and apply it to them.

Both write their tensors and, per round of training, the training and validation
loss, in the layout of the other models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import window_networks as W
from wakeline.functions.kernels import stack_rows
from wakeline.operators import features as FE
from wakeline.operators import neural as N
from wakeline.operators import training as OT
from wakeline.plans.datasets import KEY, MOTION, WINDOW, kth_smallest, load_fixed_model, named_trip_rows, scaled_motion
from wakeline.plans.models import SEED, write_model
from wakeline.session import cut_lineage
from wakeline.sources.library import Model

FUTURE = 10
#: Rows of the vessel embedding; vessels share them by code, so that its size doesn't grow with the fleet.
VESSEL_ROWS = 1024
DIRECT_ROUNDS, DIRECT_RATE, TWO_WAY_ROUNDS, TWO_WAY_RATE = 8, 1e-3, 8, 3e-3
LOCAL_EPOCHS = 5
BATCH = 64
#: A movement of more than this many metres a minute is impossible; such windows take no part in the fit.
FASTEST = 3_000.0
#: Inputs of the hidden layer are held to this range.
LARGEST = 10.0

FORECAST = "imo long, start_time timestamp, start_step int, prediction array<array<double>>, actual array<array<double>>"


class DirectTask(OT.Task):
    """Scaled motion windows as movements and inputs of the direct forecaster."""

    def __init__(self, scaler: FE.MinMax, centre: np.ndarray, spread: float):
        self.low, self.high = np.array(scaler.mins), np.array(scaler.maxs)
        self.centre, self.spread = centre, spread

    def metres(self, steps: pd.Series) -> np.ndarray:
        """Positions [n, steps, 2] of scaled windows."""
        scaled = np.array([np.stack(x) for x in steps])
        return scaled[:, :, :2] * (self.high - self.low)[:2] + self.low[:2]

    def arrays(self, pdf: pd.DataFrame) -> tuple:
        n, path = len(pdf), self.metres(pdf["x"])
        motion = np.array([np.stack(x)[:, 2:] for x in pdf["x"]]).reshape(n, -1)
        moves = np.diff(path, axis=1).reshape(n, -1) / W.MOVE
        place = (path[:, -1] - self.centre) / self.spread
        inputs = np.clip(np.concatenate([moves, place, motion, stack_rows(pdf["x_cont"], 1)], axis=1), -LARGEST, LARGEST)
        vessel = np.array([c[0] for c in pdf["x_cat"]]) % VESSEL_ROWS
        return moves, inputs, vessel, (self.metres(pdf["y"]) - path[:, -1:]) / W.MOVE

    def loss_grad(self, p: dict, batch: tuple) -> tuple[float, dict]:
        return W.direct_loss_grad(p, *batch)

    def possible(self) -> F.Column:
        """True for windows in which no position is out of reach from the one before it."""
        x, y = ((self.high - self.low)[:2]).tolist()
        path = F.concat("x", "y")
        moves = F.zip_with(F.slice(path, 1, WINDOW + FUTURE - 1), F.slice(path, 2, WINDOW + FUTURE - 1),
                           lambda a, b: F.hypot((b[0] - a[0]) * x, (b[1] - a[1]) * y))
        return F.forall(moves, lambda m: m <= FASTEST)


def direct_forecasts(trips: DataFrame, seed: int = SEED, rounds: int = DIRECT_ROUNDS) -> DataFrame:
    """Ten minutes ahead in one pass for every window of the test trips, by a network fitted on the train trips."""
    spark = trips.sparkSession
    windows, scaler = scaled_motion(trips, features=MOTION, past=WINDOW, future=FUTURE)
    windows = cut_lineage(windows)
    # Coarse figures: the area's middle and extent, the same in every run.
    x, y = (F.percentile_approx(F.element_at("x", -1)[i], [0.1, 0.5, 0.9], 1000).alias(f"q{i}") for i in (0, 1))
    quantiles = windows.filter("split = 'train'").agg(x, y).first()
    if quantiles["q0"] is None:
        return spark.createDataFrame([], FORECAST)
    area = np.array([quantiles["q0"], quantiles["q1"]]).T * (np.array(scaler.maxs) - scaler.mins)[:2] + scaler.mins[:2]
    low, middle, high = area
    task = DirectTask(scaler, middle.round(-4), max(1e4, float((high - low).max().round(-4))) / 2)
    usable = windows.filter(task.possible())
    shards = [OT.make_shards(usable.filter(F.col("split") == split), seed) for split in ("train", "val")]
    inputs = 2 * (WINDOW - 1) + 2 + WINDOW * (len(MOTION) - 2) + 1
    p = W.init_direct(np.random.default_rng(seed), inputs, WINDOW - 1, FUTURE, VESSEL_ROWS)
    log: list = []
    if not shards[0].rows.isEmpty():
        p = OT.fit(*shards, task, p, list(p), seed, rounds, DIRECT_RATE, BATCH, log, LOCAL_EPOCHS, slow_down=True)
    steps = {"step_min": np.array(scaler.mins), "step_max": np.array(scaler.maxs), "centre": task.centre, "spread": np.array([task.spread])}
    write_model(spark, Model("direct_forecaster", p | steps, {}), log, {}, "direct_forecaster")

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                moves, inputs, vessel, _ = task.arrays(batch)
                last = task.metres(batch["x"])[:, -1:]
                ahead = last + W.direct_steps(p, moves, inputs, vessel)[0] * W.MOVE
                yield batch[KEY].assign(prediction=[list(x) for x in ahead], actual=[list(x) for x in task.metres(batch["y"])])

    return windows.filter("split = 'test'").mapInPandas(forecast, FORECAST)


def train_direct_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the direct forecaster and set its forecasts of held-out trips beside what happened."""
    return direct_forecasts(named_trip_rows(spark, data_dir))


class TwoWayTask(OT.SideBySideTask):
    def arrays(self, pdf: pd.DataFrame) -> tuple:
        x = stack_rows(pdf["x"], 2 * WINDOW).reshape(len(pdf), WINDOW, 2)
        return x, pdf["origin_code"].to_numpy(np.int64), pdf["destination_code"].to_numpy(np.int64)

    def loss_grads(self, p: dict, batch: tuple, weight: np.ndarray) -> tuple[np.ndarray, dict]:
        return W.two_way_loss_grads(p, *batch, weight)

    def rebuilt(self, p: dict, batch: tuple) -> np.ndarray:
        return W.rebuild(p, *batch)[0]


def flag_windows(trips: DataFrame, scaler: FE.MinMax, seed: int = SEED, rounds: int = TWO_WAY_ROUNDS) -> DataFrame:
    """Every ten-minute window with its error under a two-way autoencoder of usual movement, and whether that is too high.

    The network is fitted on train windows and the threshold on val windows
    that lie inside the scaler's range. Without either there is no result.
    """
    spark = trips.sparkSession
    vocab = cut_lineage(FE.fit_vocabulary(trips))
    coded = FE.encode_categories(trips, vocab).withColumn("split", FE.split_column())
    keep = ["split", "origin_code", "destination_code"]
    windows = FE.sliding_windows(coded, FE.scaled_path(FE.projected_path(coded), scaler), WINDOW, keep=keep)
    inside = F.forall("x", lambda p: p[0].between(0, 1) & p[1].between(0, 1))
    # One plain list a window: Python takes several times longer to read lists of lists.
    windows = cut_lineage(windows.withColumn("inside", inside).withColumn("x", F.flatten("x")))
    train, val = (OT.make_shards(windows.filter(F.col("inside") & (F.col("split") == split)), seed) for split in ("train", "val"))
    schema = "imo long, start_time timestamp, start_step int, split string, inside boolean, error double"
    if train.rows.isEmpty() or val.rows.isEmpty():
        return spark.createDataFrame([], schema).drop("inside").withColumns({"threshold": F.lit(0.0), "anomaly": F.lit(False)})
    task = TwoWayTask()
    n, *middle = OT.sum_over(train, lambda _, rows: np.array([len(rows), *task.arrays(rows)[0].mean(axis=1).sum(axis=0)]))
    cards = {r["column"]: r["count"] for r in vocab.groupBy("column").count().collect()}
    p = W.init_two_way(np.random.default_rng(seed), np.array(middle) / n, WINDOW, (cards["origin"], cards["destination"]))
    log: list = []
    p = OT.fit(train, val, task, p, list(p), seed, rounds, TWO_WAY_RATE, BATCH, log, LOCAL_EPOCHS, slow_down=True)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, origin, destination = task.arrays(batch)
                error = ((W.rebuild(p, x, origin, destination)[0] - x) ** 2).mean(axis=(1, 2))
                yield batch[[*KEY, "split", "inside"]].assign(error=error)

    scored = cut_lineage(windows.mapInPandas(score, schema))
    threshold = kth_smallest(scored.filter("inside AND split = 'val'"), 995, 1000).first()["threshold"]
    labels = {c: [r["value"] for r in vocab.filter(F.col("column") == c).orderBy("code").collect()] for c in cards}
    codes = {f"vocab_{c}": np.arange(len(names), dtype=float) for c, names in labels.items()}
    fitted = {"threshold": np.array([threshold]), "dynamic_min": np.array(scaler.mins), "dynamic_max": np.array(scaler.maxs)}
    write_model(spark, Model("two_way_autoencoder", p | codes | fitted, labels), log, {}, "two_way_autoencoder")
    return scored.drop("inside").withColumn("threshold", F.lit(threshold)).withColumn("anomaly", F.col("error") > threshold)


def scan_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unusual stretches in the whole trip history."""
    model = load_fixed_model(spark, data_dir, N.AUTOENCODER)
    scaler = FE.MinMax(("x", "y"), tuple(model["dynamic_min"].tolist()), tuple(model["dynamic_max"].tolist()))
    return flag_windows(named_trip_rows(spark, data_dir), scaler)
