"""Hard negatives: rows of another label that score almost as high as an anchor's own.

The score is the inner product of integer vectors. Every row stores its angles to
a few reference directions, and rows lie in files by the nearest of them, so that
a batch covers a narrow window of angles. By the triangle inequality an anchor's
and a batch's angles to one direction bound the angle between them; with the norms
this bounds their scores. Scores are computed only where that leaves a chance.

Anchors go to the rows in passes of bounded size: rows are never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wakeline.llm.vectors import finite, of_one_length, one_per_id
from wakeline.session import run_dir, store

#: Rows among which the reference directions are chosen, those whose ids hash lowest.
FIT_ROWS = 4_000
DIRECTIONS = 16
#: Anchors that one pass over the rows serves, on average, and that are scored at a time.
PASS_ANCHORS = 10_000
CHUNK_ANCHORS = 500
#: Added to every angle, far above rounding errors.
SLACK = 1e-6
#: Scores of shorter vectors, times 100, fit into 64 bits.
LONGEST = float(1 << 28)
EXACT = float(1 << 53)

FOUND = "anchor_id long, window long, vec_id long, score long"


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def spread_directions(rows: np.ndarray) -> np.ndarray:
    """Unit vectors of rows, each as far as possible from those before it."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    units = (rows / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    chosen, nearest = [], np.full(len(units), -1.0)
    for _ in range(min(DIRECTIONS, len(units))):
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), rows.shape[1])


def angles(rows: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction; a zero row counts as orthogonal."""
    return np.arccos(np.clip(rows @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(own: np.ndarray, norms: np.ndarray, batch: np.ndarray, batch_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any row of a batch, from angles and norms."""
    low, high = batch.min(axis=0) - SLACK, batch.max(axis=0) + SLACK
    least = np.maximum(np.maximum(low - own, own - high), 0).max(axis=1, initial=0)
    most = np.minimum(np.minimum(own + high, 2 * np.pi - own - low), np.pi).min(axis=1, initial=np.pi)
    bounds = []
    for cosine, outward in ((np.cos(np.minimum(most + SLACK, np.pi)), -1), (np.cos(np.maximum(least - SLACK, 0)), 1)):
        length = np.where(cosine * outward > 0, batch_norms.max(), batch_norms.min())
        bounds.append(cosine * norms * length + outward * (1e-12 * norms * batch_norms.max() + 1e-6))
    return bounds[0], bounds[1]


def first_rows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Rows (anchor_id, window, vec_id, score, rank): the first ``k`` rows in each window of scores of each anchor.

    ``anchors`` has (vec_id, label, vector, norm, angles, windows), a window
    being (window, low, high). Higher scores come first, ties by smaller id.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "found")
    passes = anchors.count() // PASS_ANCHORS + 1
    for number in range(passes):
        asked = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toPandas()
        search(rows, asked, k, same_label).write.mode("append").parquet(path)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return spark.read.schema(FOUND).parquet(path).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(rows: DataFrame, asked: pd.DataFrame, k: int, same_label: bool) -> DataFrame:
    """Candidates for the first ``k`` of each window, among them all true ones."""
    if asked.empty:
        return rows.sparkSession.createDataFrame([], FOUND)
    width = max(1, int(asked["windows"].map(len).max()))
    windows = np.zeros((3, len(asked), width), np.int64)
    windows[1], windows[2] = 1, 0  # no score fits
    for i, own in enumerate(asked["windows"]):
        for w, window in enumerate(own):
            windows[:, i, w] = window["window"], window["low"], window["high"]
    ids, labels, vectors = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), matrix(asked["vector"])
    norms, own = asked["norm"].to_numpy(), matrix(asked["angles"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, least, highest = windows[0], windows[1].copy(), windows[2]
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.sort_values("vec_id")
            row_ids, row_labels, row_vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
            row_norms = batch["norm"].to_numpy()
            low, high = score_bounds(own, norms, matrix(batch["angles"]), row_norms)
            hopeful = np.flatnonzero(((high[:, None] >= least) & (low[:, None] <= highest) & (least <= highest)).any(axis=1))
            for start in range(0, len(hopeful), CHUNK_ANCHORS):
                at = hopeful[start:start + CHUNK_ANCHORS]
                exact = np.float64 if row_norms.max() * norms[at].max() < EXACT else np.int64
                scores = (vectors[at].astype(exact) @ row_vectors.astype(exact).T).astype(np.int64)
                allowed = ((labels[at][:, None] == row_labels) == same_label) & (ids[at][:, None] != row_ids)
                for w in range(width):
                    fits = allowed & (scores >= least[at, w, None]) & (scores <= highest[at, w, None])
                    anchor, row = np.nonzero(fits)
                    score = scores[anchor, row]
                    order = np.lexsort((row, -score, anchor))  # rows are sorted by id
                    anchor, row, score = anchor[order], row[order], score[order]
                    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
                    last = place == k - 1
                    least[at[anchor[last]], w] = score[last]  # later rows have to reach the k-th best
                    first = place < k
                    yield pd.DataFrame({"anchor_id": ids[at[anchor[first]]], "window": names[at[anchor[first]], w],
                                        "vec_id": row_ids[row[first]], "score": score[first]})

    return rows.mapInPandas(find, FOUND)


def mine(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vector`` holds whole numbers and ``is_anchor`` is a condition on
    ``vec_id``. The positives of an anchor are the first other rows of its
    label. The negatives for each are the first rows of other labels whose score
    is ``low`` to ``high`` percent of the positive's.

    Rows take no part whose id, label or vector is null, whose vector holds null
    or non-finite numbers, has not the most common length, or is 2^28 long or
    longer, as its scores wouldn't fit into 64 bits. Of rows with equal ids one
    counts. Without any usable row there is no result.
    """
    rows = store(one_per_id(vectors.filter(F.col(label).isNotNull() & finite(F.col(vector))), vec_id, label, vector), "vectors")
    rows = of_one_length(rows)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toPandas()["vector"]
    directions = spread_directions(matrix(sample)) if len(sample) else np.empty((0, 0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = matrix(batch["vector"])
                norms = np.linalg.norm(own, axis=1)
                to = angles(own, norms, directions)
                nearest = to.argmin(axis=1) if to.shape[1] else np.zeros(len(own), int)
                yield batch.assign(norm=norms, angles=list(to), nearest=nearest)

    schema = StructType(rows.schema.fields[:]).add("norm", "double").add("angles", ArrayType(DoubleType())).add("nearest", "integer")
    place = ("nearest", F.round(F.array_min("angles"), 3), "vec_id")
    measured = store(rows.mapInPandas(measure, schema).filter(F.col("norm") < LONGEST)
                     .repartitionByRange(*place).sortWithinPartitions(*place), "measured")
    anchors = measured.filter(is_anchor)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    chosen = store(first_rows(measured, anchors.withColumn("windows", everything), positives, True), "positives")
    share = F.struct(F.col("vec_id").alias("window"), F.expr(f"cast(ceil({low} * score / 100.0bd) as long)").alias("low"),
                     F.expr(f"cast(floor({high} * score / 100.0bd) as long)").alias("high"))
    windows = chosen.select(F.col("anchor_id").alias("vec_id"), share.alias("w")).groupBy("vec_id").agg(F.collect_list("w").alias("windows"))
    found = first_rows(measured, anchors.join(windows, "vec_id"), negatives, False)
    scores = chosen.select("anchor_id", F.col("vec_id").alias("window"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
