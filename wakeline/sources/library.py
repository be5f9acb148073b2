"""The analogue route library and the fitted model tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import write_version

SRC_POINTS = 11
TRG_POINTS = 50


def _points_ok(track: Column, n: int) -> Column:
    return (track.isNotNull() & (F.size(track) == n)
            & F.forall(track, lambda p: p.isNotNull() & (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull()
                       & ~F.isnan(p[0]) & ~F.isnan(p[1])))


def library_valid(lib: DataFrame) -> Column:
    return F.col("destination").isNotNull() & _points_ok(F.col("src"), SRC_POINTS) & _points_ok(F.col("trg"), TRG_POINTS)


#: Column that names the folder of a stored library's destination.
FOLDER_KEY = "to"


def by_destination(lib: DataFrame) -> DataFrame:
    """Library rows laid out for one folder per destination, busy ones over many tasks.

    The folder's name has a leading ``=``, so that an empty or numeric destination
    is a valid name too; the destination itself stays a column of the files.
    """
    return lib.withColumn(FOLDER_KEY, F.concat(F.lit("="), "destination")).hint("rebalance", F.col(FOLDER_KEY))


def read_route_library(spark: SparkSession, path: str, store_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Valid library entries (destination kept as stored; case counts).

    With ``store_path`` the valid entries are stored (as a new version)
    partitioned by destination; with ``quarantine_path`` the invalid entries
    are kept there.
    """
    lib = spark.read.parquet(path).select("lib_id", "destination", "src", "trg")
    checked = lib.withColumn("_valid", library_valid(lib))
    if quarantine_path is not None:
        write_version(checked.filter(~F.col("_valid")).drop("_valid"), quarantine_path)
    valid = checked.filter("_valid").drop("_valid")
    if store_path is not None:
        folder = write_version(by_destination(valid), store_path, [FOLDER_KEY])
        return spark.read.parquet(folder).select("lib_id", "destination", "src", "trg")
    return valid


def read_model_params(spark: SparkSession, path: str) -> DataFrame:
    """One row per (model, tensor): repeated copies collapse to one."""
    df = spark.read.parquet(path).select("model", "tensor", "shape", "vals", "labels")
    return df.dropDuplicates(["model", "tensor"])


def check_model_tables(params: DataFrame) -> DataFrame:
    """(model, tensor, n_values, ok): shape product and vocabulary labels agree with vals."""
    n = F.size("vals")
    prod = F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, d: acc * d.cast("bigint"))
    vocab_ok = F.when(F.col("tensor").startswith("vocab_"),
                      F.coalesce(F.size("labels") == n, F.lit(False))).otherwise(F.lit(True))
    return params.select("model", "tensor", n.cast("int").alias("n_values"),
                         F.coalesce((prod == n) & vocab_ok, F.lit(False)).alias("ok"))


@dataclass
class Model:
    """A model's tensors as NumPy arrays (row-major) and its vocabularies."""
    name: str
    tensors: dict[str, np.ndarray]
    vocab: dict[str, list[str]]

    def __getitem__(self, key: str) -> np.ndarray:
        return self.tensors[key]

    def has(self, key: str) -> bool:
        return key in self.tensors


def load_model(params: DataFrame, model: str) -> Model:
    """Collect one model's tensors: only network weights and scalers reach the driver."""
    rows = params.filter(F.col("model") == model).collect()
    if not rows:
        raise ValueError(f"no tensors for model {model!r}")
    tensors, vocab = {}, {}
    for r in rows:
        arr = np.asarray(r["vals"], dtype=np.float64)
        shape = tuple(int(s) for s in r["shape"])
        if int(np.prod(shape)) != arr.size:
            raise ValueError(f"{model}.{r['tensor']}: shape {shape} does not hold {arr.size} values")
        tensors[r["tensor"]] = arr.reshape(shape)
        if r["labels"] is not None:
            vocab[r["tensor"].removeprefix("vocab_")] = list(r["labels"])
    return Model(model, tensors, vocab)


def model_to_rows(model: Model) -> list[tuple]:
    rows = []
    for name, arr in sorted(model.tensors.items()):
        labels = model.vocab.get(name.removeprefix("vocab_")) if name.startswith("vocab_") else None
        rows.append((model.name, name, [int(s) for s in arr.shape], [float(v) for v in arr.ravel()], labels))
    return rows


MODEL_SCHEMA = "model string, tensor string, shape array<int>, vals array<double>, labels array<string>"


def model_frame(spark: SparkSession, models: list[Model]) -> DataFrame:
    rows = [r for m in models for r in model_to_rows(m)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)
