"""Reading tables of long texts, and joining them by id without a shuffle of most rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import store, table_path

#: Greatest size of the batches in which texts go to Python, as rows and as bytes.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": 2_000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table that may hold long texts; the session's batches are kept small for it."""
    for name, value in BATCH.items():
        spark.conf.set(name, str(value))
    return spark.read.parquet(table_path(data_dir, table))


#: Size of the bitmap that drops rows before a join by id: 4 MB, whatever the data.
FILTER_BITS = 1 << 25


def possible_members(ids: DataFrame):
    """A column function that is false only for ids that are not in ``ids`` (one column)."""
    slot = F.pmod(F.xxhash64(ids.columns[0]), F.lit(FILTER_BITS)) + 1
    pieces = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())
    size = FILTER_BITS // 8
    width = len(pieces["bits"][0].as_py()) if len(pieces) else size
    bitmap = np.zeros((size // width, width), np.uint8)
    for bucket, bits in zip(pieces["bucket"].to_pylist(), pieces["bits"].to_pylist()):
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.reshape(-1)

    @F.arrow_udf("boolean")
    def possible(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((bitmap[at >> 3] >> (at & 7)) & 1 == 1)

    return lambda column: possible(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))


def rows_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows whose key is in ``ids`` (one column). Most others never reach the shuffle."""
    packed = rows.filter(possible_members(ids)(F.col(key))).select(F.struct("*").alias("row"), F.col(key).alias("id"))
    return packed.join(ids.toDF("id"), "id", "left_semi").select("row.*")


def rows_not_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows whose key is null or not in ``ids`` (one column). Most never need a shuffle."""
    possible = F.coalesce(possible_members(ids)(F.col(key)), F.lit(False))
    packed = rows.filter(possible).select(F.struct("*").alias("row"), F.col(key).alias("id"))
    return rows.filter(~possible).union(packed.join(ids.toDF("id"), "id", "left_anti").select("row.*"))


def texts_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """As ``rows_in``, for ids of many rows with long texts: only rows that the bitmap can't tell apart are shuffled."""
    possible = rows.filter(F.col(key).isNotNull()).filter(possible_members(ids)(F.col(key)))
    others = possible.select(F.col(key).alias("id")).join(ids.toDF("id"), "id", "left_anti").distinct()
    return rows_not_in(possible, key, store(others, "others"))
