"""Vectors that can be compared: one per id, all numbers finite, of one length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """False for vectors that are null or hold null or non-finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def one_per_id(vectors: DataFrame, vec_id: str, label: str, vector: str) -> DataFrame:
    """Rows (vec_id, label, vector), one for each id that is not null.

    Of rows with equal ids the greatest by label and vector stays.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.struct(F.col(label).alias("label"), F.col(vector).alias("vector")).alias("row"))
    return rows.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def of_one_length(rows: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has the most common length; of equally common ones the smallest."""
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (lengths["length"] if lengths else 0))
