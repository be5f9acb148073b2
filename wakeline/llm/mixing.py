"""Mixing sources to target weights by repeating documents.

A source's target is its weighted share of all words, but at most
``MAX_REPEATS`` times its own size; what it can't take goes to the others by
weight. Each document is then taken floor(rate) times, and once more when a
hash-seeded draw falls below the rate's fraction. Everything is plain DataFrame
work: documents are pre-aggregated per source, and the only window runs over
one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.text import WORD_PATTERN
from wakeline.session import cut_lineage

MAX_REPEATS = 3
#: Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (1, 2, 3)
#: Draws tried per source; it uses the one that lands nearest its target.
SEEDS = 16
#: Up to so many sources, their rates are sent to every executor; beyond, they are joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, size).

    Sources fill up in order of size over weight: those before the water level
    take ``MAX_REPEATS`` times their size, the others the level times their
    weight. The level is the highest that any source would see if all smaller
    ones were full.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (position % len(WEIGHTS) + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) - MAX_REPEATS * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("level") * F.col("weight"), (MAX_REPEATS * F.col("source_size")).cast("double")).alias("target")))


def draw(doc_id: Column, seed: Column) -> Column:
    """A number from 0 to 1 (excluded) that the id and the seed fix."""
    return F.xxhash64(doc_id, seed).bitwiseAND((1 << 52) - 1) / float(1 << 52)


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document is taken: ``rate`` on average."""
    return (F.floor(rate) + (draw(doc_id, seed) < rate - F.floor(rate)).cast("long")).cast("long")


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Join rates to rows by source, null being a source like any other."""
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    return rows.join(rates.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_rates(sizes: DataFrame) -> DataFrame:
    """Rows (source, source_size, target, rate, seed) from rows (doc_id, source, size)."""
    targets = cut_lineage(source_targets(sizes).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    rated = with_rates(sizes, targets)
    takes = [F.sum(F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.lit(k))).alias(f"take{k}") for k in range(SEEDS)]
    tried = rated.groupBy("source", "source_size", "target", "rate").agg(*takes)
    misses = F.array(*[F.struct(F.abs(F.col(f"take{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
                       for k in range(SEEDS)])
    return cut_lineage(tried.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """(sizes, rates): words of every document and how often each source is taken.

    Null texts have no words, and a source without words has the rate 0.
    """
    sizes = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size")))
    return sizes, source_rates(sizes)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged."""
    _, rates = plan_mix(docs, doc_id, text, source)
    rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
    taken = with_rates(rows, rates).withColumn("_n", copies(F.col("doc_id"), F.col("rate"), F.col("seed")))
    return (taken.filter("_n > 0").select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .select("_row.*"))
