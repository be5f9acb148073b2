"""Raw documents to a token corpus: filter, deduplicate, mix and encode.

``run`` applies the stages of ``STAGES`` in order. Each stage gets everything
that its predecessor kept, read back from a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import bpe, jaccard, mixing, perplexity, quality_rules
from wakeline.llm.queries import read, tokenizer, trusted_ids
from wakeline.llm.tables import rows_in, rows_not_in
from wakeline.session import store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or read unlike trusted text."""
    return quality_rules.keep_good(docs, trusted_ids(spark, data_dir))


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising for their language."""
    return perplexity.keep_fluent(docs, trusted_ids(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones.

    Documents without an id get a large one that their text decides, so others
    are kept rather than they. Of rows with one id and one text a single one stays.
    """
    own_id = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62))
    rows = docs.select(F.struct("*").alias("row"), own_id.alias("doc_id"), "text")
    groups = jaccard.similar_groups(rows)
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = rows_not_in(rows, "doc_id", store(others, "duplicates"))
    repeated = store(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    once = rows_in(kept, "doc_id", repeated).dropDuplicates(["doc_id", "text"])
    return rows_not_in(kept, "doc_id", repeated).union(once).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the BPE ids of every document."""
    return bpe.encode_documents(docs, tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
