"""Whole jobs over the corpus tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (bpe, hard_negatives, jaccard, language, merkle, mixing, near_vectors, neighbours, pages, perplexity, quality_rules,
                          unigram)
from wakeline.llm.tables import read_texts as read


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people marked as good and not toxic."""
    return read(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def tokenizer(folder: str | None = None) -> str:
    """The BPE vocabulary's definition, from ``folder`` or else from TOKENIZER_DIR."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.filter(~held_out).select("text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict(*model)("text").alias("p"))
            .select("doc_id", "held_out", "p.*"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    sizes, rates = mixing.plan_mix(read(spark, data_dir, "documents"))
    taken = F.col("size") * mixing.copies(F.col("doc_id"), F.col("rate"), F.col("seed"))
    return mixing.with_rates(sizes, rates).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it stays."""
    fitted = perplexity.fit_classifier(read(spark, data_dir, "documents"), trusted_ids(spark, data_dir))
    return fitted.judge().select("doc_id", "kept", "log_perplexity", "limit", "symbols", "lang")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text that they decode to."""
    definition = tokenizer()
    docs = bpe.encode_documents(read(spark, data_dir, "documents").select("doc_id", "text"), definition)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                       F.sha2(bpe.decode(definition)("token_ids"), 256).alias("decoded_sha256"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, likelihood ratio and verdict of every document."""
    judged = quality_rules.judge_documents(read(spark, data_dir, "documents").select("doc_id", "text", "lang"),
                                           trusted_ids(spark, data_dir))
    return judged.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                         "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.score")


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90% or more."""
    return jaccard.similar_groups(read(spark, data_dir, "documents"), jaccard.Rule(shingle_words=3, percent=90))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return neighbours.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, vector="embedding")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    vocabulary = unigram.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read(spark, data_dir, "documents").select("doc_id", unigram.count_tokens(vocabulary)("text").alias("n_tokens"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    found = pages.main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest tree over all documents, and whether each one's proof still leads to the root.

    One document in seven is presented with a wrong length, which its proof has to reveal.
    """
    docs = read(spark, data_dir, "documents")
    own = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, merkle.row_digest(*own[:3], own[3] + 1, own[4]))
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*own).alias("leaf"), altered.alias("altered"))
    found = merkle.manifest(leaves, "leaf", "lang", "doc_id")
    found = found.withColumn("folded_root", merkle.fold(F.coalesce("altered", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.93, one row per vector."""
    return near_vectors.link(read(spark, data_dir, "embeddings"), 0.93, vector="embedding")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of other labels that every hundredth vector takes for almost as near as its own.

    One row in seven gets the next label, as wrongly labelled rows make the hardest negatives.
    """
    rows = read(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x).cast("double"))
    return hard_negatives.mine(rows.select("vec_id", label.alias("label"), scaled.alias("vector")), F.col("vec_id") % 100 == 0)
