"""Quality rules: base counts, then an n-gram likelihood ratio per document.

Every document is compared under two multinomials over hashed 4-byte n-grams:
one of trusted texts, one of the whole corpus. Trusted texts weigh as much in each
language as the corpus has of it, so a language that few of them are in isn't
taken for bad text. Text like the trusted target
scores about 0; text made of n-grams that the target lacks scores far below.
The score is the mean log ratio per n-gram, so length does not matter, and a
fixed threshold decides every document, with no sampling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import texts_in
from wakeline.llm.text import IS_BLANK, byte_slices, mix, shingle_hashes, sums_by_text, word_hashes
from wakeline.session import store

GRAM_BYTES = 4
BUCKET_BITS = 18
SMOOTHING = 0.5
#: Least mean log ratio, in nats per n-gram, of a document that is kept.
MIN_SCORE = -0.6
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def gram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram inside one text, and where each text's n-grams begin."""
    n = max(len(data) - GRAM_BYTES + 1, 0)
    packed = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        packed = (packed << np.uint64(8)) | data[k:k + n]
    lengths = np.diff(bounds)
    inside = np.ones(n, bool)
    for k in range(1, GRAM_BYTES):
        across = bounds[1:-1] - k
        inside[across[(across >= 0) & (across < n)]] = False
    buckets = (mix(packed[inside]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets, np.searchsorted(np.flatnonzero(inside), bounds)


def count_grams(texts: DataFrame, weight: Column) -> tuple[np.ndarray, np.ndarray]:
    """N-grams per bucket over all rows of ``texts`` (column ``text``), plain and weighted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS)
        for batch in batches:
            weights = batch.column(1).to_numpy()
            for first, last, data, bounds in byte_slices(batch.column(0)):
                buckets, at = gram_buckets(data, bounds)
                raw += np.bincount(buckets, minlength=len(raw))
                target += np.bincount(buckets, np.repeat(weights[first:last], np.diff(at)), len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                         names=["bucket", "raw", "target"])

    counts = texts.select("text", weight.alias("weight")).mapInArrow(count, "bucket long, raw long, target double")
    sums = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    at = sums["bucket"].to_numpy()
    raw[at], target[at] = sums["raw"].to_numpy(), sums["target"].to_numpy()
    return raw, target


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   lang: str = "lang") -> np.ndarray:
    """Log ratio of target to raw probability per bucket.

    ``trusted_ids`` holds one column of ids. Every trusted document counts for the
    target, and every document for the raw side. A language without trusted text is its own
    target, so its documents are judged by the base rules and foreign n-grams alone.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    ids = trusted_ids.toDF("id").select(F.col("id").cast(rows.schema["id"].dataType)).filter("id IS NOT NULL").distinct()
    trusted = store(texts_in(rows, "id", ids).select("text", "lang"), "trusted")
    size = F.sum(F.octet_length("text"))
    known = trusted.groupBy(F.col("lang").alias("known_lang")).agg(size.alias("known"))
    sizes = rows.groupBy(F.col("lang").alias("own")).agg(size.alias("size"))
    shares = store(sizes.join(known, F.col("own").eqNullSafe(F.col("known_lang")), "left")
                   .select("own", (F.col("size") / F.nullif("known", F.lit(0))).alias("share")), "shares")  # a row per language

    def with_share(texts: DataFrame) -> DataFrame:
        return texts.join(F.broadcast(shares), F.col("lang").eqNullSafe(F.col("own")), "left")

    raw, target = count_grams(with_share(rows), F.col("share").isNull().cast("double"))
    target += count_grams(with_share(trusted), F.coalesce("share", F.lit(0.0)))[1]
    if not target.sum():
        return np.zeros(len(raw), np.float32)
    share = lambda x: np.log((x + SMOOTHING) / (x.sum() + SMOOTHING * len(x)))
    return (share(target) - share(raw)).astype(np.float32)


def repeated_words(words: np.ndarray, bounds: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words that lie in a run of ``width`` words found twice or more in it."""
    counts = np.diff(bounds)
    runs, at = shingle_hashes(words, bounds, width)
    marked = np.zeros(len(words) + 1, np.int64)
    for i in np.flatnonzero(counts > width):
        own = runs[at[i]:at[i + 1]]
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            twice = np.zeros(len(own), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            starts = bounds[i] + np.flatnonzero(twice)
            for k in range(width):
                marked[starts + k] = 1
    return sums_by_text(marked[:-1], bounds)


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


RESULT = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
          "base_failed: boolean, score: double, kept: boolean>")


def judge(log_ratios: np.ndarray, min_score: float = MIN_SCORE):
    """A column function from text to the counts, the score and the verdict (``RESULT``).

    Null or empty text has no words and fails the base rules; a text shorter
    than one n-gram scores 0.
    """

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, bounds in byte_slices(texts):
            words, _, at = word_hashes(data, bounds)
            n_words = np.diff(at)
            chars = sums_by_text(~IS_BLANK[data] & ((data & 0xC0) != 0x80), bounds)
            repeats = repeated_words(words, at)
            raw = data.tobytes()
            lines = np.array([repeated_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64)
            buckets, grams = gram_buckets(data, bounds)
            score = sums_by_text(log_ratios[buckets].astype(np.float64), grams) / np.maximum(np.diff(grams), 1)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
            parts.append((n_words, chars, sums_by_text(_IS_SYMBOL[data], bounds), lines, repeats, failed, score,
                          ~failed & (score >= min_score)))
        names = [f.split(":")[0].strip() for f in RESULT[7:-1].split(",")]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * len(names)
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return judged.asNondeterministic()  # evaluated once, also where several of its fields are read


def judge_documents(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """The documents with one more column ``quality``, a struct of counts, score and verdict.

    A column of that name in the input is replaced; all others pass unchanged.
    """
    return docs.withColumn("quality", judge(fit_log_ratios(docs, trusted_ids, doc_id, text, lang))(F.col(text)))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
              lang: str = "lang") -> DataFrame:
    """The documents that pass, with their own columns only."""
    judged = judge(fit_log_ratios(docs, trusted_ids, doc_id, text, lang))(F.col(text))
    return docs.select(F.struct("*").alias("_row"), judged.alias("_quality")).filter("_quality.kept").select("_row.*")
