"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model predicts each word from the one before it. Word pairs are counted on
all trusted text, so the model grows with it: see ``word_pairs``. Words outside
its vocabulary are spelled: a second model, small enough for every task to hold,
predicts them symbol by symbol. Scripts without blanks count each character as a word.

A document is rejected when its cost per symbol exceeds a high quantile of its
language. That comes from trusted documents, each scored without the word pairs
that it added itself; a language without any has the quantile of all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm import word_pairs
from wakeline.llm.tables import rows_not_in, texts_in
from wakeline.llm.text import IS_BLANK, byte_slices, word_hashes
from wakeline.session import cut_lineage, store

ORDER = 3
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
QUANTILE = 0.995
#: A text of n symbols may exceed the quantile by this over sqrt(n): the means of short texts scatter.
SPREAD = 6.0

_BLANK, _REPEAT, _CAPITAL, _DIGIT = 1, 2, 3, 4
_NONE = 255


def _symbol_table() -> np.ndarray:
    """Symbol of each byte; lead bytes of longer characters have none."""
    table = np.full(256, _NONE, np.uint8)
    table[:0x80] = 47 + np.arange(0x80) % 17
    table[IS_BLANK] = _BLANK
    table[ord("0"):ord("9") + 1] = _DIGIT
    table[ord("A"):ord("Z") + 1] = _CAPITAL
    table[ord("a"):ord("z") + 1] = 5 + np.arange(26)
    table[0x80:0xC0] = 31 + np.arange(64) % 16
    return table


_SYMBOL_OF = _symbol_table()


def symbol_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-gram ending at every symbol, and where each text's n-grams begin.

    Contexts at a text's start are filled up with symbol 0.
    """
    symbols = _SYMBOL_OF[data]
    words, begins, at = word_hashes(data, bounds)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, at)]
    symbols[begins[again] - 1] = _REPEAT
    real = symbols != _NONE
    starts = np.concatenate([[0], np.cumsum(real)])[bounds]
    stream = symbols[real].astype(np.int64)
    grams = stream.copy()
    position = np.arange(len(stream)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER):
        earlier = np.zeros_like(stream)
        earlier[back:] = stream[:-back] if len(stream) > back else 0
        earlier[position < back] = 0
        grams |= earlier << (SYMBOL_BITS * back)
    return grams, starts


def count_grams(texts: DataFrame) -> DataFrame:
    """Rows (gram, c) of the only column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for _, _, data, bounds in byte_slices(batch.column(0)):
                grams, counts = np.unique(symbol_grams(data, bounds)[0], return_counts=True)
                total[grams] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "c"])

    return texts.mapInArrow(count, "gram long, c long").groupBy("gram").agg(F.sum("c").alias("c"))


def discount(counts: DataFrame) -> Column:
    """Modified Kneser-Ney discount of a count ``c``, estimated from counts of counts."""
    row = counts.agg(*[F.count_if(F.col("c") == k).alias(f"n{k}") for k in range(1, 5)]).first()
    n = [max(float(x), 1.0) for x in row]
    y = n[0] / (n[0] + 2 * n[1])
    d = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    return F.when(F.col("c") == 1, d[0]).when(F.col("c") == 2, d[1]).otherwise(d[2])


def fit(texts: DataFrame) -> np.ndarray:
    """Negative log-probability of every n-gram's last symbol, indexed by packed n-gram.

    Without text every symbol is equally likely.
    """
    levels = [cut_lineage(count_grams(texts))]
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * size) - 1)
        levels.append(levels[-1].groupBy(suffix.alias("gram")).agg(F.count("*").alias("c")))
    table = np.full(1, 1.0 / SYMBOLS, np.float32)
    lower = None
    for size, counts in enumerate(reversed(levels), start=1):
        held = discount(counts)
        context = F.shiftright("gram", SYMBOL_BITS)
        totals = counts.groupBy(context.alias("context")).agg(
            F.sum("c").alias("total"), F.sum(held).alias("held"))
        seen = counts.withColumn("context", context).join(totals, "context")
        if lower is None:
            seen = seen.withColumn("p_lower", F.lit(1.0 / SYMBOLS))
        else:
            suffix = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * (size - 1)) - 1)
            seen = seen.withColumn("suffix", suffix).join(lower, "suffix")
        seen = cut_lineage(seen.select("gram", ((F.col("c") - held + F.col("held") * F.col("p_lower"))
                                                / F.col("total")).alias("p")))
        lower = seen.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower"))
        weights = totals.select("context", (F.col("held") / F.col("total")).alias("w")).toArrow()
        left = np.ones(SYMBOLS ** (size - 1), np.float32)
        left[weights["context"].to_numpy()] = weights["w"].to_numpy()
        table = (left.reshape(-1, 1) * np.tile(table, SYMBOLS if size > 1 else 1).reshape(len(left), -1)
                 * np.ones((1, SYMBOLS if size == 1 else 1), np.float32)).reshape(-1)
        known = seen.toArrow()
        table[known["gram"].to_numpy()] = known["p"].to_numpy()
    return -np.log(table)


def symbol_costs(costs: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What spelling each byte costs, and where each text's symbols begin."""
    grams, at = symbol_grams(data, bounds)
    by_byte = np.zeros(len(data))
    by_byte[_SYMBOL_OF[data] != _NONE] = costs[grams]
    return by_byte, at


@dataclass
class Classifier:
    """Scores of a corpus and the limit of each language."""

    limits: DataFrame  # lang, limit; the null language holds the limit over all trusted text
    scores: DataFrame  # key, doc_id, lang, log_perplexity, symbols

    def judge(self) -> DataFrame:
        """The scores with ``limit`` and ``kept``.

        Texts without a symbol are rejected. Documents without a language have
        the limit over all trusted text; without any, they stay.
        """
        overall = self.limits.filter("lang IS NULL").first()
        fallback = float("inf") if overall is None or overall["limit"] is None else overall["limit"]
        own = self.limits.filter("lang IS NOT NULL").toDF("_lang", "_limit")
        limit = F.coalesce("_limit", F.lit(fallback))
        kept = F.col("log_perplexity") <= F.col("limit") + SPREAD / F.sqrt("symbols")
        return (self.scores.join(own, F.col("lang") == F.col("_lang"), "left").withColumn("limit", limit)
                .withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_lang", "_limit"))


def row_key(doc_id: str, text: str, lang: str) -> Column:
    """Equal for equal documents alone, also where ids are null or repeated."""
    return F.xxhash64(F.col(doc_id), F.lit("/"), F.col(lang), F.lit("/"), F.col(text))


def fit_classifier(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   lang: str = "lang") -> Classifier:
    """Fit on the documents named by ``trusted_ids`` (one column of ids) and score all.

    Rows with equal id, language and text count as one document.
    """
    trusted = trusted_ids.toDF("_trusted").filter("_trusted IS NOT NULL").distinct()
    own = docs.select(row_key(doc_id, text, lang).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                      F.col(lang).alias("lang"))
    known = store(texts_in(own.select("doc_id", "text"), "doc_id", trusted).select("text"), "trusted")
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(2 * docs.sparkSession.sparkContext.defaultParallelism, size // word_pairs.SHARD_BYTES)
    costs, vocabulary = fit(known), word_pairs.fit_vocabulary(known)
    pairs = word_pairs.count_pairs(known, vocabulary, shards)
    prices = word_pairs.fit_prices(pairs, vocabulary)
    found = word_pairs.score(own, partial(symbol_costs, costs), vocabulary, prices, pairs, shards).dropDuplicates(["key"])
    about = (own.select("key", "doc_id", "lang").dropDuplicates(["key"])
             .join(trusted.withColumn("trusted", F.lit(True)), F.col("doc_id") == F.col("_trusted"), "left"))
    cost = F.when(F.col("trusted"), F.col("held_out_cost")).otherwise(F.col("cost"))
    scores = store(found.join(about, "key").select(
        "key", "doc_id", "lang", F.when(F.col("symbols") > 0, cost / F.col("symbols")).alias("log_perplexity"), "symbols", "trusted"), "scores")
    high = F.percentile_approx("log_perplexity", F.lit(QUANTILE), F.lit(10_000)).alias("limit")
    tested = scores.filter("trusted")
    by_lang = tested.filter("lang IS NOT NULL").groupBy("lang").agg(high)
    others = scores.filter("lang IS NOT NULL").groupBy("lang").agg(high).join(by_lang, "lang", "left_anti")
    limits = by_lang.union(others).unionByName(tested.agg(high).withColumn("lang", F.lit(None).cast("string")))
    return Classifier(store(limits, "limits"), scores.drop("trusted"))  # a small file, so joins send it to the rows


def keep_fluent(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
                lang: str = "lang") -> DataFrame:
    """The documents that the classifier keeps, with their own columns only."""
    rejected = fit_classifier(docs, trusted_ids, doc_id, text, lang).judge().filter("NOT kept").select("key")
    packed = docs.select(F.struct("*").alias("row"), row_key(doc_id, text, lang).alias("key"))
    return rows_not_in(packed, "key", store(rejected, "rejected")).select("row.*")
