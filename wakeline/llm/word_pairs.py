"""Kneser-Ney model of word pairs whose counts are dealt over shards.

Word pairs are counted on all trusted text, so their number grows with it. A
row for every pair, or for every pair of every document, would move several
times the text itself. So a task sends each shard one packed block of sorted
numbers instead, both to count pairs and to ask for their counts.

What every task holds is bounded: the ``VOCABULARY`` most widespread words, and
the counts of the ``COMMON_PAIRS`` most frequent pairs. The latter are priced on
the spot, so no pair that many documents share makes its shard a busy one.
Other words are spelled letter by letter, and other pairs are priced by shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.text import IS_BLANK, byte_slices, mix, sums_by_text, word_hashes
from wakeline.session import store

WORD_BITS = 20
VOCABULARY = (1 << WORD_BITS) - 2
COMMON_PAIRS = 1 << 19
#: Words that a task gathers before it sends them off.
BLOCK_WORDS = 1 << 22
#: Bytes of all documents for each shard.
SHARD_BYTES = 1 << 28

#: Numbers of words outside the vocabulary, and of the mark between texts.
UNKNOWN, EDGE = 0, 1

_DOC_BITS = 64 - 2 * WORD_BITS
_COUNTS, _REQUEST, _TOTALS = 0, 1, 2
_MESSAGE = "shard int, kind int, start long, n long, data binary"
_ANSWER = "ref long, key long, cost double, held_out_cost double, symbols long"


def lone_characters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that begin a word in scripts written without blanks.

    Those are Thai, Lao, Tibetan, Burmese, Khmer and everything from U+2000 on.
    """
    following = np.append(data[1:], np.uint8(0))
    alone = ((data >= 0xE2) | ((data == 0xE0) & (following >= 0xB8))
             | ((data == 0xE1) & np.isin(following, (0x80, 0x81, 0x9E, 0x9F))))
    begins = alone.copy()
    begins[3:] |= alone[:-3] & (data[:-3] < 0xF0)
    begins[4:] |= alone[:-4] & (data[:-4] >= 0xF0)
    return begins & ~IS_BLANK[data]


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of equal weight."""
    planes = [np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T) for c in columns]
    return pa.compress(np.stack(planes).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, columns: int) -> np.ndarray:
    """The numbers of ``pack``, one row per column."""
    planes = np.frombuffer(pa.decompress(data, 8 * n * columns, codec="zstd"), np.uint8).reshape(columns, 8, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[:, :, 0]


def steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def messages(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["shard", "kind", "start", "n", "data"])


def deal(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each shard's pairs, in their order."""
    shard = (mix(pairs) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    return ((s, order[cuts[s]:cuts[s + 1]]) for s in range(shards) if cuts[s] < cuts[s + 1])


def by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """One partition per shard, its counts before what is asked of them."""
    return rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "kind")


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch)))


@dataclass
class Vocabulary:
    """Numbers of words, the most widespread first."""

    hashes: np.ndarray  # ascending
    numbers: np.ndarray

    @cached_property
    def shared(self) -> Broadcast:
        """What tasks of all steps read it from: each machine gets and stores it once."""
        return SparkContext.getOrCreate().broadcast(Vocabulary(self.hashes, self.numbers))

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and first bytes of all words and edges, and where each text's begin.

        An edge follows each text's last word.
        """
        hashes, begins, at = word_hashes(data, bounds, also=lone_characters(data))
        numbers = np.zeros(len(hashes), np.uint64)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            numbers = np.where(self.hashes[place] == hashes, self.numbers[place], np.uint64(UNKNOWN))
        return np.insert(numbers, at[1:], np.uint64(EDGE)), np.insert(begins, at[1:], bounds[1:]), at + np.arange(len(at))


def pairs_of(numbers: np.ndarray) -> np.ndarray:
    """Each word with the one before it. Texts begin after an edge, as all end with one."""
    before = np.roll(numbers, 1)
    return (before << np.uint64(WORD_BITS)) | numbers


def fit_vocabulary(texts: DataFrame) -> Vocabulary:
    """Words that at least two texts hold, so that none is known from the text it is asked for alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, bounds in byte_slices(batch.column(0)):
                hashes, _, at = word_hashes(data, bounds, also=lone_characters(data))
                owner = mix(np.repeat(np.arange(len(bounds) - 1), np.diff(at)))
                found.append(hashes[np.unique(hashes ^ owner, return_index=True)[1]])
            words, n = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    top = (texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
           .orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word").toArrow())
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order.astype(np.uint32) + np.uint32(EDGE + 1))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, ascending, with the sums of their counts."""
    pairs, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[first], np.add.reduceat(counts[order], first)


def count_pairs(texts: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """One message per shard with the counts of all its pairs."""
    words = vocabulary.shared

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(found), return_counts=True)
            return messages([(s, _COUNTS, 0, len(at), pack(steps(pairs[at]), counts[at])) for s, at in deal(pairs, shards)])

        found = []
        for batch in batches:
            for _, _, data, bounds in byte_slices(batch.column(0)):
                found.append(pairs_of(words.value.read(data, bounds)[0]))
                if sum(map(len, found)) >= BLOCK_WORDS:
                    yield send()
                    found = []
        if found:
            yield send()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(each_row(batches), lambda row: row["shard"]):
            parts, waiting = [], 0
            for row in rows:
                gaps, counts = unpack(row["data"], row["n"], 2)
                parts.append((np.cumsum(gaps, dtype=np.uint64), counts))
                waiting += row["n"]
                if waiting > max(BLOCK_WORDS, len(parts[0][0])):
                    parts, waiting = [merged(parts)], 0
            pairs, counts = merged(parts)
            yield messages([(shard, _COUNTS, 0, len(pairs), pack(steps(pairs), counts))])

    return store(by_shard(texts.mapInArrow(count, _MESSAGE), shards).mapInArrow(merge, _MESSAGE), "pairs")


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of the counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = [max(float(x), 1.0) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))])


@dataclass
class Prices:
    """What every task knows beside the vocabulary: its words' probabilities, and the most frequent pairs."""

    discount: np.ndarray
    word: np.ndarray  # probability of each word after a context that it was never seen in
    total: np.ndarray  # words seen after each word
    rest: np.ndarray  # share that is left after each word for words not seen there
    common: np.ndarray  # ascending pairs
    common_counts: np.ndarray

    def savings(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each pair costs less than if it had never been seen."""
        before, word = pairs >> np.uint64(WORD_BITS), pairs & np.uint64((1 << WORD_BITS) - 1)
        unseen = self.rest[before] * self.word[word]
        seen = (counts - self.discount[np.minimum(counts, 3)]) / np.maximum(self.total[before], 1)
        return np.log1p(seen / unseen)

    def both(self, pairs: np.ndarray, counts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Savings of ``own`` occurrences each: with all counts, and with these taken out."""
        counts = counts.astype(np.int64)
        return own * self.savings(pairs, counts), own * self.savings(pairs, np.maximum(counts - own, 0))


def found_in(known: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Counts of pairs, 0 for those that aren't known."""
    if not len(known):
        return np.zeros(len(pairs), np.int64)
    place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    return np.where(known[place] == pairs, counts[place], 0).astype(np.int64)


def fit_prices(pairs: DataFrame, vocabulary: Vocabulary) -> Prices:
    """Statistics of the counted pairs, summed up by word."""

    def each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in each_row(batches):
            gaps, counts = unpack(row["data"], row["n"], 2)
            yield np.cumsum(gaps, dtype=np.uint64), counts.astype(np.int64)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts in each_shard(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(counts, return_counts=True)], names=["c", "n"])

    sizes = pairs.mapInArrow(histogram, "c long, n long").groupBy("c").agg(F.sum("n").alias("n")).orderBy(F.desc("c")).toArrow()
    of_count = dict(zip(sizes["c"].to_pylist(), sizes["n"].to_pylist()))
    held = discounts([of_count.get(k, 0) for k in range(1, 5)])
    fits = np.cumsum(sizes["n"].to_numpy()) <= COMMON_PAIRS
    least = int(sizes["c"].to_numpy()[fits].min()) if fits.any() else 1 << 62

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, counts in each_shard(batches):
            often = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], names=["pair", "c"])

    size = len(vocabulary.hashes) + EDGE + 1

    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, counts in each_shard(batches):
            before, word = (found >> np.uint64(WORD_BITS)).astype(np.int64), (found & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
            columns = [np.bincount(before, counts, size), np.bincount(before, held[np.minimum(counts, 3)], size), np.bincount(word, minlength=size)]
            seen = np.flatnonzero(columns[0] + columns[2])
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen].astype(np.float32)) for c in columns)],
                                             names=["word", "total", "held", "contexts"])

    sums = (pairs.mapInArrow(by_word, "word long, total float, held float, contexts float").groupBy("word")
            .agg(*[F.sum(c).alias(c) for c in ("total", "held", "contexts")]).toArrow())
    total, left, contexts = np.zeros(size), np.zeros(size), np.zeros(size)
    for array, name in ((total, "total"), (left, "held"), (contexts, "contexts")):
        array[sums["word"].to_numpy()] = sums[name].to_numpy()
    held_words = discounts([int((contexts == k).sum()) for k in range(1, 5)])[np.minimum(contexts, 3).astype(int)]
    held_words[UNKNOWN] = 0
    word = np.maximum(contexts - held_words, 1e-3)
    word[UNKNOWN] = contexts[UNKNOWN] + held_words.sum() + 1
    often = pairs.mapInArrow(common, "pair long, c long").toArrow()
    keys = often["pair"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Prices(held, word / word.sum(), total, np.where(total > 0, left / np.maximum(total, 1), 1.0),
                  keys[order], often["c"].to_numpy()[order])


def score(docs: DataFrame, spell: Callable, vocabulary: Vocabulary, prices: Prices, pairs: DataFrame, shards: int) -> DataFrame:
    """Rows (key, cost, held_out_cost, symbols), one for each row (key, text).

    ``spell`` gives the cost of every byte of a batch and where each text's
    symbols begin. The held-out cost is that under counts without the text's own pairs.
    """
    words, shared = vocabulary.shared, docs.sparkSession.sparkContext.broadcast(prices)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices = shared.value
        start = TaskContext.get().partitionId() << 40
        keys, costs, symbols, found = [], [], [], []

        def send() -> pa.RecordBatch:
            asked, own = np.unique(np.concatenate(found), return_counts=True)
            wanted, doc = asked >> np.uint64(_DOC_BITS), (asked & np.uint64((1 << _DOC_BITS) - 1)).astype(np.int64)
            counts = found_in(prices.common, prices.common_counts, wanted)
            known = counts > 0
            cost, n = np.concatenate(costs), sum(map(len, keys))
            saved = [np.bincount(doc[known], x, n) for x in prices.both(wanted[known], counts[known], own[known])]
            totals = b"".join(x.tobytes() for x in (np.concatenate(keys), cost - saved[0], cost - saved[1], np.concatenate(symbols)))
            rows = [(start % shards, _TOTALS, start, n, totals)]
            wanted, doc, own = wanted[~known], doc[~known], own[~known]
            rows += [(s, _REQUEST, start, len(at), pack(steps(wanted[at]), doc[at], own[at])) for s, at in deal(wanted, shards)]
            return messages(rows)

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, bounds in byte_slices(batch.column(1)):
                by_byte, at_symbol = spell(data, bounds)
                numbers, begins, at = words.value.read(data, bounds)
                by_word = sums_by_text(np.where(IS_BLANK[data], 0, by_byte), np.append(begins, len(data)))
                before = np.roll(numbers, 1)
                price = -np.log(prices.rest[before] * prices.word[numbers]) - np.where(numbers == UNKNOWN, 0, by_word)
                doc = np.repeat(np.arange(last - first), np.diff(at)) + sum(map(len, keys))
                found.append((pairs_of(numbers) << np.uint64(_DOC_BITS)) | doc.astype(np.uint64))
                keys.append(ids[first:last])
                costs.append(sums_by_text(by_byte, bounds) + sums_by_text(price, at))
                symbols.append(np.diff(at_symbol).astype(np.int64))
                if sum(map(len, found)) >= BLOCK_WORDS:
                    yield send()
                    start += sum(map(len, keys))
                    keys, costs, symbols, found = [], [], [], []
        if keys:
            yield send()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reply(*columns: np.ndarray | None) -> pa.RecordBatch:
            types = {"ref": pa.int64(), "key": pa.int64(), "cost": pa.float64(), "held_out_cost": pa.float64(), "symbols": pa.int64()}
            arrays = [pa.nulls(len(columns[0]), t) if c is None else pa.array(c, t) for c, t in zip(columns, types.values())]
            return pa.RecordBatch.from_arrays(arrays, names=list(types))

        prices = shared.value
        for _, rows in groupby(each_row(batches), lambda row: row["shard"]):
            known, counts = np.empty(0, np.uint64), np.empty(0, np.uint64)
            for row in rows:
                if row["kind"] == _TOTALS:
                    whole = np.frombuffer(row["data"], np.int64).reshape(4, -1)
                    yield reply(row["start"] + np.arange(row["n"]), whole[0], whole[1].view(np.float64), whole[2].view(np.float64), whole[3])
                elif row["kind"] == _COUNTS:
                    gaps, counts = unpack(row["data"], row["n"], 2)
                    known = np.cumsum(gaps, dtype=np.uint64)
                else:
                    gaps, doc, own = unpack(row["data"], row["n"], 3)
                    wanted = np.cumsum(gaps, dtype=np.uint64)
                    c = found_in(known, counts, wanted)
                    seen = c > 0
                    doc = doc[seen].astype(np.int64)
                    saved = [np.bincount(doc, x) for x in prices.both(wanted[seen], c[seen], own[seen].astype(np.int64))]
                    some = np.flatnonzero(saved[0])
                    yield reply(row["start"] + some, None, -saved[0][some], -saved[1][some], None)

    asked = docs.select("key", "text").mapInArrow(ask, _MESSAGE)
    return (by_shard(pairs.union(asked), shards).mapInArrow(answer, _ANSWER).groupBy("ref")
            .agg(F.max("key").alias("key"), *[F.sum(c).alias(c) for c in ("cost", "held_out_cost", "symbols")]).drop("ref"))
