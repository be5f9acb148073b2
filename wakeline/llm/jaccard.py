"""Exact Jaccard similarity join of documents by their word shingles.

A document's distinct shingles are dealt by hash into blocks, and each shingle
flips one bit of its block: a parity sketch. Two sketches differ in at most as
many bits as the sets differ in elements. Similar sets of one size band differ
in at most ``d`` elements, so of more than ``d`` blocks some must be equal:
documents that share a block are candidates, and no similar pair is lost.

Steps: documents with equal sets become one class. Classes that share a block
form a star around one hub. Most of a star's members share only a common phrase
with it, so small sketches are compared first, and texts are fetched only for pairs
that these can't rule out. Hubs are compared with their members. Where a star still
falls into several components, all its members are compared with each other, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.tables import rows_in
from wakeline.llm.text import byte_slices, mix, shingle_hashes, word_hashes
from wakeline.operators.components import components
from wakeline.session import store

#: Parts that a large group of equal sets, or a large star, is dealt into.
SALTS = 64
#: Members of a star compared at a time.
TILE = 2048
#: Shingles per 64-bit word in the sketches that are compared before the texts.
BAND_PER_WORD = 32


@dataclass(frozen=True)
class Rule:
    """When two documents count as similar."""

    shingle_words: int = 5
    percent: int = 80

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The distinct shingle hashes of each text, sorted. Case of A-Z is ignored."""
        for _, _, data, bounds in byte_slices(column):
            words, _, at = word_hashes(data, bounds, fold_case=True)
            runs, starts = shingle_hashes(words, at, self.shingle_words)
            for a, b in zip(starts[:-1], starts[1:]):
                yield np.unique(runs[a:b])

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared > 0 and 100 * shared >= self.percent * (len(a) + len(b) - shared)

    def most_differences(self, smaller: int) -> int:
        """The most elements in which a set of this size differs from a similar larger one."""
        return (100 - self.percent) * smaller // self.percent

    def may_be_similar(self, apart, sizes):
        """False only for sets that differ in too many elements, given the least number of these and the sum of both sizes."""
        return apart * (100 + self.percent) <= sizes * (100 - self.percent)

    def bands(self, size: int) -> list[int]:
        """Size bands, named by their largest size, in which a set meets its partners.

        That is its own, and all below in which a similar smaller set may lie.
        """
        bands = [1]
        while bands[0] < size:
            bands.insert(0, max(bands[0] + 1, bands[0] * 3 // 2))
        return [band for band in bands if self.percent * size <= 100 * band]

    def keys(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Keys of the blocks to meet on, each the parity word with the XOR of its elements' hashes.

        Two lists of n blocks with at most d unequal ones share one of the first
        d + 1 in any fixed order of blocks; fullest first avoids common ones.
        """
        needed = self.most_differences(band) + 1
        count = needed + (needed + 1) // 2
        words, place, spread = parity_sketch(elements, count)
        hashes = np.zeros(count, np.uint64)
        np.bitwise_xor.at(hashes, place, mix(spread))
        token = mix(hashes ^ mix(words ^ mix(np.arange(count) + (band << 32))))
        order = np.lexsort((token, -np.bitwise_count(words).astype(np.int64)))
        return token[order[:needed]]


def parity_sketch(elements: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One 64-bit parity word per block, and each element's block and well-mixed hash.

    Every element flips one bit, so two sketches differ in no more bits than the sets in elements.
    """
    spread = mix(elements)
    place = (((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)
    words = np.zeros(blocks, np.uint64)
    np.bitwise_xor.at(words, place, np.uint64(1) << (spread & np.uint64(63)))
    return words, place, spread


def fingerprints(docs: DataFrame, rule: Rule) -> DataFrame:
    """Rows (doc_id, n, f1, f2): size and 128-bit fingerprint of each document's set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x), int(x.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(x)))) for x in rule.sets(batch.column(1))]
            table = np.array(found, np.uint64).reshape(-1, 3).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T.copy())], names=["doc_id", "n", "f1", "f2"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n long, f1 long, f2 long")


def block_keys(docs: DataFrame, rule: Rule) -> DataFrame:
    """Rows (doc_id, band, keys): where each document looks for partners."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bands, keys = [], [], []
            for doc_id, elements in zip(batch.column(0).to_pylist(), rule.sets(batch.column(1))):
                for band in rule.bands(len(elements)) if len(elements) else []:
                    ids.append(doc_id)
                    bands.append(band)
                    keys.append(rule.keys(elements, band).astype(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(bands, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *keys]))],
                names=["doc_id", "band", "keys"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, band long, keys array<long>")


def sketches(texts: DataFrame, rule: Rule) -> DataFrame:
    """Rows (doc_id, band, n, sketch): each document's size, and its parity sketch for every band of ``block_keys``."""
    schema = pa.schema({"doc_id": pa.int64(), "band": pa.int64(), "n": pa.int64(), "sketch": pa.list_(pa.int64())})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, band, len(elements), parity_sketch(elements, band // BAND_PER_WORD + 2)[0].astype(np.int64))
                     for doc_id, elements in zip(batch.column(0).to_pylist(), rule.sets(batch.column(1))) if len(elements)
                     for band in rule.bands(len(elements))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, schema.types)], schema=schema)

    return texts.select("doc_id", "text").mapInArrow(rows, "doc_id long, band long, n long, sketch array<long>")


def stars(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (band, hub, member): classes that share a block with a hub.

    The hub of a block is the class with the most copies, then the smallest id.
    Two classes that share a block are members of (or are) the same hub's star.
    """
    rows = (keys.join(classes.select(F.col("class").alias("doc_id"), F.floor(-F.log2("copies")).cast("int").alias("rank")), "doc_id")
            .select("doc_id", "band", "rank", F.explode("keys").alias("key")))
    first = F.first("doc_id").over(Window.partitionBy("key").orderBy("rank", "doc_id"))
    return rows.withColumn("hub", first).filter("hub <> doc_id").select("band", "hub", F.col("doc_id").alias("member")).distinct()


def close_to_hub(star: DataFrame, known: DataFrame, rule: Rule) -> DataFrame:
    """Pairs (a, b) of a hub and its member that may be similar by their sketches ``known``.

    As in ``linked``, a hub's sketch goes once to each part that its members are dealt into.
    """
    part = F.pmod(F.xxhash64("member"), F.lit(SALTS))
    members = star.withColumn("part", part).join(known.toDF("member", "band", "n", "sketch"), ["band", "member"])
    hubs = (star.select("band", "hub", part.alias("part")).distinct()
            .join(known.toDF("hub", "band", "hub_n", "hub_sketch"), ["band", "hub"]))
    unequal = F.zip_with("sketch", "hub_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(unequal, F.lit(0), lambda total, x: total + x)
    return (members.join(hubs, ["band", "hub", "part"]).filter(rule.may_be_similar(apart, F.col("n") + F.col("hub_n")))
            .select(F.col("hub").alias("a"), F.col("member").alias("b")).distinct())


def linked(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar.

    ``a`` may be a hub with very many partners: its text goes once to each part
    that its partners are dealt into.
    """

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        codes = left.dictionary_encode()
        known = list(rule.sets(codes.dictionary))
        return pa.array([rule.similar(known[i], x) for i, x in zip(codes.indices.to_pylist(), rule.sets(right))], pa.bool_())

    part = F.pmod(F.xxhash64("b"), F.lit(SALTS))
    right = pairs.select("a", "b", part.alias("part")).join(texts.toDF("b", "right"), "b")
    left = pairs.select("a", part.alias("part")).distinct().join(texts.toDF("a", "left"), "a")
    return right.join(left, ["a", "part"]).filter(similar.asNondeterministic()("left", "right")).select("a", "b")


def rivals(split: DataFrame, known: DataFrame, rule: Rule, every: bool) -> DataFrame:
    """Pairs (a, b) of one star but different components that may be similar by their sketches ``known``.

    ``split`` has rows (band, hub, member, component, size). Members are dealt
    into tiles, and each pair of tiles is one group. With ``every`` unset, each
    member is paired with the nearest earlier one alone.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("member", ignore_index=True)
        words = np.stack(group["sketch"].to_numpy()).astype(np.int64).view(np.uint64)
        ids, parts, tile, n = (group[c].to_numpy() for c in ("member", "component", "tile", "n"))
        mixed = tile.min() != tile.max()
        found = []
        for i in range(1, len(ids)):
            open_ = np.flatnonzero((parts[:i] != parts[i]) & ((tile[:i] != tile[i]) | (not mixed)))
            apart = np.bitwise_count(words[open_] ^ words[i]).sum(axis=1, dtype=np.int64)
            possible = rule.may_be_similar(apart, n[open_] + n[i])
            near, apart = open_[possible], apart[possible]
            if len(near) and not every:
                near = near[[apart.argmin()]]
            found.append(np.stack([ids[near], np.full(len(near), ids[i])], axis=1))
        return pd.DataFrame(np.concatenate([np.empty((0, 2), np.int64), *found]), columns=["a", "b"])

    tiles = F.ceil(F.col("size") / TILE).cast("int")
    tile = F.pmod(F.hash("member"), tiles)
    dealt = (split.join(known.toDF("member", "band", "n", "sketch"), ["band", "member"]).withColumn("tile", tile)
             .select("band", "hub", "member", "component", "tile", "n", "sketch", F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    return dealt.groupBy("band", "hub", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def similar_groups(docs: DataFrame, rule: Rule = Rule(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for every document.

    The component is the smallest id that a document reaches over similar
    documents, itself included. Null and empty texts have no shingles and stand
    alone. Ids must be whole numbers; rows with a null id are left out.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    salt = F.when(F.col("n") > 0, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(F.col("doc_id"))
    alone = F.when(F.col("n") > 0, 0).otherwise(F.col("doc_id"))  # documents without words form no class
    base = store(fingerprints(own, rule).withColumn("alone", alone).withColumn("salt", salt), "sets")
    same, dealt = ["n", "f1", "f2", "alone"], ["n", "f1", "f2", "alone", "salt"]
    parts = base.groupBy(*dealt).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = store(parts.groupBy(*same).agg(F.min("first").alias("class"), F.sum("copies").alias("copies")), "classes")
    star = store(stars(block_keys(own, rule), classes.filter("n > 0")), "stars")
    members = store(star.select("member").union(star.select("hub")).distinct(), "members")
    texts = store(rows_in(own, "doc_id", members), "texts")

    known = store(sketches(texts, rule), "sketches")
    edges = store(linked(store(close_to_hub(star, known, rule), "tested"), texts, rule), "links")
    groups = components(edges)
    for every in (False, True):
        split = split_stars(star, groups)
        if split.isEmpty():
            break
        more = store(linked(store(rivals(split, known, rule, every), "rivals"), texts, rule), "links")
        if not more.isEmpty():
            edges = edges.union(more)
            groups = components(edges)
    whole = parts.drop("copies").join(classes.drop("copies"), same).join(groups.toDF("class", "component"), "class", "left")
    return (base.join(whole.select(*dealt, F.coalesce("component", "class").alias("component_id")), dealt)
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id"))


def split_stars(star: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (hubs included) of the stars that still hold several components."""
    everyone = star.select("band", "hub", "member").union(star.select("band", "hub", F.col("hub")).distinct())
    placed = (everyone.join(groups.toDF("member", "component"), "member", "left")
              .withColumn("component", F.coalesce("component", "member")))
    sizes = placed.groupBy("band", "hub").agg(
        F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most"))
    # a star of two was settled when its hub was compared with its only member
    open_ = sizes.filter("least <> most AND size > 2").select("band", "hub", "size")
    return store(placed.join(open_, ["band", "hub"]), "split")
