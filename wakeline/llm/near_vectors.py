"""Near-duplicate vectors through a forest of random-projection trees.

Every tree splits the vectors again and again along random directions. Vectors
close to a split go to both sides, so that near ones seldom part. Only vectors in
the same leaf are compared, exactly. Trees are fitted on a bounded sample and
grow with the table, so leaves don't.

A group of copies may hold much of the table, and no split parts it. Such groups
show in the sample. All vectors within half the limit's angle of such a hub are
linked with each other, so they are counted instead of compared. Other vectors
that may reach into the hub visit it and are compared with its members in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from wakeline.llm.vectors import finite, of_one_length, one_per_id
from wakeline.operators.components import components
from wakeline.session import store

#: Rows that the trees are fitted on, those whose ids hash lowest; hubs are sought in the first of them.
FIT_ROWS = 16_000
HUB_FIT_ROWS = 4_000
#: Sample rows that make a group a hub.
HUB_ROWS = 10
TREES = 6
#: Rows of a leaf, on average, and of a block of a crowded leaf or hub.
LEAF_ROWS = 2_000
#: Width of the band that goes to both sides of a split, as a share of what two barely linked vectors differ by there.
SPILL = 0.25


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large numbers would vanish or overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Tree:
    """Splits along one random direction per level, at each node's own middle.

    Below the levels that the sample can fill, a node splits at the mean of the sample rows above it.
    """

    def __init__(self, sample: np.ndarray, levels: int, band: float, seed: int):
        directions = np.random.default_rng(seed).normal(size=(levels, sample.shape[1]))
        self.directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        self.band = band
        self.fitted = min(levels, max(0, int(math.log2(len(sample) / 64))))
        at, nodes = sample @ self.directions.T, np.zeros(len(sample), np.int64)
        self.middles = []
        for level in range(self.fitted):
            groups = pd.Series(at[:, level]).groupby(nodes).median()
            self.middles.append(np.zeros(1 << level))
            self.middles[-1][groups.index] = groups
            nodes = 2 * nodes + (at[:, level] >= self.middles[-1][nodes])
        means = pd.DataFrame(at).groupby(nodes).mean()
        self.means = np.tile(at.mean(axis=0), (1 << self.fitted, 1))
        self.means[means.index] = means

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves that they are in."""
        at, row, node = rows @ self.directions.T, np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for level in range(len(self.directions)):
            middle = self.middles[level][node] if level < self.fitted else self.means[node >> (level - self.fitted), level]
            beyond = at[row, level] - middle
            low, high = beyond < self.band, beyond >= -self.band
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
        return row, node


def find_hubs(rows: np.ndarray, labels: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres and labels of groups with many rows whose cosine with the centre is at least ``within``."""
    same = labels[:, None] == labels
    near = (rows @ rows.T >= 2 * within * within - 1) & same
    free, centres, of = np.ones(len(rows), bool), [], []
    counts = near.sum(axis=1)
    while len(rows) and counts.max() >= HUB_ROWS:
        first = int(counts.argmax())
        centre = rows[near[first] & free].sum(axis=0)
        centre /= np.linalg.norm(centre)
        members = (rows @ centre >= within) & same[first] & free
        if members.sum() >= HUB_ROWS:
            centres.append(centre)
            of.append(labels[first])
        else:
            members = np.arange(len(rows)) == first
        free &= ~members
        counts -= near[:, members].sum(axis=1)
        counts[~free] = 0
    return np.array(centres).reshape(len(centres), rows.shape[1]), np.array(of, labels.dtype)


def connected(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all rows and columns of a matrix of links, the first row that links lead to; -1 without any."""
    row, column = np.full(close.shape[0], -1), np.full(close.shape[1], -1)
    for first in np.flatnonzero(close.any(axis=1)):
        front = np.array([first]) if row[first] < 0 else []
        while len(front):
            row[front] = first
            reached = np.flatnonzero(close[front].any(axis=0) & (column < 0))
            column[reached] = first
            front = np.flatnonzero(close[:, reached].any(axis=1) & (row < 0))
    return row, column


def met_before(a: pd.Series, b: pd.Series, leaf: int) -> np.ndarray:
    """Marks pairs that share a leaf before ``leaf``, where they are counted."""
    pairs = [(side, i, x) for side, lists in enumerate((a, b)) for i, own in enumerate(lists) for x in own if x < leaf]
    if not pairs:
        return np.zeros((len(a), len(b)), bool)
    side, at, leaves = np.array(pairs, np.int64).T
    number = np.unique(leaves, return_inverse=True)[1]
    held = [np.zeros((n, number.max() + 1), np.float32) for n in (len(a), len(b))]
    for k in (0, 1):
        held[k][at[side == k], number[side == k]] = 1
    return held[0] @ held[1].T > 0


LINKS = "vec_id long, links long, root long"


def compare(limit: float):
    """A function from the rows of one cell to ``LINKS``: new links of each row, and a row that it is connected with.

    Rows of side 0 are compared with those of side 1, or with each other where ``alone`` is true.
    """

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype=np.int64)]
        for _, same in rows.groupby("label"):
            alone = bool(same["alone"].iloc[0])
            a, b = same[same["side"] == 0], same[same["side"] == (0 if alone else 1)]
            if a.empty or b.empty:
                continue
            left, right = unit(a["vector"]), unit(b["vector"])
            close = np.concatenate([left[k:k + 500] @ right.T >= limit for k in range(0, len(left), 500)])
            if alone:
                np.fill_diagonal(close, False)
            used_a, used_b = close.any(axis=1), close.any(axis=0)
            a, b, close = a[used_a], b[used_b], close[used_a][:, used_b]
            if a.empty:
                continue
            new = close & ~met_before(a["leaves"], b["leaves"], int(same["cell"].iloc[0]))
            if alone:
                np.fill_diagonal(close, True)
            row, column = connected(close)
            ids = a["vec_id"].to_numpy()
            found.append(pd.DataFrame({"vec_id": ids, "links": new.sum(axis=1), "root": ids[row]}))
            if not alone:
                found.append(pd.DataFrame({"vec_id": b["vec_id"].to_numpy(), "links": new.sum(axis=0), "root": ids[column]}))
        return pd.concat(found, ignore_index=True)

    return links


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Adds the number of ``blocks`` of each row's group, and the row's own ``block``."""
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / LEAF_ROWS).cast("int").alias("blocks"))
    return rows.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))


def leaf_cells(indexed: DataFrame) -> DataFrame:
    """The rows of every leaf. Each pair of blocks of a crowded leaf is a cell of its own."""
    rows = in_blocks(indexed.select("*", F.explode("leaves").alias("cell")), "cell")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.withColumn("other", other).select(
        "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), (F.col("block") == F.col("other")).alias("alone"),
        "vec_id", "label", "vector", "leaves")


def hub_cells(indexed: DataFrame) -> DataFrame:
    """Visitors and members of every hub, block by block."""
    visitors = in_blocks(indexed.select("*", F.explode("visits").alias("cell")), "cell")
    members = in_blocks(indexed.filter("hub >= 0").withColumn("cell", F.col("hub").cast("long")), "cell")
    sides = []
    for side, (own, others) in enumerate(((visitors, members), (members, visitors))):
        blocks = others.select("cell", F.col("blocks").alias("n")).distinct()  # a row per hub
        other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
        i, j = ("block", "other") if side == 0 else ("other", "block")
        sides.append(own.join(F.broadcast(blocks), "cell").withColumn("other", other).select(
            "cell", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(side).alias("side"), F.lit(False).alias("alone"),
            "vec_id", "label", "vector", "leaves"))
    return sides[0].union(sides[1])


def link(vectors: DataFrame, limit: float, vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept): groups of vectors with a cosine of at least ``limit``.

    Vectors link only if their labels are equal and not null. Those that are
    null or zero, that hold null or non-finite numbers or whose length is not
    the most common one link with nothing. Of rows with equal ids one counts;
    rows without an id are left out. The smallest id of a component is kept.
    """
    rows = store(one_per_id(vectors, vec_id, label, vector), "vectors")
    good = of_one_length(rows.filter(F.col("label").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    total = good.count()
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toPandas()
    links = vectors.sparkSession.createDataFrame([], LINKS)
    if total > 1:
        fitted = unit(sample["vector"])
        levels = max(0, math.ceil(math.log2(total / LEAF_ROWS)))
        band = SPILL * math.sqrt(max(0.0, 2 - 2 * limit) / fitted.shape[1])
        trees = [Tree(fitted, levels, band, seed) for seed in range(TREES if levels else 1)]
        angle = math.acos(limit)
        within, reach = math.cos(angle / 2) + 1e-9, math.cos(min(math.pi, 1.5 * angle)) - 1e-9
        centres, of = find_hubs(fitted[:HUB_FIT_ROWS], sample["label"].to_numpy()[:HUB_FIT_ROWS], within)

        def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if batch.empty:
                    continue
                rows = unit(batch["vector"])
                hub, visits = np.full(len(rows), -1), [[] for _ in rows]
                if len(centres):
                    cosines = np.where(batch["label"].to_numpy()[:, None] == of, rows @ centres.T, -2.0)
                    best = cosines.argmax(axis=1)
                    hub = np.where(cosines.max(axis=1) >= within, best, -1)
                    for i, h in zip(*np.nonzero((cosines >= reach) & (hub[:, None] < np.arange(len(of))))):
                        visits[i].append(h)
                leaves, free = [[] for _ in rows], np.flatnonzero(hub < 0)
                for number, tree in enumerate(trees):
                    for i, node in zip(*tree.leaves(rows[free])):
                        leaves[free[i]].append((number << levels) + node)
                yield batch.assign(hub=hub, visits=visits, leaves=leaves)

        schema = StructType(good.schema.fields[:]).add("hub", "integer").add("visits", ArrayType(LongType())).add("leaves", ArrayType(LongType()))
        indexed = store(good.mapInPandas(index, schema), "index")
        hubs = indexed.filter("hub >= 0").groupBy("hub").agg((F.count("*") - 1).alias("links"), F.min("vec_id").alias("root"))
        counted = indexed.filter("hub >= 0").join(F.broadcast(hubs), "hub").select("vec_id", "links", "root")
        cells = [leaf_cells(indexed), hub_cells(indexed)]
        compared = [c.groupBy("cell", "i", "j").applyInPandas(compare(limit), LINKS) for c in cells]
        links = store(counted.union(compared[0]).union(compared[1]), "links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("vec_id", "component_id")
    found = rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (F.col("vec_id") == component).alias("kept"))
