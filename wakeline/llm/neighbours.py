"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every row. A query walks it
best bin first: a priority queue always opens the node whose centre is nearest,
so leaves come in the order in which they are worth visiting. How many leaves a
search visits is calibrated: a few queries are compared with all rows, and
visits widen until they would have found the wanted share of true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import store

#: Rows that the tree is fitted on, those whose ids hash lowest.
FIT_ROWS = 20_000
BRANCHES = 8
LEAF_ROWS = 100
#: Queries compared with all rows to calibrate the visits, and the recall they must reach.
CALIBRATION_QUERIES = 200
RECALL = 0.95
#: Rows of one leaf that a task compares at a time.
BLOCK_ROWS = 256


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def cluster(rows: np.ndarray, seed: int, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """k-means centres and the nearest centre of each row."""
    random = np.random.default_rng(seed)
    centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(steps):
        nearest = squared_distances(rows, centres).argmin(axis=1)
        used = [k for k in range(len(centres)) if (nearest == k).any()]
        centres = np.stack([rows[nearest == k].mean(axis=0) for k in used])
    return centres, squared_distances(rows, centres).argmin(axis=1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


class Tree:
    def __init__(self, rows: np.ndarray):
        self.leaves = 0
        self.root = self._grow(rows.mean(axis=0), rows)

    def _grow(self, centre: np.ndarray, rows: np.ndarray) -> Node:
        if len(rows) > LEAF_ROWS:
            centres, nearest = cluster(rows, seed=len(rows))
            if len(centres) > 1 and np.bincount(nearest).max() < len(rows):
                return Node(centre, [self._grow(c, rows[nearest == k]) for k, c in enumerate(centres) if (nearest == k).any()])
        self.leaves += 1
        return Node(centre, leaf=self.leaves - 1)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row: the nearest child at every level."""
        leaves = np.zeros(len(rows), np.int64)
        open_ = [(self.root, np.arange(len(rows)))]
        while open_:
            node, at = open_.pop()
            if not node.children:
                leaves[at] = node.leaf
            elif len(at):
                nearest = squared_distances(rows[at], np.stack([c.centre for c in node.children])).argmin(axis=1)
                open_ += [(child, at[nearest == k]) for k, child in enumerate(node.children)]
        return leaves

    def visit(self, query: np.ndarray, leaves: int, rows: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves, best bin first, and more until they hold ``least`` of the indexed ``rows``."""
        queue, found, order, held = [(0.0, 0, self.root)], [], 0, 0
        while queue and (len(found) < leaves or held < least):
            _, _, node = heapq.heappop(queue)
            if not node.children:
                found.append(node.leaf)
                held += 0 if rows is None else int(rows[node.leaf])
            for child in node.children:
                order += 1
                heapq.heappush(queue, (float(((query - child.centre) ** 2).sum()), order, child))
        return found


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows (vec_id, vector) that can be compared.

    Left out are vectors that are null, empty or zero, that hold null or
    non-finite numbers, or whose length is not the most common one.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter("vec_id IS NOT NULL")
    good = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.filter(F.size("vector") == (lengths["length"] if lengths else 0))


def nearest_in(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest of some rows, never itself, ties to the smaller id."""
    rows = rows.sort_values("vec_id")
    ids, matrix, found = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()), []
    for query, vector in zip(queries["query_id"], queries["vector"]):
        distance = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        best = np.argsort(distance, kind="stable")[:k]
        best = best[np.isfinite(distance[best])]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distance[best]}))
    return pd.concat(found, ignore_index=True)


FOUND = "query_id long, vec_id long, score double"


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def calibrate(tree: Tree, indexed: DataFrame, k: int) -> int:
    """Leaves to visit so that a search finds ``RECALL`` of the true neighbours.

    At most ``CALIBRATION_QUERIES`` rows, those whose ids hash lowest, are
    compared with every row.
    """
    chosen = indexed.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION_QUERIES).select("vec_id", "vector").toPandas()
    queries = chosen.rename(columns={"vec_id": "query_id"})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaf = batch.set_index("vec_id")["leaf"]
            leaf = leaf[~leaf.index.duplicated()]
            best = nearest_in(queries, batch, k)
            yield best.assign(leaf=leaf.loc[best["vec_id"]].to_numpy())

    truth = top(indexed.mapInPandas(compare, FOUND + ", leaf long"), k).select("query_id", "leaf").toPandas()
    if truth.empty:
        return tree.leaves
    place = {q: {leaf: n for n, leaf in enumerate(tree.visit(v, tree.leaves))} for q, v in zip(queries["query_id"], queries["vector"])}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"])])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1])


def search(vectors: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k nearest found of each query.

    ``is_query`` is a condition on ``vec_id``. The score is the Euclidean
    distance of the original vectors. A table without a usable vector gives no rows.
    """
    spark = vectors.sparkSession
    rows = store(usable(vectors, vec_id, vector), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toPandas()["vector"]
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(np.stack(sample.to_numpy()))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(np.stack(batch["vector"].to_numpy())))

    indexed = store(rows.mapInPandas(index, "vec_id long, vector array<double>, leaf long"), "index")
    most = calibrate(tree, indexed, k)
    sizes = indexed.groupBy("leaf").count().toPandas()  # a row per leaf
    held_rows = np.zeros(tree.leaves, np.int64)
    held_rows[sizes["leaf"]] = sizes["count"]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=[tree.visit(v, most, held_rows, k + 1) for v in batch["vector"]])

    blocks = F.broadcast(indexed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))  # a row per leaf
    held = indexed.join(blocks, "leaf").withColumn("block", F.pmod(F.hash("vec_id"), F.col("blocks"))).drop("blocks")
    queries = (indexed.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector")
               .mapInPandas(route, "query_id long, vector array<double>, leaf array<long>")
               .withColumn("leaf", F.explode("leaf")).join(blocks, "leaf")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in(asked, rows, k)

    found = queries.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block")).applyInPandas(compare, FOUND)
    return top(found, k).select("query_id", "rank", "vec_id", "score")
