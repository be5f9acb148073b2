"""Merkle manifest: a single digest that vouches for every row, with a proof for each.

The leaves of a tree lie in aligned blocks. A block keeps each of its levels as
one string of hexadecimal digests: fixed-width pieces of it are hashed into the
next level, and the piece beside a node is its sibling in a proof. The blocks'
tops are the leaves of the next, much smaller, table of blocks, up to one node
per tree. These in turn are the leaves of the tree that ends in the root.

Two neighbours make a parent; a last node without one is hashed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import store

#: Levels of a block: 256 leaves, so 16 KB for the longest string.
BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS

PARENTS = """array_join(transform(sequence(0, (length(level) - 1) div 128),
                                  i -> sha2(substring(level, i * 128 + 1, 128), 256)), '')"""

LEVELS = f"""aggregate(slice(sequence(1, {BLOCK_LEVELS}), 1, height), array(array_join(items.node, '')),
                       (levels, n) -> concat(levels, transform(slice(levels, -1, 1), level -> {PARENTS})))"""

PATHS = """transform(items, (item, k) -> named_struct('item', item, 'path', transform(slice(levels, 1, height), (level, l) ->
               named_struct('sibling', substring(level, (shiftright(k, l) ^ 1) * 64 + 1, 64), 'first', shiftright(k, l) % 2 = 1))))"""

NO_PATH = "cast(array() as array<struct<sibling: string, first: boolean>>)"


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's place ``pos`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted by ranges, so a tree with most of the rows is spread over many tasks.
    """
    ranged = store(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranged")
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
             .select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("size")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranged.withColumn("pos", place).join(parts, ["tree", "part"]).withColumn("pos", F.col("pos") + F.col("start")).drop("part", "start")


def build_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of rows (tree, pos, size, node, row), each with its levels, the way up from it and its tree's top."""
    height = F.when(F.col("size") > BLOCK, BLOCK_LEVELS).when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    blocks = (nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"), "size")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "node", "row"))).alias("items"))
              .withColumn("height", height))
    blocks = store(blocks.withColumn("levels", F.expr(LEVELS)), "blocks").withColumn("top", F.element_at("levels", -1))
    split = blocks.filter(F.col("size") > BLOCK)
    if split.isEmpty():
        return blocks.withColumn("above", F.expr(NO_PATH))
    tops = split.select("tree", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"),
                        F.struct("block").alias("row"))
    above = with_paths(build_blocks(tops)).select("tree", "row.block", F.col("path").alias("above"), F.col("top").alias("tree_top"))
    return (blocks.join(above, ["tree", "block"], "left").withColumn("above", F.coalesce("above", F.expr(NO_PATH)))
            .withColumn("top", F.coalesce("tree_top", "top")).drop("tree_top"))


def with_paths(blocks: DataFrame) -> DataFrame:
    """Rows (tree, node, row, path, top) of every leaf in the blocks."""
    leaves = blocks.select("tree", "top", "above", F.explode(F.expr(PATHS)).alias("leaf"))
    return leaves.select("tree", "leaf.item.node", "leaf.item.row", F.concat("leaf.path", "above").alias("path"), "top")


def manifest(rows: DataFrame, leaf: str, tree: str, order: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows whose digest is in the column ``leaf``.

    Each value of ``tree`` has a tree of its own, null among them, with its
    leaves in the order of the column ``order`` (nulls first, ties by digest).
    Subroots are ordered by that value, null first. Repeated rows are leaves of
    their own. An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    blocks = build_blocks(numbered(leaves, "place", "node"))
    subroots = store(blocks.groupBy("tree").agg(F.first("top").alias("node")), "subroots")
    named = subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("name"), F.struct(F.col("tree").alias("name")).alias("row"))
    upper = store(with_paths(build_blocks(numbered(named, "name"))), "upper").select(
        F.col("row.name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("last"))
    joined = blocks.join(upper, "tree").withColumn("above", F.concat("above", "last"))
    found = with_paths(joined.withColumn("top", F.struct(F.col("top").alias("subroot"), "root")))
    return found.select("row.*", "top.subroot", "top.root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.when(step["first"], F.concat(step["sibling"], node)).otherwise(F.concat(node, step["sibling"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over the siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(path["sibling"], ""), 256)
