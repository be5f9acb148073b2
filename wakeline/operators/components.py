"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import store


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Rows (node, to): each node's smallest neighbour, or the node itself if that is smaller."""
    ends = F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("next")),
                            F.struct(F.col("b").alias("node"), F.col("a").alias("next"))))
    return edges.select(ends).groupBy("node").agg(F.min("next").alias("to"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Pointers led on to the end of their path, whose length halves in every step."""
    moved = True
    while moved:
        longer = pointers.join(pointers.toDF("to", "end"), "to")
        longer = store(longer.select("node", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")), "pointers")
        moved = not longer.filter("moved").isEmpty()
        pointers = longer.drop("moved")
    return pointers


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of ``edges`` (a, b).

    The component is its smallest node. In every round nodes follow their
    smallest neighbours down to a local minimum, and the graph shrinks to these
    minima, so neither long chains nor large stars take many rounds.
    """
    edges = store(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        to = _followed(store(_smallest_neighbours(edges), "pointers"))
        if labels is None:
            labels = to.withColumnRenamed("to", "component")
        else:
            labels = store(labels.join(to.withColumnRenamed("node", "component"), "component", "left")
                           .select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = edges.join(to.toDF("a", "a_to"), "a").join(to.toDF("b", "b_to"), "b").filter("a_to <> b_to")
        edges = store(ends.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "edges")
    return labels
