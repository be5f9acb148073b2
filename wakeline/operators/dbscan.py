"""Exact DBSCAN over planar points as Spark joins on a grid.

Points go into square cells of side eps/sqrt(2), so any two points of one
cell are within eps (Gan and Tao, 2015).  Only cells whose offsets can hold
a point within eps are ever compared, so every join is an equi-join on a
cell key plus a distance predicate; nothing compares all pairs.

1. A cell holding at least min_samples points is all core.  A point of a
   sparse cell is counted against the points of its neighbour cells.
2. Two core cells are linked when some pair of their core points is within
   eps.  Bounding boxes of the cells, then of parts of them, decide nearly
   all pairs; points are compared only where both leave a pair open.
3. Connected components of the cell graph, in few rounds however long a
   chain of cells is.
4. Clusters are numbered 0, 1, ... by their first core point in a caller's
   order; a border point takes the lowest label of a core point within eps;
   all others are noise (-1).

This is scikit-learn's DBSCAN result (distance <= eps counts, a point counts
itself) made deterministic for border points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.components import components
from wakeline.session import cut_lineage

CELL_SPAN = 1 << 32
SPLIT = 8  # parts per side of a cell whose box doesn't settle a link


def _offsets() -> list[tuple[int, int]]:
    # Cells whose closest points can lie within eps: |dx|, |dy| <= 2, except the four far corners.
    return [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if not (abs(dx) == 2 and abs(dy) == 2)]


def _neighbour_cells(cx: Column, cy: Column) -> Column:
    return F.explode(F.array(*[F.struct((cx + dx).alias("ncx"), (cy + dy).alias("ncy")) for dx, dy in _offsets()]))


def _cell_id(cx: Column, cy: Column) -> Column:
    return cx.cast("bigint") * F.lit(CELL_SPAN) + cy.cast("bigint")


def _within(eps: float) -> Column:
    dx = F.col("x") - F.col("ox")
    dy = F.col("y") - F.col("oy")
    return dx * dx + dy * dy <= F.lit(float(eps) * float(eps))


def _boxes(points: DataFrame, *keys: str) -> DataFrame:
    return points.groupBy(*keys).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])


def _box_distances() -> dict[str, Column]:
    """Squares of the least and greatest distance that points of boxes a and b can have."""
    near, far = [], []
    for low, high in (("x0", "x1"), ("y0", "y1")):
        ahead = F.col(f"b_{low}") - F.col(f"a_{high}")
        behind = F.col(f"a_{low}") - F.col(f"b_{high}")
        near.append(F.greatest(ahead, behind, F.lit(0.0)))
        far.append(F.greatest(-ahead, -behind))
    return {"near2": near[0] * near[0] + near[1] * near[1], "far2": far[0] * far[0] + far[1] * far[1]}


def linked_cells(core: DataFrame, side: float, eps: float) -> DataFrame:
    """Pairs (a, b) of cells that have core points within eps of each other.

    Boxes around the points settle most pairs. The others are split into
    ``SPLIT`` x ``SPLIT`` parts with boxes of their own, of which one sure pair is
    enough; points are compared only between parts that leave their cells open.
    """
    e2 = F.lit(float(eps) * float(eps))
    pair = ["a_cid", "b_cid"]
    boxes = _boxes(core, "cid", "cx", "cy")
    near = (_prefixed(boxes, "a").select("*", _neighbour_cells(F.col("a_cx"), F.col("a_cy")).alias("n"))
            .join(_prefixed(boxes, "b"), (F.col("n.ncx") == F.col("b_cx")) & (F.col("n.ncy") == F.col("b_cy")))
            .filter("a_cid < b_cid").withColumns(_box_distances()).filter(F.col("near2") <= e2)
            .select(*pair, (F.col("far2") <= e2).alias("sure")))
    near = cut_lineage(near)
    points = core.select("cid", F.floor(F.col("x") * SPLIT / side).alias("px"), F.floor(F.col("y") * SPLIT / side).alias("py"), "x", "y")
    parts = _boxes(points, "cid", "px", "py")
    halves = (near.filter("NOT sure").select(*pair).join(_prefixed(parts, "a"), "a_cid").join(_prefixed(parts, "b"), "b_cid")
              .withColumns(_box_distances()).filter(F.col("near2") <= e2)
              .select(*pair, "a_px", "a_py", "b_px", "b_py", (F.col("far2") <= e2).alias("sure")))
    halves = cut_lineage(halves)
    settled = halves.filter("sure").select(*pair).distinct()
    compared = (halves.filter("NOT sure").join(settled, pair, "left_anti")
                .join(_prefixed(points, "a"), ["a_cid", "a_px", "a_py"]).join(_prefixed(points, "b"), ["b_cid", "b_px", "b_py"])
                .select(*pair, F.col("a_x").alias("x"), F.col("a_y").alias("y"), F.col("b_x").alias("ox"), F.col("b_y").alias("oy"))
                .filter(_within(eps)).select(*pair).distinct())
    return near.filter("sure").select(*pair).union(settled).union(compared).toDF("a", "b")


def dbscan(points: DataFrame, key_cols: list[str], order: list[Column], eps: float = 600.0,
           min_samples: int = 25) -> DataFrame:
    """Label every point: the points' key columns, x, y and ``label``.

    ``order`` are expressions over the point columns; clusters are numbered by
    the least core point under that order.
    """
    side = float(eps) / math.sqrt(2.0)
    pts = points.select(*key_cols, "x", "y",
                        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("ord"))
    pts = (pts.withColumn("cx", F.floor(F.col("x") / F.lit(side)).cast("bigint"))
              .withColumn("cy", F.floor(F.col("y") / F.lit(side)).cast("bigint")))
    pts = pts.withColumn("pid", F.struct(*key_cols))
    cells = pts.groupBy("cx", "cy").agg(F.count("*").alias("cell_n"))
    pts = cut_lineage(pts.join(cells, ["cx", "cy"]))

    # 1. core points
    dense = pts.filter(F.col("cell_n") >= min_samples).select("pid", F.lit(True).alias("core"))
    sparse = pts.filter(F.col("cell_n") < min_samples)
    probes = sparse.select("pid", F.col("x").alias("ox"), F.col("y").alias("oy"),
                           _neighbour_cells(F.col("cx"), F.col("cy")).alias("n"))
    probes = probes.select("pid", "ox", "oy", F.col("n.ncx").alias("cx"), F.col("n.ncy").alias("cy"))
    counts = (probes.join(pts.select("cx", "cy", "x", "y"), ["cx", "cy"])
              .filter(_within(eps)).groupBy("pid").count())
    sparse_core = counts.filter(F.col("count") >= min_samples).select("pid", F.lit(True).alias("core"))
    core_ids = dense.unionByName(sparse_core)
    pts = cut_lineage(pts.join(core_ids, "pid", "left")
                      .withColumn("core", F.coalesce(F.col("core"), F.lit(False))))
    core = pts.filter("core").withColumn("cid", _cell_id(F.col("cx"), F.col("cy")))

    # 2. links between core cells, 3. their components
    groups = components(linked_cells(core, side, eps)).toDF("cid", "comp")

    # 4. numbering and labels
    core = core.join(groups, "cid", "left").withColumn("comp", F.coalesce("comp", "cid"))
    firsts = core.groupBy("comp").agg(F.min("ord").alias("first"))
    # One row per cluster: a global order over a table the size of the cluster count.
    firsts = firsts.withColumn("label", (F.row_number().over(Window.orderBy("first")) - 1).cast("int"))
    core_lab = core.join(firsts.select("comp", "label"), "comp").select("pid", "cx", "cy", "x", "y", "label")
    core_lab = cut_lineage(core_lab)
    non_core = pts.filter(~F.col("core"))
    probes = non_core.select("pid", F.col("x").alias("ox"), F.col("y").alias("oy"),
                             _neighbour_cells(F.col("cx"), F.col("cy")).alias("n"))
    probes = probes.select("pid", "ox", "oy", F.col("n.ncx").alias("cx"), F.col("n.ncy").alias("cy"))
    border = (probes.join(core_lab.select("cx", "cy", "x", "y", "label"), ["cx", "cy"])
              .filter(_within(eps)).groupBy("pid").agg(F.min("label").alias("label")))
    labels = core_lab.select("pid", "label").unionByName(border)
    out = pts.join(labels, "pid", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(-1)))
    return out.select(*key_cols, "x", "y", F.col("label").cast("int").alias("label"))
