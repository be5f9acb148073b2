"""Port discovery and naming: trip endpoints -> clusters -> names.

All trips' start and stop points are clustered together (short vessels
included, since they are real traffic density).  Trips starting or ending in
noise are dropped, then short vessels.  Each cluster gets a centre per role;
a centre within 2 km of a gazetteer entry takes its code, any other one is
named by the nearest edge of the box around the kept trips' start points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import laea_forward
from wakeline.operators.dbscan import dbscan

EPS_M = 600.0
MIN_SAMPLES = 25
MIN_LENGTH_M = 45
PORT_MATCH_M = 2000.0
# Exit names in tie-break order for centres with no port nearby.
EXIT_SIDES = ("OUT_NORTH", "OUT_SOUTH", "OUT_EAST", "OUT_WEST")

TRIP_KEY = ["imo", "start_time"]


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """Two rows per trip, role 'start' then 'stop', projected to metres (one scan)."""
    sx, sy = laea_forward(F.col("start_lon"), F.col("start_lat"))
    ex, ey = laea_forward(F.col("stop_lon"), F.col("stop_lat"))
    pts = F.array(
        F.struct(F.lit("start").alias("role"), sx.alias("x"), sy.alias("y")),
        F.struct(F.lit("stop").alias("role"), ex.alias("x"), ey.alias("y")),
    )
    return trips.select(*TRIP_KEY, F.inline(pts))


def cluster_endpoints(endpoints: DataFrame, eps: float = EPS_M, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """DBSCAN over all endpoints; clusters numbered by (start first, imo, start_time)."""
    order = [F.when(F.col("role") == "start", 0).otherwise(1), F.col("imo"), F.col("start_time")]
    return dbscan(endpoints, TRIP_KEY + ["role"], order, eps, min_samples)


def label_trips(trips: DataFrame, labelled: DataFrame) -> DataFrame:
    """Trips whose start and stop are both in a cluster, with both labels."""
    roles = labelled.groupBy(*TRIP_KEY).agg(
        F.max(F.when(F.col("role") == "start", F.col("label"))).alias("start_label"),
        F.max(F.when(F.col("role") == "stop", F.col("label"))).alias("stop_label"),
    )
    roles = roles.filter((F.col("start_label") != -1) & (F.col("stop_label") != -1))
    return trips.join(roles, TRIP_KEY)


def filter_vessel_length(labelled_trips: DataFrame, min_length: int = MIN_LENGTH_M) -> DataFrame:
    return labelled_trips.filter(F.col("length") >= F.lit(min_length))


def kept_endpoints(kept: DataFrame) -> DataFrame:
    """(role, label, x, y) for the kept trips' starts and stops, in metres."""
    sx, sy = laea_forward(F.col("start_lon"), F.col("start_lat"))
    ex, ey = laea_forward(F.col("stop_lon"), F.col("stop_lat"))
    pts = F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_label").alias("label"), sx.alias("x"), sy.alias("y")),
        F.struct(F.lit("stop").alias("role"), F.col("stop_label").alias("label"), ex.alias("x"), ey.alias("y")),
    )
    return kept.select(*TRIP_KEY, F.inline(pts))


def cluster_centres(kept: DataFrame) -> DataFrame:
    """Mean of each (role, label)'s distinct positions, and its kept-trip count."""
    pts = kept_endpoints(kept)
    distinct_xy = pts.select("role", "label", "x", "y").distinct()
    centres = distinct_xy.groupBy("role", "label").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    counts = pts.groupBy("role", "label").agg(F.count("*").alias("n_trips"))
    return centres.join(counts, ["role", "label"]).select("role", "label", "cx", "cy", "n_trips")


def coverage_bounds(kept: DataFrame) -> DataFrame:
    """One row: the box around the kept trips' projected start points."""
    sx, sy = laea_forward(F.col("start_lon"), F.col("start_lat"))
    box = kept.select(sx.alias("x"), sy.alias("y")).agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"), F.count("*").alias("n"))
    return box.filter(F.col("n") > 0).drop("n")


def nearest_port(centres: DataFrame, gazetteer: DataFrame, threshold: float = PORT_MATCH_M) -> DataFrame:
    """Nearest gazetteer entry strictly closer than threshold; ties to the lower locode.

    An equi-join on threshold-sized cells (each centre probes its 3x3 block),
    so the work is the number of nearby pairs, never all pairs.
    """
    cell = float(threshold)
    ports = gazetteer.select(
        "locode", F.col("x").alias("px"), F.col("y").alias("py"),
        F.floor(F.col("x") / cell).cast("bigint").alias("gx"),
        F.floor(F.col("y") / cell).cast("bigint").alias("gy"))
    gx = F.floor(F.col("cx") / cell).cast("bigint")
    gy = F.floor(F.col("cy") / cell).cast("bigint")
    block = F.explode(F.array(*[F.struct((gx + dx).alias("gx"), (gy + dy).alias("gy"))
                                for dx in (-1, 0, 1) for dy in (-1, 0, 1)]))
    probes = centres.select("role", "label", "cx", "cy", block.alias("g")).select(
        "role", "label", "cx", "cy", F.col("g.gx").alias("gx"), F.col("g.gy").alias("gy"))
    pairs = probes.join(ports, ["gx", "gy"])
    dist = F.sqrt((F.col("cx") - F.col("px")) ** 2 + (F.col("cy") - F.col("py")) ** 2)
    pairs = pairs.withColumn("dist_m", dist).filter(F.col("dist_m") < F.lit(threshold))
    best = pairs.groupBy("role", "label").agg(F.min(F.struct("dist_m", "locode")).alias("best"))
    return best.select("role", "label", F.col("best.locode").alias("locode"), F.col("best.dist_m").alias("dist_m"))


def _segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    vx, vy = bx - ax, by - ay
    len2 = vx * vx + vy * vy
    t = F.when(len2 > 0, ((px - ax) * vx + (py - ay) * vy) / F.when(len2 > 0, len2).otherwise(F.lit(1.0)))
    t = F.least(F.greatest(F.coalesce(t, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    qx, qy = ax + t * vx, ay + t * vy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def exit_side(unmatched: DataFrame, bounds: DataFrame) -> DataFrame:
    """Name each centre by the nearest edge of the coverage box, N, S, E, W on ties."""
    x0, x1, y0, y1 = F.col("min_x"), F.col("max_x"), F.col("min_y"), F.col("max_y")
    px, py = F.col("cx"), F.col("cy")
    edges = {
        "OUT_NORTH": (x0, y1, x1, y1),
        "OUT_SOUTH": (x0, y0, x1, y0),
        "OUT_EAST": (x1, y0, x1, y1),
        "OUT_WEST": (x0, y0, x0, y1),
    }
    cands = F.array(*[F.struct(_segment_distance(px, py, *edges[n]).alias("d"), F.lit(i).alias("o"),
                               F.lit(n).alias("name"))
                      for i, n in enumerate(EXIT_SIDES)])
    # bounds is a single aggregate row, so this join is a scalar lookup.
    joined = unmatched.crossJoin(F.broadcast(bounds))
    return joined.select("role", "label", F.array_min(cands)["name"].alias("name"))


def centre_names(centres: DataFrame, gazetteer: DataFrame, bounds: DataFrame,
                 threshold: float = PORT_MATCH_M) -> DataFrame:
    """(role, label, name): the nearby port's code, else the exit side."""
    matched = nearest_port(centres, gazetteer, threshold)
    unmatched = centres.join(matched.select("role", "label"), ["role", "label"], "left_anti")
    sides = exit_side(unmatched, bounds)
    return matched.select("role", "label", F.col("locode").alias("name")).unionByName(sides)


def name_trip_ends(kept: DataFrame, names: DataFrame) -> DataFrame:
    """Kept trips with start_loc_name and stop_loc_name (names is one row per centre).

    Names are looked up for the trips' keys alone: a busy port's trips, with
    all their points, are never brought together under its label.
    """
    keys = kept.select(*TRIP_KEY, "start_label", "stop_label")
    for role in ("start", "stop"):
        keys = keys.join(names.filter(F.col("role") == role).select(
            F.col("label").alias(f"{role}_label"), F.col("name").alias(f"{role}_loc_name")), f"{role}_label")
    return kept.join(keys.drop("start_label", "stop_label"), TRIP_KEY)
