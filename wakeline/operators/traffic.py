"""What the trips say about traffic: density, close encounters, typed destinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import laea_forward
from wakeline.operators.tracks import MICROS

TRIP_KEY = ["imo", "start_time"]
DENSITY_CELL_M = 1000
ENCOUNTER_M = 1000.0
MINUTE = 60 * MICROS
DAY = 24 * 3600 * MICROS
# A cell, and those of its neighbours that come after it: every pair of adjacent cells once.
HALF_BLOCK = ((0, 0), (1, 0), (-1, 1), (0, 1), (1, 1))


def on_earth() -> Column:
    return F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)


def traffic_density(trips: DataFrame, cell_m: int = DENSITY_CELL_M) -> DataFrame:
    """Minutes sailed, trips, vessels and mean speed per square cell that has traffic.

    Counts are built up from trip to vessel to cell, so that every step adds up
    rows before it shuffles them and no distinct count holds a busy cell.
    """
    steps = F.arrays_zip(*[F.col(c).alias(c) for c in ("lon", "lat", "sog")])
    points = trips.select(*TRIP_KEY, F.inline(steps)).filter(on_earth())
    x, y = laea_forward(F.col("lon"), F.col("lat"))
    cell = ["cell_e", "cell_n"]
    points = points.select(*TRIP_KEY, "sog", F.floor(x / cell_m).alias("cell_e"), F.floor(y / cell_m).alias("cell_n"))
    by_trip = points.groupBy(*cell, *TRIP_KEY).agg(F.count("*").alias("minutes"), F.sum("sog").alias("sog"))
    by_vessel = by_trip.groupBy(*cell, "imo").agg(
        F.sum("minutes").alias("minutes"), F.count("*").alias("trips"), F.sum("sog").alias("sog"))
    return by_vessel.groupBy(*cell).agg(
        F.sum("minutes").alias("vessel_minutes"), F.sum("trips").alias("n_trips"), F.count("*").alias("n_vessels"),
        (F.sum("sog") / F.sum("minutes")).alias("mean_sog"))


def minute_positions(segmented: DataFrame) -> DataFrame:
    """Where each vessel was at every full minute of its segments: imo, minute (since 1970), x, y.

    Positions are linear in time between the fixes around the minute; fixes
    with impossible coordinates are passed over.
    """
    fixes = segmented.filter(on_earth()).select("imo", "seg", "lon", "lat", F.unix_micros("ts").alias("us"))
    following = F.lead(F.struct("us", "lon", "lat")).over(Window.partitionBy("imo", "seg").orderBy("us"))
    fixes = fixes.withColumn("nxt", following)
    first = F.ceil(F.col("us") / MINUTE)
    last = F.floor(F.coalesce(F.col("nxt.us") - 1, F.col("us")) / MINUTE)
    fixes = fixes.withColumns({"first": first, "last": last}).filter("first <= last")
    at = fixes.withColumn("minute", F.explode(F.sequence("first", "last")))
    part = F.coalesce((F.col("minute") * MINUTE - F.col("us")) / (F.col("nxt.us") - F.col("us")), F.lit(0.0))
    lon, lat = (F.col(c) + F.coalesce(F.col(f"nxt.{c}") - F.col(c), F.lit(0.0)) * part for c in ("lon", "lat"))
    at = at.select("imo", "minute", lon.alias("lon"), lat.alias("lat"))
    x, y = laea_forward(F.col("lon"), F.col("lat"))
    return at.select("imo", "minute", x.alias("x"), y.alias("y"))


def close_encounters(positions: DataFrame, limit_m: float = ENCOUNTER_M) -> DataFrame:
    """Runs of minutes in which two vessels were within ``limit_m`` of each other.

    Vessels meet on (minute, cell), with cells as wide as the limit: a group
    holds the vessels that fit into one cell at one minute.
    """
    east, north = F.floor(F.col("x") / limit_m), F.floor(F.col("y") / limit_m)
    block = F.array(*[F.struct((east + dx).alias("east"), (north + dy).alias("north"),
                               F.lit(dx == dy == 0).alias("same")) for dx, dy in HALF_BLOCK])
    one = positions.select("minute", F.col("imo").alias("imo_1"), F.col("x").alias("x1"), F.col("y").alias("y1"), F.inline(block))
    other = positions.select("minute", F.col("imo").alias("imo_2"), F.col("x").alias("x2"), F.col("y").alias("y2"),
                             east.alias("east"), north.alias("north"))
    apart = F.sqrt((F.col("x1") - F.col("x2")) ** 2 + (F.col("y1") - F.col("y2")) ** 2)
    pairs = (one.join(other, ["minute", "east", "north"])
             .filter("imo_1 < imo_2 OR (NOT same AND imo_1 <> imo_2)").withColumn("apart", apart)
             .filter(F.col("apart") <= limit_m)
             .select(F.least("imo_1", "imo_2").alias("imo_a"), F.greatest("imo_1", "imo_2").alias("imo_b"), "minute", "apart"))
    # Successive minutes keep the same distance from their row number.
    order = Window.partitionBy("imo_a", "imo_b").orderBy("minute")
    runs = pairs.withColumn("run", F.col("minute") - F.row_number().over(order)).groupBy("imo_a", "imo_b", "run").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.count("*").alias("minutes"),
        F.min(F.struct("apart", "minute")).alias("closest"))

    def time(minute: str) -> Column:
        return F.timestamp_micros(F.col(minute) * MINUTE)

    return runs.select("imo_a", "imo_b", time("first").alias("start_minute"), time("last").alias("end_minute"), "minutes",
                       F.col("closest.apart").alias("min_dist_m"), time("closest.minute").alias("closest_at"))


def comparable(text: Column) -> Column:
    """Upper case without any white space."""
    return F.regexp_replace(F.upper(text), r"(?U)\s+", "")


def typed_destinations(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """The destination on most of each trip's reports, if any: imo, start_time, typed.

    Trips and reports meet on (vessel, day), so a vessel's history is never in one group.
    """
    def day(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / DAY)

    spans = trips.select(*TRIP_KEY, "stop_time", F.explode(F.sequence(day("start_time"), day("stop_time"))).alias("day"))
    sent = reports.filter("destination IS NOT NULL").select("imo", "ts", "destination", day("ts").alias("day"))
    counts = (sent.join(spans, ["imo", "day"]).filter("ts BETWEEN start_time AND stop_time")
              .groupBy(*TRIP_KEY, "destination").agg((-F.count("*")).alias("order")))
    return counts.groupBy(*TRIP_KEY).agg(F.min(F.struct("order", "destination"))["destination"].alias("typed"))


def declared_ports(trips: DataFrame, reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Each trip's typed destination as a port code, beside the port where the trip ended.

    ``ports`` has locode and port_name. A code matches before a name does; of
    several ports of one name the least code counts.
    """
    entries = ports.select(F.inline(F.array(
        F.struct(comparable(F.col("locode")).alias("key"), F.lit(0).alias("order"), F.col("locode").alias("locode")),
        F.struct(comparable(F.col("port_name")).alias("key"), F.lit(1).alias("order"), F.col("locode").alias("locode")))))
    codes = entries.filter("key IS NOT NULL AND locode IS NOT NULL").groupBy("key").agg(
        F.trim(F.min(F.struct("order", "locode"))["locode"]).alias("declared"))
    # "Oslo > Bergen": what follows the last arrow is where the vessel goes.
    goal = comparable(F.regexp_replace("typed", "(?s)^.*>", ""))
    found = (trips.select(*TRIP_KEY, F.trim("stop_loc_name").alias("arrived"))
             .join(typed_destinations(trips, reports), TRIP_KEY, "left").withColumn("key", goal).join(codes, "key", "left"))
    outcome = (F.when(F.col("declared").isNull(), "unknown").when(F.col("declared") == F.col("arrived"), "agrees")
               .otherwise("differs"))
    return found.select(*TRIP_KEY, "typed", "declared", "arrived", outcome.alias("outcome"))
