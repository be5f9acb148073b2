"""From raw position reports to resampled port-to-port trips.

Stages: drop incomplete rows, normalise, clean implausible values, drop
stationary reports, keep one fix per vessel and instant, cut vessels' fixes
into segments at long gaps, drop short segments, resample every kept segment
linearly onto a one-minute grid anchored at its first fix, and fold each
resampled segment into one trip row.

Scale: a per-vessel window would put all of one vessel in one task, and a
single busy vessel can send a large share of all reports.  Every ordered pass
here is partitioned by (vessel, time bucket) instead; buckets are stitched
together through small per-bucket and per-segment summary tables, so no task
ever holds more than one vessel-bucket of fixes, a size bounded by the
reporting rate rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import cut_lineage

MICROS = 1_000_000
GAP_SECONDS = 600          # a new segment starts after a gap strictly longer than this
MIN_FIXES = 10             # a segment is kept when it has more fixes than this
STEP_SECONDS = 60          # resampling step
MIN_GRID_POINTS = 2        # a trip needs more grid points than this
MIN_SOG = 0.2              # reports at or below this speed are stationary
MAX_SOG = 40.0
MAX_COG = 360.0
BUCKET_SECONDS = 6 * 3600  # time bucket for ordered passes

FIX_COLUMNS = ("imo", "ts", "mmsi", "length", "lon", "lat", "sog", "cog")
VALUE_COLUMNS = ("lon", "lat", "sog", "cog")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null or NaN in any column, read or not."""
    return df.dropna(how="any")


def normalize_reports(df: DataFrame) -> DataFrame:
    """The eight typed core columns, renamed; nulls and repeats kept."""
    if "imo_nr" in df.columns:
        df = df.withColumnsRenamed({"imo_nr": "imo", "date_time_utc": "ts"})
    return df.select(
        F.col("mmsi").cast("bigint").alias("mmsi"),
        F.col("imo").cast("bigint").alias("imo"),
        F.col("length").cast("bigint").alias("length"),
        F.col("ts").cast("timestamp").alias("ts"),
        *[F.col(c).cast("double").alias(c) for c in VALUE_COLUMNS],
    )


def clean_reports(df: DataFrame) -> DataFrame:
    """Keep imo > 0, sog < 40 and cog <= 360; coordinates are not checked."""
    return df.filter((F.col("imo") > 0) & (F.col("sog") < MAX_SOG) & (F.col("cog") <= MAX_COG))


def drop_stationary(df: DataFrame, min_sog: float = MIN_SOG) -> DataFrame:
    """Keep sog > min_sog, so a long stop becomes a gap between segments."""
    return df.filter(F.col("sog") > F.lit(float(min_sog)))


def fixes(reports: DataFrame, min_sog: float = MIN_SOG) -> DataFrame:
    """Raw reports (renamed) to clean moving fixes, repeats still present."""
    return drop_stationary(clean_reports(normalize_reports(drop_incomplete(reports))), min_sog)


def dedupe_fixes(df: DataFrame) -> DataFrame:
    """One fix per (imo, ts): the least by (lon, lat, sog, cog, mmsi, length).

    A plain grouped min of a struct: partial aggregation runs before the
    shuffle, and the group key (vessel, instant) cannot be hot.
    """
    best = F.min(F.struct("lon", "lat", "sog", "cog", "mmsi", "length")).alias("b")
    return (df.groupBy("imo", "ts").agg(best)
            .select("imo", "ts", "b.mmsi", "b.length", "b.lon", "b.lat", "b.sog", "b.cog"))


def _bucketed(df: DataFrame, bucket_seconds: int) -> DataFrame:
    us = F.unix_micros(F.col("ts"))
    return df.withColumn("us", us).withColumn("b", F.floor(F.col("us") / F.lit(bucket_seconds * MICROS)))


def link_fixes(fixes_df: DataFrame, gap_seconds: int = GAP_SECONDS,
               bucket_seconds: int = BUCKET_SECONDS, deduplicate: bool = False) -> DataFrame:
    """Each fix with its predecessor's time and its successor, per vessel.

    Adds ``us`` (epoch microseconds), ``b`` (bucket), ``new_seg`` (first fix of
    a segment), ``local`` (segments started so far inside this bucket; 0 means
    the segment continues from an earlier bucket) and ``nxt`` (the next fix's
    time and values, null when that fix starts a new segment).

    With ``deduplicate`` the input may repeat an instant: rows are ordered by
    (time, lon, lat, sog, cog, mmsi, length) inside the (vessel, bucket)
    partitions and only the first of each instant is kept, the same fix
    :func:`dedupe_fixes` keeps, without a shuffle of its own.
    """
    gap = gap_seconds * MICROS
    df = _bucketed(fixes_df, bucket_seconds)
    tie = ["us", *VALUE_COLUMNS, "mmsi", "length"]
    least = F.min(F.struct(*tie)).alias("first")
    per_bucket = df.groupBy("imo", "b").agg(F.max("us").alias("last_us"), least)
    first = F.struct(*[F.col(f"first.{c}").alias(c) for c in ("us", *VALUE_COLUMNS)])
    wb = Window.partitionBy("imo").orderBy("b")
    per_bucket = per_bucket.select(
        "imo", "b",
        F.lag("last_us").over(wb).alias("prev_bucket_last"),
        F.lead(first).over(wb).alias("next_bucket_first"),
    )
    df = df.join(per_bucket, ["imo", "b"])
    if deduplicate:
        order = Window.partitionBy("imo", "b").orderBy(*tie)
        df = df.withColumn("_repeat", F.coalesce(F.lag("us").over(order) == F.col("us"), F.lit(False)))
        df = df.filter(~F.col("_repeat")).drop("_repeat")
    w = Window.partitionBy("imo", "b").orderBy("us")
    prev_us = F.coalesce(F.lag("us").over(w), F.col("prev_bucket_last"))
    nxt = F.coalesce(F.lead(F.struct("us", *VALUE_COLUMNS)).over(w), F.col("next_bucket_first"))
    df = df.select(*FIX_COLUMNS, "us", "b", prev_us.alias("prev_us"), nxt.alias("nxt"))
    new_seg = F.col("prev_us").isNull() | ((F.col("us") - F.col("prev_us")) > F.lit(gap))
    df = df.withColumn("new_seg", new_seg)
    running = Window.partitionBy("imo", "b").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("local", F.sum(F.col("new_seg").cast("int")).over(running))
    next_same = F.col("nxt").isNotNull() & ((F.col("nxt.us") - F.col("us")) <= F.lit(gap))
    return df.withColumn("nxt", F.when(next_same, F.col("nxt")))


def segment_pieces(linked: DataFrame) -> DataFrame:
    """Per (imo, b, local) piece: its global segment number and segment totals.

    All inputs here are small summaries (one row per piece of a segment inside
    a bucket); the only wide data touched is the grouped count over fixes.
    """
    pieces = linked.groupBy("imo", "b", "local").agg(
        F.count("*").alias("n"),
        F.min("us").alias("p_first_us"),
        F.max("us").alias("p_last_us"),
        F.min_by(F.struct("mmsi", "length"), F.col("us")).alias("p_first"),
    )
    wb = Window.partitionBy("imo").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = pieces.groupBy("imo", "b").agg(F.max("local").alias("n_new"))
    per_bucket = per_bucket.withColumn("cum_new", F.sum("n_new").over(wb))
    pieces = pieces.join(per_bucket, ["imo", "b"])
    seg = (F.col("cum_new") - F.col("n_new") + F.col("local") - 1).cast("int")
    pieces = pieces.withColumn("seg", seg)
    totals = pieces.groupBy("imo", "seg").agg(
        F.sum("n").alias("n_fixes"),
        F.min("p_first_us").alias("t0_us"),
        F.max("p_last_us").alias("t1_us"),
        F.min_by(F.col("p_first"), F.col("p_first_us")).alias("first"),
    )
    return pieces.select("imo", "b", "local", "seg").join(totals, ["imo", "seg"])


def segmented_fixes(deduped: DataFrame, gap_seconds: int = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS, deduplicate: bool = False) -> DataFrame:
    """Deduplicated fixes with seg, n_fixes, segment start t0_us and successor.

    The linked fixes feed both the piece summary and the final join, so they
    are checkpointed once rather than recomputed (and re-shuffled) per branch.
    """
    linked = cut_lineage(link_fixes(deduped, gap_seconds, bucket_seconds, deduplicate))
    pieces = segment_pieces(linked)
    return linked.join(pieces, ["imo", "b", "local"])


def segment_tracks(deduped: DataFrame, gap_seconds: int = GAP_SECONDS,
                   bucket_seconds: int = BUCKET_SECONDS, deduplicate: bool = False) -> DataFrame:
    """Segments 0, 1, ... per vessel in time order, cut at gaps over gap_seconds."""
    seg = segmented_fixes(deduped, gap_seconds, bucket_seconds, deduplicate)
    return seg.select("imo", "ts", "seg", "n_fixes", "mmsi", "length", *VALUE_COLUMNS)


def drop_short_segments(segmented: DataFrame, min_fixes: int = MIN_FIXES) -> DataFrame:
    """Rows of segments with more than min_fixes fixes; seg is not renumbered."""
    return segmented.filter(F.col("n_fixes") > F.lit(min_fixes))


def segment_spans(segmented: DataFrame) -> DataFrame:
    """One row per segment: imo, seg, first and last fix time (microseconds)."""
    return segmented.groupBy("imo", "seg").agg(
        F.min(F.unix_micros("ts")).alias("t0_us"), F.max(F.unix_micros("ts")).alias("t1_us"))


def time_grid(spans: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Instants t0 + k*step for k = 0, 1, ... while <= t1, per segment."""
    step = step_seconds * MICROS
    last = F.floor((F.col("t1_us") - F.col("t0_us")) / F.lit(step)).cast("int")
    df = spans.select("imo", "seg", "t0_us", F.explode(F.sequence(F.lit(0), last)).alias("step"))
    ts = F.timestamp_micros(F.col("t0_us") + F.col("step").cast("bigint") * F.lit(step))
    return df.select("imo", "seg", "step", ts.alias("ts"))


def _ceil_div(num: Column, den: int) -> Column:
    return F.floor((num + F.lit(den - 1)) / F.lit(den))


def resample_kept(kept: DataFrame, step_seconds: int = STEP_SECONDS,
                  circular_cog: bool = False) -> DataFrame:
    """Linear interpolation of kept segmented fixes onto the segment's grid.

    A fix at ``a`` followed within its segment by one at ``b`` emits the grid
    steps in [a, b); the last fix of a segment emits itself only when it lies
    on the grid.  No join or unbounded frame is needed: each fix already
    carries its successor and the segment start.
    """
    step = step_seconds * MICROS
    rel = F.col("us") - F.col("t0_us")
    k_lo = _ceil_div(rel, step)
    k_hi_pair = _ceil_div(F.col("nxt.us") - F.col("t0_us"), step) - 1
    on_grid = (rel % F.lit(step)) == 0
    k_hi = F.when(F.col("nxt").isNotNull(), k_hi_pair).when(on_grid, k_lo).otherwise(k_lo - 1)
    df = kept.withColumn("k_lo", k_lo.cast("int")).withColumn("k_hi", k_hi.cast("int"))
    df = df.filter(F.col("k_hi") >= F.col("k_lo"))
    df = df.withColumn("step", F.explode(F.sequence("k_lo", "k_hi")))
    t = F.col("t0_us") + F.col("step").cast("bigint") * F.lit(step)
    span = (F.col("nxt.us") - F.col("us")).cast("double")
    frac = F.when(F.col("nxt").isNull(), F.lit(0.0)).otherwise((t - F.col("us")).cast("double") / span)

    def interp(c: str) -> Column:
        v0 = F.col(c)
        v1 = F.coalesce(F.col(f"nxt.{c}"), v0)
        return v0 + (v1 - v0) * frac

    def interp_course() -> Column:
        v0 = F.col("cog")
        v1 = F.coalesce(F.col("nxt.cog"), v0)
        d = F.pmod(v1 - v0 + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
        return F.pmod(v0 + d * frac, F.lit(360.0))

    cog = interp_course() if circular_cog else interp("cog")
    return df.select(
        "imo", "seg", "step", F.timestamp_micros(t).alias("ts"),
        F.col("first.mmsi").alias("mmsi"), F.col("first.length").alias("length"),
        interp("lon").alias("lon"), interp("lat").alias("lat"), interp("sog").alias("sog"),
        cog.alias("cog"),
    )


def resample_tracks(deduped: DataFrame, gap_seconds: int = GAP_SECONDS, min_fixes: int = MIN_FIXES,
                    step_seconds: int = STEP_SECONDS, bucket_seconds: int = BUCKET_SECONDS,
                    circular_cog: bool = False, deduplicate: bool = False) -> DataFrame:
    """Fixes (deduplicated, or not with ``deduplicate``) to the grid points of every kept segment."""
    seg = segmented_fixes(deduped, gap_seconds, bucket_seconds, deduplicate)
    return resample_kept(drop_short_segments(seg, min_fixes), step_seconds, circular_cog)


def build_trips(grid: DataFrame, min_points: int = MIN_GRID_POINTS) -> DataFrame:
    """One row per resampled segment with more than min_points grid points.

    Endpoints, times, first mmsi/length, plain means of sog and cog, and the
    ordered grid series.  Keyed by (imo, start_time).
    """
    pts = F.sort_array(F.collect_list(F.struct("step", "ts", "lon", "lat", "sog", "cog")))
    df = grid.groupBy("imo", "seg").agg(
        F.count("*").alias("n_points"),
        F.min_by(F.struct("mmsi", "length"), "step").alias("vessel"),
        pts.alias("pts"),
    ).filter(F.col("n_points") > F.lit(min_points))

    def mean_in_step_order(c: str) -> Column:
        # Summed in grid order, so the value does not depend on partitioning or arrival order.
        return F.aggregate(F.col(f"pts.{c}"), F.lit(0.0), lambda acc, v: acc + v) / F.col("n_points")

    first = F.col("pts")[0]
    last = F.element_at(F.col("pts"), -1)
    return df.select(
        "imo",
        first["ts"].alias("start_time"),
        "vessel.mmsi", "vessel.length",
        last["ts"].alias("stop_time"),
        first["lon"].alias("start_lon"), first["lat"].alias("start_lat"),
        last["lon"].alias("stop_lon"), last["lat"].alias("stop_lat"),
        mean_in_step_order("sog").alias("avg_sog"), mean_in_step_order("cog").alias("avg_cog"),
        F.col("pts.sog").alias("sog"), F.col("pts.cog").alias("cog"), F.col("pts.ts").alias("ts"),
        F.col("pts.lon").alias("lon"), F.col("pts.lat").alias("lat"),
    )


def trips_of_fixes(segmented: DataFrame) -> DataFrame:
    """One row per segment like :func:`build_trips`, but of the fixes themselves, not of grid points."""
    return build_trips(segmented.withColumn("step", F.unix_micros("ts")), min_points=0)


def trips_from_reports(reports: DataFrame, **params) -> DataFrame:
    """Renamed raw reports to the trip table of build_trips."""
    min_sog = params.pop("min_sog", MIN_SOG)
    return build_trips(resample_tracks(fixes(reports, min_sog), deduplicate=True, **params))


def previous_row(df: DataFrame, key: str, time_col: str, cols: list[str],
                 bucket_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Adds ``prev`` (struct of ``cols`` and the time) from the row before, per key.

    A skew-safe lag: the ordered window runs per (key, time bucket), and the
    first row of a bucket takes the last row of the key's previous non-empty
    bucket from a per-bucket summary table, so no key is ever held by one task.
    """
    us = F.unix_micros(time_col)
    b = F.floor(us / F.lit(bucket_seconds * MICROS))
    tagged = df.withColumn("_us", us).withColumn("_b", b)
    row = F.struct(F.col("_us").alias("_us"), *[F.col(c) for c in cols])
    last = tagged.groupBy(key, "_b").agg(F.max_by(row, F.col("_us")).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    last = last.select(key, "_b", F.lag("_last").over(wb).alias("_before"))
    w = Window.partitionBy(key, "_b").orderBy("_us")
    out = tagged.join(last, [key, "_b"])
    prev = F.coalesce(F.lag(row).over(w), F.col("_before"))
    return out.select(*df.columns, prev.alias("prev"))
