"""Trips built continuously from a stream of position reports, late ones included.

Each micro-batch (``foreachBatch``):

1. cleans its reports into fixes and stores them under the batch id, split by
   vessel bucket and day, so a span of one vessel can be read back alone;
2. finds, per vessel it touched, the span to rebuild: its new fixes plus every
   stored segment that overlaps them or lies within the segment gap of them
   (a new fix can only extend or merge segments, never split one);
3. rebuilds the segments and trips inside those spans and writes the segment
   index and the trips of the touched vessel buckets anew: previous rows outside
   the spans, plus the rebuilt ones, so a trip is revised, never duplicated.

A batch reads and writes only the vessel buckets that it touches. A manifest, one
small table per batch, says which batch holds each bucket; the newest complete one
counts. A batch replayed after a stop is skipped if its manifest is complete and
starts anew otherwise: no loss, no duplicates.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators import tracks as T
from wakeline.session import complete_versions, cut_lineage, write_version
from wakeline.sources.ais import AIS_REQUIRED, AIS_SCHEMA, RENAMES, present_columns

VESSEL_BUCKETS = 64
STREAM_TRIP_COLUMNS = ["imo", "start_time", "mmsi", "length", "stop_time", "avg_sog", "avg_cog",
                       "sog", "cog", "ts"]


def _bucket() -> F.Column:
    return F.pmod(F.col("imo"), F.lit(VESSEL_BUCKETS)).cast("int")


def latest_batch(spark: SparkSession, state_dir: str) -> str | None:
    """Name of the last batch whose trips are complete."""
    names = complete_versions(spark, f"{state_dir}/manifest")
    return names[-1][2:] if names else None


def _manifest(spark: SparkSession, state_dir: str) -> dict[tuple[str, int], str]:
    """Which batch holds each table's rows of each vessel bucket."""
    batch = latest_batch(spark, state_dir)
    rows = [] if batch is None else spark.read.parquet(f"{state_dir}/manifest/v={batch}").collect()
    return {(r["table"], r["imo_bucket"]): r["batch"] for r in rows}


def _read_buckets(spark: SparkSession, state_dir: str, table: str, buckets: list[int] | None = None) -> DataFrame | None:
    """Current rows of a table, of all vessel buckets or of some; None without any."""
    paths = [f"{state_dir}/{table}/batch={batch}/imo_bucket={b}" for (name, b), batch in _manifest(spark, state_dir).items()
             if name == table and (buckets is None or b in buckets)]
    return spark.read.parquet(*paths) if paths else None


def _write_buckets(tables: dict[str, DataFrame], state_dir: str, buckets: list[int], tag: str) -> None:
    """Replace the rows of some vessel buckets; the new manifest makes all tables change at once."""
    kept = {at: batch for at, batch in _manifest(next(iter(tables.values())).sparkSession, state_dir).items() if at[1] not in buckets}
    for name, df in tables.items():
        folder = f"{state_dir}/{name}/batch={tag}"
        rows = df.withColumn("imo_bucket", _bucket())
        rows.write.partitionBy("imo_bucket").parquet(folder)
        filled = df.sparkSession.read.schema(rows.schema).parquet(folder).select("imo_bucket").distinct().collect()
        kept |= {(name, r["imo_bucket"]): tag for r in filled}
    manifest = df.sparkSession.createDataFrame([(*at, batch) for at, batch in sorted(kept.items())], "table string, imo_bucket int, batch string")
    write_version(manifest.coalesce(1), f"{state_dir}/manifest", tag=tag)


def current_trips(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The streamed trip table as of the last complete batch, or None before the first trip."""
    return _read_buckets(spark, state_dir, "trips")


def _batch_done(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    prefix = f"v={batch_id:012d}-"
    return any(n.startswith(prefix) for n in complete_versions(spark, f"{state_dir}/manifest"))


def _rebuild_spans(new: DataFrame, index: DataFrame | None) -> DataFrame:
    """(imo, lo_us, hi_us) per touched vessel: the span whose segments must be rebuilt."""
    gap = T.GAP_SECONDS * T.MICROS
    touched = new.groupBy("imo").agg(F.min(F.unix_micros("ts")).alias("t_min"),
                                     F.max(F.unix_micros("ts")).alias("t_max"))
    if index is None:
        return touched.select("imo", F.col("t_min").alias("lo_us"), F.col("t_max").alias("hi_us"))
    near = touched.join(index, "imo").filter(
        (F.col("seg_end_us") >= F.col("t_min") - gap) & (F.col("seg_start_us") <= F.col("t_max") + gap))
    reach = near.groupBy("imo").agg(F.min("seg_start_us").alias("s_lo"), F.max("seg_end_us").alias("s_hi"))
    spans = touched.join(reach, "imo", "left")
    return spans.select("imo", F.least("t_min", F.coalesce("s_lo", "t_min")).alias("lo_us"),
                        F.greatest("t_max", F.coalesce("s_hi", "t_max")).alias("hi_us"))


def _outside(df: DataFrame, spans: DataFrame, start_col: str) -> DataFrame:
    """Rows whose start lies outside their vessel's rebuild span."""
    inside = df.join(spans, "imo").filter(F.unix_micros(start_col).between(F.col("lo_us"), F.col("hi_us")))
    return df.join(inside.select("imo", start_col), ["imo", start_col], "left_anti")


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    if _batch_done(spark, state_dir, batch_id):
        # Replayed after a stop that came between our commit and the stream's own.
        return
    tag = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    new = (T.fixes(batch.withColumnsRenamed(RENAMES)).withColumn("imo_bucket", _bucket())
           .withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))))
    # A fresh folder per attempt: fixes left by an attempt that stopped early are
    # exact repeats of this attempt's, and deduplication collapses them.
    new.write.partitionBy("imo_bucket", "day").parquet(f"{state_dir}/fixes/attempt={tag}")
    if not new.limit(1).count():
        return
    buckets = [r["imo_bucket"] for r in new.select("imo_bucket").distinct().collect()]
    index = _read_buckets(spark, state_dir, "segments", buckets)
    prev = _read_buckets(spark, state_dir, "trips", buckets)
    spans = cut_lineage(_rebuild_spans(new, index))
    bounds = spans.agg(F.min("lo_us").alias("lo"), F.max("hi_us").alias("hi")).collect()[0]
    lo_day = datetime.fromtimestamp(bounds["lo"] / 1e6, tz=timezone.utc).date()
    hi_day = datetime.fromtimestamp(bounds["hi"] / 1e6, tz=timezone.utc).date()
    store = spark.read.option("basePath", f"{state_dir}/fixes").parquet(f"{state_dir}/fixes")
    store = store.filter(F.col("imo_bucket").isin(buckets) & F.col("day").between(lo_day, hi_day))
    store = store.drop("attempt")
    store = (store.join(spans, "imo").filter(F.unix_micros("ts").between(F.col("lo_us"), F.col("hi_us")))
             .select(*T.FIX_COLUMNS))
    deduped = cut_lineage(T.dedupe_fixes(store))
    segmented = cut_lineage(T.segment_tracks(deduped))
    rebuilt_index = segmented.groupBy("imo", "seg").agg(
        F.min(F.unix_micros("ts")).alias("seg_start_us"), F.max(F.unix_micros("ts")).alias("seg_end_us")
    ).select("imo", "seg_start_us", "seg_end_us")
    rebuilt = T.build_trips(T.resample_tracks(deduped)).withColumn("path_hash", F.xxhash64("lon", "lat"))
    if index is not None:
        kept = index.join(spans, "imo", "left").filter(
            F.col("lo_us").isNull() | ~F.col("seg_start_us").between(F.col("lo_us"), F.col("hi_us")))
        rebuilt_index = kept.select(*rebuilt_index.columns).unionByName(rebuilt_index)
    if prev is not None:
        rebuilt = _outside(prev, spans, "start_time").unionByName(rebuilt.select(*prev.columns))
    _write_buckets({"segments": rebuilt_index, "trips": rebuilt}, state_dir, buckets, tag)


def start_trip_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, available_now: bool = True,
                      after_batch: Callable[[SparkSession], None] | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has arrived, then stops.

    The folder must hold a first file, as its columns are those that a complete
    report has. ``after_batch`` runs when a batch's trips are in place, and again
    if the stream stopped before it ended.
    """
    nested = {"recursiveFileLookup": "true"}
    schema = present_columns(spark, source_dir, AIS_SCHEMA, AIS_REQUIRED, **nested)
    reports = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).options(**nested).parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, state_dir)
        if after_batch is not None:
            after_batch(batch.sparkSession)

    writer = reports.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def wait_for(query: StreamingQuery) -> None:
    """Wait until a stream has stopped; raises what stopped it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def run_until_caught_up(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    wait_for(start_trip_stream(spark, source_dir, state_dir, checkpoint_dir, files_per_batch, True))
    trips = current_trips(spark, state_dir)
    if trips is None:
        raise RuntimeError("the stream has not produced a trip table yet")
    return trips.select(*STREAM_TRIP_COLUMNS)


def state_paths(base: str) -> tuple[str, str]:
    return os.path.join(base, "state"), os.path.join(base, "checkpoint")
