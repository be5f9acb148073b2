"""The analogue route library, kept up to date with the streamed trip table.

A trip's library entries depend on its path and on the name of the place where
it ends, and new trips can change the names of old ones: ports are clusters of
all trips' ends. After every batch the names are found again from the ends alone,
and compared with an index of the trips in the library. Only trips that are new or
changed are cut into entries again.

Entries are only ever added, in a folder per batch and destination. The index names
the batch that holds each trip's entries, so those of revised, renamed or vanished
trips are out as soon as a new index is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans.datasets import KEY, library_entries
from wakeline.plans.preprocessing import TripStages
from wakeline.session import complete_versions, cut_lineage, write_version
from wakeline.sources.library import FOLDER_KEY, by_destination
from wakeline.streaming import trips as ST

ENTRY_SCHEMA = ("imo long, start_time timestamp, start_step int, destination string, src array<array<double>>, "
                f"trg array<array<double>>, batch string, `{FOLDER_KEY}` string")
TRIP = ["imo", "start_time", "path_hash", "destination"]


def _latest_index(spark: SparkSession, library_dir: str) -> str | None:
    names = complete_versions(spark, f"{library_dir}/index")
    return names[-1][2:] if names else None


def refresh(spark: SparkSession, state_dir: str, library_dir: str, gazetteer: DataFrame) -> None:
    """Bring the library to the state of the last complete batch of trips."""
    tag, done = ST.latest_batch(spark, state_dir), _latest_index(spark, library_dir)
    trips = ST.current_trips(spark, state_dir)
    if tag == done or trips is None:
        return
    ends = trips.select("imo", "start_time", "length", "start_lon", "start_lat", "stop_lon", "stop_lat", "path_hash")
    named = cut_lineage(TripStages(None, gazetteer, trips=ends).named
                        .select("imo", "start_time", "path_hash", F.col("stop_loc_name").alias("destination")))
    if done is None:
        changed, index = named, named.withColumn("batch", F.lit(tag))
    else:
        old = spark.read.parquet(f"{library_dir}/index/v={done}")
        changed = cut_lineage(named.join(old, TRIP, "left_anti"))
        index = old.join(named, TRIP, "left_semi").unionByName(changed.withColumn("batch", F.lit(tag)))
    entries = library_entries(trips.join(changed.withColumnRenamed("destination", "stop_loc_name"), ["imo", "start_time", "path_hash"]))
    by_destination(entries).write.partitionBy(FOLDER_KEY).parquet(f"{library_dir}/entries/batch={tag}")
    write_version(index, f"{library_dir}/index", tag=tag)


def current_library(spark: SparkSession, library_dir: str) -> DataFrame:
    """The library's entries as of its newest complete index."""
    done = _latest_index(spark, library_dir)
    if done is None:
        return spark.createDataFrame([], ENTRY_SCHEMA).drop("batch", FOLDER_KEY)
    index = spark.read.parquet(f"{library_dir}/index/v={done}").select("imo", "start_time", "batch")
    entries = spark.read.schema(ENTRY_SCHEMA).option("basePath", f"{library_dir}/entries").parquet(f"{library_dir}/entries")
    return entries.join(index, ["imo", "start_time", "batch"], "left_semi").select(*KEY, "destination", "src", "trg")


def run_until_caught_up(spark: SparkSession, source_dir: str, base: str, gazetteer: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Process all reports that have arrived under ``source_dir``; state and library are kept under ``base``."""
    state, checkpoint = ST.state_paths(base)
    library = f"{base}/library"
    ST.wait_for(ST.start_trip_stream(spark, source_dir, state, checkpoint, files_per_batch,
                                     after_batch=lambda session: refresh(session, state, library, gazetteer)))
    return current_library(spark, library)
