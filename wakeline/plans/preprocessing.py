"""Pre-processing jobs: raw AIS reports to a named port-to-port trip table.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame.  The whole job is
:func:`build_trip_table`; the others expose one stage each, computed over the
whole input so a user can audit or reuse it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import laea_forward
from wakeline.functions.wkt import trip_wkt, wkb_linestring, wkb_point
from wakeline.operators import ports as P
from wakeline.operators import tracks as T
from wakeline.session import cut_lineage, lasting_dir, run_dir, table_path, write_version
from wakeline.sources.ais import AIS_REQUIRED, AIS_SCHEMA, RENAMES, read_ais_csv
from wakeline.sources.ais import read_ais_reports as read_reports
from wakeline.sources.ais import read_gazetteer

TRIP_COLUMNS = ["imo", "start_time", "mmsi", "length", "stop_time", "start_lon", "start_lat",
                "stop_lon", "stop_lat", "avg_sog", "avg_cog", "sog", "cog", "ts", "lon", "lat"]
NAMED_TRIP_COLUMNS = TRIP_COLUMNS + ["start_loc", "stop_loc", "loc", "start_label", "stop_label",
                                     "start_loc_name", "stop_loc_name"]


# ---------------------------------------------------------------- stage helpers

def _reports(spark: SparkSession, data_dir: str, rename: bool = True) -> DataFrame:
    return read_reports(spark, table_path(data_dir, "ais_reports"), rename=rename)


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dedupe_fixes(T.fixes(_reports(spark, data_dir)))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trips_from_reports(_reports(spark, data_dir))


class TripStages:
    """The trip job's intermediate tables, each computed once per run.

    Trips are checkpointed because clustering reads them several times; the
    labelled endpoints are checkpointed by the clustering itself. Trips that exist
    already can be given instead of reports. Without a gazetteer, trips get no names.
    """

    def __init__(self, reports: DataFrame | None, gazetteer: DataFrame | None, eps: float = P.EPS_M,
                 min_samples: int = P.MIN_SAMPLES, min_length: int = P.MIN_LENGTH_M, trips: DataFrame | None = None):
        self.gazetteer = gazetteer
        self.trips = cut_lineage(T.trips_from_reports(reports) if trips is None else trips)
        self.endpoints = P.trip_endpoints(self.trips)
        self.labels = P.cluster_endpoints(self.endpoints, eps, min_samples)
        self.labelled = P.label_trips(self.trips, self.labels)
        self.kept = filter_kept = P.filter_vessel_length(self.labelled, min_length)
        self.centres = P.cluster_centres(filter_kept)
        self.bounds = P.coverage_bounds(filter_kept)
        if gazetteer is not None:
            self.names = P.centre_names(self.centres, gazetteer, self.bounds)
            self.named = P.name_trip_ends(filter_kept, self.names)

    def trip_table(self) -> DataFrame:
        start_loc, stop_loc, loc = trip_wkt(F.col("start_lon"), F.col("start_lat"), F.col("stop_lon"),
                                            F.col("stop_lat"), F.col("lon"), F.col("lat"))
        return self.named.select(*TRIP_COLUMNS, start_loc.alias("start_loc"), stop_loc.alias("stop_loc"),
                                 loc.alias("loc"), "start_label", "stop_label", "start_loc_name",
                                 "stop_loc_name")


def trip_stages(spark: SparkSession, data_dir: str, names: bool = True) -> TripStages:
    gaz = read_gazetteer(spark, table_path(data_dir, "ports")) if names else None
    return TripStages(_reports(spark, data_dir), gaz)


def _content(df: DataFrame) -> list[Column]:
    """Number of rows and sum of their hashes: equal for equal tables in any order."""
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")), F.lit(0)).alias("hashes")]


def check_written(back: DataFrame, written: dict) -> None:
    """Fail unless a table reads back as it was written, given what its rows were counted and hashed to."""
    found = back.agg(*_content(back)).first().asDict()
    if found != written:
        raise OSError(f"the table reads back as {found} instead of {written}")


def write_trip_table(trips: DataFrame, path: str) -> DataFrame:
    """Write the named trip table (with WKB geometry) as Parquet, read it back and compare.

    Each run adds a complete new version under ``path``; readers take the
    newest, so a rerun replaces the output without deleting anything. What is
    written is counted and hashed on the way.
    """
    out = trips.select(
        "*",
        wkb_point(F.col("start_lon"), F.col("start_lat")).alias("start_geom"),
        wkb_point(F.col("stop_lon"), F.col("stop_lat")).alias("stop_geom"),
        wkb_linestring(F.col("lon"), F.col("lat")).alias("line_geom"),
    )
    written = Observation("written")
    back = trips.sparkSession.read.parquet(write_version(out.observe(written, *_content(out)), path))
    check_written(back, written.get)
    return back


def named_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table as written and read back (the input of the training jobs)."""
    path = run_dir(spark, "trip_table")
    return write_trip_table(trip_stages(spark, data_dir).trip_table(), path)


# ---------------------------------------------------------------- queries

def read_ais_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with all declared columns, imo_nr -> imo, date_time_utc -> ts; fails if one is missing."""
    return read_reports(spark, table_path(data_dir, "ais_reports"), required=AIS_SCHEMA.names)


def normalize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.normalize_reports(_reports(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drop_incomplete(_reports(spark, data_dir, rename=False))


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.clean_reports(T.normalize_reports(T.drop_incomplete(_reports(spark, data_dir))))


def drop_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fixes(_reports(spark, data_dir))


def dedupe_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduped(spark, data_dir)


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.segment_tracks(T.fixes(_reports(spark, data_dir)), deduplicate=True)


def segment_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmented(spark, data_dir)


def drop_short_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drop_short_segments(_segmented(spark, data_dir))


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.time_grid(T.segment_spans(T.drop_short_segments(_segmented(spark, data_dir))))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.resample_tracks(T.fixes(_reports(spark, data_dir)), deduplicate=True)


def build_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trips(spark, data_dir)


def trip_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir)
    start_loc, stop_loc, loc = trip_wkt(F.col("start_lon"), F.col("start_lat"), F.col("stop_lon"),
                                        F.col("stop_lat"), F.col("lon"), F.col("lat"))
    return trips.select("imo", "start_time", start_loc.alias("start_loc"), stop_loc.alias("stop_loc"),
                        loc.alias("loc"))


def vessel_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: its trips, first start, last stop, minutes under way and mean speed."""
    trips = _trips(spark, data_dir)
    minutes = (F.unix_micros("stop_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return trips.groupBy("imo").agg(
        F.min_by("mmsi", "start_time").alias("mmsi"),
        F.count("*").alias("n_trips"),
        F.min("start_time").alias("first_start"),
        F.max("stop_time").alias("last_stop"),
        F.sum(minutes).alias("total_minutes"),
        F.avg("avg_sog").alias("mean_sog"),
    )


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reports(spark, data_dir, rename=False)
    r = r.filter(F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0))
    x, y = laea_forward(F.col("lon"), F.col("lat"))
    return r.select("mmsi", "date_time_utc", "lon", "lat", x.alias("x"), y.alias("y"))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trip_endpoints(_trips(spark, data_dir))


def cluster_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = cut_lineage(_trips(spark, data_dir))
    return P.cluster_endpoints(P.trip_endpoints(trips))


def label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = trip_stages(spark, data_dir, names=False)
    return s.labelled.select("imo", "start_time", "length", "start_label", "stop_label",
                             "start_lon", "start_lat", "stop_lon", "stop_lat")


def filter_vessel_length(spark: SparkSession, data_dir: str) -> DataFrame:
    s = trip_stages(spark, data_dir, names=False)
    return s.kept.select("imo", "start_time", "length", "start_label", "stop_label",
                         "start_lon", "start_lat", "stop_lon", "stop_lat")


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stages(spark, data_dir, names=False).centres


def coverage_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stages(spark, data_dir, names=False).bounds


def read_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gazetteer(spark, table_path(data_dir, "ports"))


def nearest_port(spark: SparkSession, data_dir: str) -> DataFrame:
    s = trip_stages(spark, data_dir)
    return P.nearest_port(s.centres, s.gazetteer)


def exit_side(spark: SparkSession, data_dir: str) -> DataFrame:
    s = trip_stages(spark, data_dir)
    matched = P.nearest_port(s.centres, s.gazetteer)
    unmatched = s.centres.join(matched.select("role", "label"), ["role", "label"], "left_anti")
    return P.exit_side(unmatched, s.bounds)


def name_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    s = trip_stages(spark, data_dir)
    return s.named.select("imo", "start_time", "start_label", "stop_label", "start_loc_name", "stop_loc_name")


def build_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: reports and gazetteer to the written named-trip table.

    Runs over the same folder share one output table, and readers see that of the last.
    """
    path = lasting_dir(spark, f"trips-{hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]}")
    return write_trip_table(trip_stages(spark, data_dir).trip_table(), path).select(*NAMED_TRIP_COLUMNS)


def trips_from_csv_folder(spark: SparkSession, folder: str, gazetteer: DataFrame) -> DataFrame:
    """The whole job from a folder of report CSV files, whose columns may differ."""
    reports = read_ais_csv(spark, folder, complete=True).select(*[RENAMES.get(c, c) for c in AIS_REQUIRED])
    trips = TripStages(reports, gazetteer).trip_table()
    return write_trip_table(trips, run_dir(spark, "trip_table")).select(*NAMED_TRIP_COLUMNS)


def write_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    back = named_trips(spark, data_dir)
    return back.select("imo", "start_time", "start_loc_name", "stop_loc_name",
                       "start_geom", "stop_geom", "line_geom")


def od_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, vessels, mean duration and mean speed per origin-destination pair."""
    trips = named_trips(spark, data_dir)
    minutes = (F.unix_micros("stop_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return trips.groupBy("start_loc_name", "stop_loc_name").agg(
        F.count("*").alias("n_trips"),
        F.countDistinct("imo").alias("n_vessels"),
        F.avg(minutes).alias("mean_minutes"),
        F.avg("avg_sog").alias("mean_sog"),
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (or segments, or trips) in and out of every cleaning and trip stage.

    All counts come from one pass per stage table; the stage tables are the
    job's own, so the report audits exactly what the trip job does.
    """
    reports = _reports(spark, data_dir)
    complete = T.drop_incomplete(reports)
    clean = T.clean_reports(T.normalize_reports(complete))
    moving = T.drop_stationary(clean)
    deduped = cut_lineage(T.dedupe_fixes(moving))
    seg = cut_lineage(T.segment_tracks(deduped))
    kept = T.drop_short_segments(seg)
    stages = TripStages(reports, None)

    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("c"))

    def n_segments(df: DataFrame) -> DataFrame:
        return df.select("imo", "seg").distinct().agg(F.count("*").alias("c"))

    parts = [
        ("incomplete", n(reports), n(complete)),
        ("implausible", n(complete), n(clean)),
        ("stationary", n(clean), n(moving)),
        ("duplicate_instant", n(moving), n(deduped)),
        ("short_segment", n(seg), n(kept)),
        ("few_points", n_segments(kept), n(stages.trips)),
        ("noise", n(stages.trips), n(stages.labelled)),
        ("short_vessel", n(stages.labelled), n(stages.kept)),
    ]
    rows = [a.select(F.lit(name).alias("stage"), F.col("c").alias("rows_in"))
            .crossJoin(b.select(F.col("c").alias("rows_out"))) for name, a, b in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def port_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time vessels spend at a port between arriving and leaving again.

    For consecutive named trips of a vessel where the first ends at the port
    the second starts from, the stay is the gap between them.  One row per
    (port, imo): stays, mean and longest stay in minutes.
    """
    trips = named_trips(spark, data_dir).select("imo", "start_time", "stop_time", "start_loc_name",
                                                "stop_loc_name")
    linked = T.previous_row(trips, "imo", "start_time", ["stop_time", "stop_loc_name"])
    stays = linked.filter(F.col("prev").isNotNull() & (F.col("prev.stop_loc_name") == F.col("start_loc_name")))
    minutes = (F.unix_micros("start_time") - F.unix_micros("prev.stop_time")) / F.lit(60_000_000.0)
    return stays.groupBy(F.col("start_loc_name").alias("port"), "imo").agg(
        F.count("*").alias("n_stays"), F.avg(minutes).alias("mean_stay_minutes"),
        F.max(minutes).alias("max_stay_minutes"))
