"""Traffic reports over the whole trip history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import tracks
from wakeline.operators import traffic as T
from wakeline.plans import preprocessing as pre
from wakeline.session import table_path
from wakeline.sources.ais import AIS_REQUIRED, read_ais_reports, read_port_names


def unresampled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trip per kept segment, made of the vessel's own fixes at their own times."""
    return tracks.trips_of_fixes(pre.drop_short_segments(spark, data_dir))


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much traffic runs through each square kilometre."""
    return T.traffic_density(pre.build_trips(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where two vessels under way came within a kilometre of each other."""
    return T.close_encounters(T.minute_positions(pre.drop_short_segments(spark, data_dir)))


def declared_destination_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each named trip ended at the port that its crew had typed in."""
    reports = read_ais_reports(spark, table_path(data_dir, "ais_reports"), required=(*AIS_REQUIRED, "destination"))
    ports = read_port_names(spark, table_path(data_dir, "ports"))
    return T.declared_ports(pre.named_trips(spark, data_dir), reports, ports)
