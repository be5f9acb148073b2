"""The written trip table: replaced by every run, and checked as it is read back."""

import pytest
from pyspark.sql import functions as F

from wakeline.plans import preprocessing as pre
from wakeline.session import complete_versions, lasting_dir, read_latest, run_dir

ROW = "imo long, start_lon double, start_lat double, stop_lon double, stop_lat double, lon array<double>, lat array<double>"


def test_readers_see_the_last_run(spark):
    path = run_dir(spark, "trips-test")
    trips = spark.createDataFrame([(i, 10.0, 59.0, 10.1, 59.1, [10.0, 10.1], [59.0, 59.1]) for i in range(40)], ROW)
    assert pre.write_trip_table(trips, path).count() == 40
    assert pre.write_trip_table(trips.filter("imo < 7"), path).count() == 7
    assert read_latest(spark, path).count() == 7 and len(complete_versions(spark, path)) == 2
    assert pre.write_trip_table(trips.limit(0), path).count() == 0


def test_a_damaged_table_fails(spark):
    rows = spark.range(10).withColumn("text", F.col("id").cast("string"))
    good = rows.agg(*pre._content(rows)).first().asDict()
    pre.check_written(rows.orderBy(F.desc("id")), good)
    for damaged in (rows.filter("id > 0"), rows.withColumn("text", F.lit("x")), rows.union(rows.limit(1))):
        with pytest.raises(OSError):
            pre.check_written(damaged, good)


def test_lasting_folder_is_the_same_in_every_session(spark):
    assert lasting_dir(spark, "a") == lasting_dir(spark, "a") != lasting_dir(spark, "b")
