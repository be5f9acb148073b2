"""The streamed route library against the one built from all reports at once. All reports are made up for the test."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from wakeline.plans.datasets import library_entries
from wakeline.plans.preprocessing import TripStages
from wakeline.session import run_dir
from wakeline.streaming import route_library as SL
from wakeline.streaming import trips as ST

SCHEMA = ("mmsi long, imo_nr long, length long, date_time_utc timestamp, lon double, lat double, sog double, cog double, "
          "received_utc timestamp, batch int")
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def voyages():
    """Reports of 16 ships that go to and fro between two places in 70 minutes, and the batch in which each arrives."""
    rows = []
    for ship in range(16):
        for voyage in range(4):
            left = START + timedelta(hours=3 * voyage, minutes=ship)
            for k in range(15):
                at = left + timedelta(minutes=5 * k)
                share = k / 14 if voyage % 2 == 0 else 1 - k / 14
                batch = 0 if ship < 11 and voyage < 2 else 1
                if ship < 5 and voyage == 1 and k == 7:
                    batch = 2  # joins two pieces, late
                if ship == 6 and voyage == 1 and k > 11:
                    batch = 2  # the end of a trip arrives late
                rows.append((ship, 9_000_000 + ship, 90, at, 10.3 + 0.2 * share + ship * 1e-5, 59.3, 12.0, 90.0, at, batch))
    return rows


def test_library_follows_late_reports_and_a_restart(spark):
    base = run_dir(spark, "library-test")
    reports = spark.createDataFrame(voyages(), SCHEMA)
    gazetteer = spark.createDataFrame([("XNAAA", 0.0, 0.0)], "locode string, x double, y double")
    sizes = []
    for batches in ([0], [1], [2, 0]):  # each run starts anew, and the last brings repeats too
        for batch in batches:
            reports.filter(F.col("batch") == batch).drop("batch").coalesce(1).write.mode("append").parquet(f"{base}/landing")
        found = SL.run_until_caught_up(spark, f"{base}/landing", base, gazetteer)
        sizes.append(found.count())
    stages = TripStages(reports.drop("batch").withColumnsRenamed({"imo_nr": "imo", "date_time_utc": "ts"}), gazetteer)
    want = library_entries(stages.named)
    assert sizes[-1] == want.count() == 16 * 4 * 11 and sizes[0] < sizes[1] < sizes[2]
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    # A stop after the trips were complete, but not the library: the next run makes up for it.
    assert ST.latest_batch(spark, f"{base}/state") is not None
    SL.refresh(spark, f"{base}/state", f"{base}/second", gazetteer)
    assert SL.current_library(spark, f"{base}/second").count() == want.count()
