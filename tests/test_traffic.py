from datetime import datetime, timedelta

import pytest

from tests.oracle import assert_same
from wakeline.operators import traffic as T
from wakeline.plans import traffic
from wakeline.plans import traffic_sql as S

T0 = datetime(2024, 3, 1, 12, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["unresampled_trips", "traffic_density", "close_encounters", "declared_destination_check"])
def test_traffic_reports_match_sql(spark, data_root, name, folder):
    data = f"{data_root}/{folder}"
    assert_same(getattr(traffic, name)(spark, data), data, getattr(S, f"{name.upper()}_SQL"), rel=1e-6)


def test_encounter_ends_where_a_minute_is_missing(spark):
    # Two made-up vessels side by side; the second is unseen in minute 3. A third is far away.
    rows = [(1, m, 0.0, 0.0) for m in range(6)] + [(2, m, 990.0 - m, -1.0) for m in range(6) if m != 3]
    rows += [(3, m, 5000.0, 0.0) for m in range(6)]
    found = T.close_encounters(spark.createDataFrame(rows, "imo long, minute long, x double, y double")).collect()
    assert sorted((r["imo_a"], r["imo_b"], r["minutes"], r["closest_at"].minute) for r in found) == [(1, 2, 2, 5), (1, 2, 3, 2)]


def test_typed_destination_ignores_case_blanks_and_earlier_ports(spark):
    start, stop = T0, T0 + timedelta(hours=1)
    trips = spark.createDataFrame([(i, start, stop, "NOBGO ") for i in range(1, 5)],
                                  "imo long, start_time timestamp, stop_time timestamp, stop_loc_name string")
    typed = {1: "oslo > ber gen", 2: "NO BGO", 3: "Tromso"}
    reports = spark.createDataFrame([(i, start, t) for i, t in typed.items()], "imo long, ts timestamp, destination string")
    ports = spark.createDataFrame([("NOBGO ", "Bergen"), ("NOTOS", "Tromsø")], "locode string, port_name string")
    out = {r["imo"]: (r["declared"], r["outcome"]) for r in T.declared_ports(trips, reports, ports).collect()}
    assert out == {1: ("NOBGO", "agrees"), 2: ("NOBGO", "agrees"), 3: (None, "unknown"), 4: (None, "unknown")}
