import json

from pyspark.sql import functions as F

from wakeline.sources.requests import parse_requests

TRACK11 = [[4340000.0 + 10 * i, 4040000.0 + 5 * i] for i in range(11)]
WIN10 = [[4340000.0 + 10 * i, 4040000.0 + 5 * i] for i in range(10)]


def _df(spark, bodies):
    # Request bodies are made up for the test.
    rows = [(i, ep, b if isinstance(b, str) else json.dumps(b)) for i, (ep, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, endpoint string, body string")


def test_route_statuses(spark):
    good = {"trajectory_data": TRACK11, "origin": "XNHAV", "destination": "XNBRK", "horizon": 50, "EPSG": 3035}
    bodies = [
        ("route_prediction", good),
        ("route_prediction", json.dumps(good)[:-20]),
        ("route_prediction", {k: v for k, v in good.items() if k != "origin"}),
        ("route_prediction", dict(good, trajectory_data=TRACK11[:10])),
        ("route_prediction", dict(good, EPSG=25832)),
        ("route_prediction", dict(good, horizon=-1)),
        ("route_prediction", dict(good, horizon=2.5)),
        ("route_prediction", dict(good, trajectory_data=TRACK11[:10] + [[1.0, "x"]])),
        ("route_prediction", dict(good, EPSG=25832, horizon=-1)),
    ]
    out = {r["request_id"]: r for r in parse_requests(_df(spark, bodies)).collect()}
    assert [out[i]["status"] for i in range(9)] == ["ok", "bad_json", "missing_field", "bad_shape", "bad_epsg",
                                                    "bad_horizon", "bad_horizon", "bad_shape", "bad_epsg"]
    assert out[0]["horizon"] == 50 and out[0]["epsg"] == 3035 and len(out[0]["track"]) == 11
    assert out[1]["track"] is None and out[1]["track_no"] == 0


def test_numbers_posted_as_text_are_rejected_and_posted_values_kept(spark):
    good = {"trajectory_data": TRACK11, "origin": "XNHAV", "destination": "XNBRK", "horizon": 50, "EPSG": 3035}
    window = {"trajectory_data": [WIN10], "origin": ["A"], "destination": ["B"], "length": [[50]], "horizon": 5, "EPSG": 4326}
    text = [[str(x), str(y)] for x, y in TRACK11]
    bodies = [
        ("route_prediction", dict(good, trajectory_data=text)),
        ("route_prediction", dict(good, horizon="50")),
        ("route_prediction", dict(good, horizon=True)),
        ("route_prediction", dict(good, EPSG=25832)),
        ("route_prediction", dict(good, horizon=-1)),
        ("route_prediction", dict(good, trajectory_data=[[1, 2.5]] * 10 + [[1e3, 4]], horizon=50.0)),
        ("trajectory_prediction", dict(window, trajectory_data=[text[:10]])),
        ("trajectory_prediction", dict(window, horizon="5")),
        ("trajectory_prediction", window),
    ]
    rows = parse_requests(_df(spark, bodies)).orderBy("request_id").collect()
    assert [(r["status"], r["epsg"], r["horizon"]) for r in rows] == [
        ("bad_shape", 3035, 50), ("bad_horizon", 3035, None), ("bad_horizon", 3035, None), ("bad_epsg", 25832, 50),
        ("bad_horizon", 3035, -1), ("ok", 3035, 50), ("bad_shape", 4326, 5), ("bad_horizon", 4326, None), ("ok", 4326, 5)]


def test_stored_library_keeps_every_destination_as_it_is(spark, tmp_path):
    from wakeline.sources.library import read_route_library
    names = ["", "007", "xnstv", "XNSTV", "a/b=c", None]
    track = [[1.0, 2.0]] * 50
    rows = [(i, name, track[:11], track) for i, name in enumerate(names)]
    source = str(tmp_path / "library")
    spark.createDataFrame(rows, "lib_id long, destination string, src array<array<double>>, trg array<array<double>>").write.parquet(source)
    stored = read_route_library(spark, source, str(tmp_path / "stored"), str(tmp_path / "rejects"))
    assert {r["lib_id"]: r["destination"] for r in stored.collect()} == dict(enumerate(names[:5]))


def test_model_tables_report_wrong_shapes(spark, tmp_path):
    from wakeline.plans.serving import model_tables
    rows = [("forecaster", "b2", [2], [0.0, 1.0], None), ("forecaster", "w2", [2, 2], [0.0, 1.0], None),
            ("forecaster", "vocab_origin", [2], [0.0, 1.0], ["A"])]
    spark.createDataFrame(rows, "model string, tensor string, shape array<int>, vals array<double>, labels array<string>") \
        .write.parquet(str(tmp_path / "model_params.parquet"))
    assert {r["tensor"]: r["ok"] for r in model_tables(spark, str(tmp_path)).collect()} == {"b2": True, "w2": False, "vocab_origin": False}


def test_window_requests_one_row_per_track(spark):
    body = {"trajectory_data": [WIN10, WIN10, WIN10], "origin": ["A", "B", "C"], "destination": ["D", "E", " f"],
            "length": [[50.0], [60.0], [70.0]], "horizon": 5, "EPSG": 3035}
    bad = dict(body, origin=["A", "B"])
    anomaly = {k: v for k, v in body.items() if k not in ("length", "horizon")}
    rows = parse_requests(_df(spark, [("trajectory_prediction", body), ("trajectory_prediction", bad),
                                      ("anomaly_detection", anomaly)])).orderBy("request_id", "track_no").collect()
    first = [r for r in rows if r["request_id"] == 0]
    assert [r["track_no"] for r in first] == [0, 1, 2]
    assert [r["length"] for r in first] == [50.0, 60.0, 70.0]
    assert first[2]["destination"] == " f" and all(r["status"] == "ok" for r in first)
    assert {r["status"] for r in rows if r["request_id"] == 1} == {"bad_shape"}
    third = [r for r in rows if r["request_id"] == 2]
    assert len(third) == 3 and all(r["status"] == "ok" and r["horizon"] is None for r in third)


def test_every_table_row_is_accounted_for(spark, sf001):
    from wakeline.plans import serving
    parsed = serving.read_requests(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/service_requests.parquet")
    assert parsed.select("request_id").distinct().count() == raw.count()
    assert parsed.groupBy("request_id", "track_no").count().filter(F.col("count") > 1).count() == 0


def test_report_csv_folder_combines_by_column_name(spark, tmp_path):
    from wakeline.sources.ais import read_ais_csv
    # Two made-up report files with columns in different orders; one has an extra column.
    (tmp_path / "a.csv").write_text(
        "mmsi;imo_nr;length;date_time_utc;lon;lat;sog;cog\n"
        "257000001;9000001;80;2024-03-01 10:00:00;10.5;59.4;8.5;90.0\n"
        "257000001;\\N;80;2024-03-01 10:01:00;10.6;59.4;NA;91.0\n")
    (tmp_path / "b.csv").write_text(
        "lat;lon;mmsi;imo_nr;length;date_time_utc;sog;cog;nav_status\n"
        "59.5;10.7;257000002;9000002;45.0;2024-03-01 11:00:00;7.0;180.0;0\n")
    (tmp_path / "notes.txt").write_text("not a report\n")
    rows = {(r["mmsi"], str(r["ts"])): r for r in read_ais_csv(spark, str(tmp_path)).collect()}
    assert len(rows) == 3
    b = rows[(257000002, "2024-03-01 11:00:00")]
    assert (b["lon"], b["lat"], b["length"], b["nav_status"]) == (10.7, 59.5, 45, 0)
    a2 = rows[(257000001, "2024-03-01 10:01:00")]
    assert a2["imo"] is None and a2["sog"] is None and a2["cog"] == 91.0


def test_reports_without_optional_columns_lose_no_trip(spark, sf0001, tmp_path):
    import pytest

    from wakeline.operators.tracks import drop_incomplete
    from wakeline.plans.preprocessing import read_ais_reports as read_all
    from wakeline.sources.ais import AIS_REQUIRED, read_ais_csv, read_ais_reports
    core = spark.read.parquet(f"{sf0001}/ais_reports.parquet").select(*AIS_REQUIRED)
    core.write.parquet(str(tmp_path / "ais_reports.parquet"))
    core.write.option("header", True).option("sep", ";").option("nullValue", "\\N").csv(str(tmp_path / "csv"))
    complete = core.dropna().count()
    assert complete > 0
    assert drop_incomplete(read_ais_reports(spark, str(tmp_path / "ais_reports.parquet"))).count() == complete
    assert drop_incomplete(read_ais_csv(spark, str(tmp_path / "csv"))).count() == complete
    with pytest.raises(ValueError, match="callsign"):
        read_all(spark, str(tmp_path))


def test_gazetteer_csv_by_header(spark, tmp_path):
    from wakeline.sources.ais import read_gazetteer
    # A made-up gazetteer in the plain CSV layout (no port_name column).
    (tmp_path / "ports.csv").write_text("locode,lon,lat\nZZAAA,10.303,59.551\nZZBBB,,59.1\nZZCCC,10.0,52.0\n")
    rows = {r["locode"]: r for r in read_gazetteer(spark, str(tmp_path / "ports.csv"), fmt="csv").collect()}
    assert set(rows) == {"ZZAAA", "ZZCCC"}
    assert (rows["ZZCCC"]["x"], rows["ZZCCC"]["y"]) == (4321000.0, 3210000.0)
