"""Posted service requests: JSON bodies to one validated row per track.

Bodies are parsed once into Spark's VARIANT type and read with typed
``try_variant_get`` under a declared schema per service, so a malformed body
or a field of the wrong type becomes a status, never a failed job.  Checks
run in a fixed order and the first failing one names the status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import SUPPORTED_EPSG
from wakeline.session import write_version

ROUTE = "route_prediction"
FORECAST = "trajectory_prediction"
ANOMALY = "anomaly_detection"

ROUTE_POINTS = 11
MAX_INT = 2 ** 31 - 1
WINDOW_POINTS = 10

# Declared body schema: field -> Spark type, per service.
BODY_SCHEMA = {
    ROUTE: {"trajectory_data": "array<array<double>>", "origin": "string", "destination": "string",
            "horizon": "double", "EPSG": "double"},
    FORECAST: {"trajectory_data": "array<array<array<double>>>", "origin": "array<string>",
               "destination": "array<string>", "length": "array<array<double>>", "horizon": "double",
               "EPSG": "double"},
    ANOMALY: {"trajectory_data": "array<array<array<double>>>", "origin": "array<string>",
              "destination": "array<string>", "EPSG": "double"},
}

REQUEST_COLUMNS = ["request_id", "track_no", "endpoint", "epsg", "origin", "destination", "horizon",
                   "length", "track", "status"]


def _present(v: Column, field: str) -> Column:
    raw = F.expr(f"variant_get(v, '$.{field}')")
    return raw.isNotNull() & ~F.expr(f"is_variant_null(variant_get(v, '$.{field}'))")


def _typed(field: str, dtype: str) -> Column:
    return F.expr(f"try_variant_get(v, '$.{field}', '{dtype}')")


def _numbers(field: str) -> Column:
    """Whether a posted value holds only JSON numbers; text and booleans would cast to them."""
    return ~F.expr(f"schema_of_variant(variant_get(v, '$.{field}'))").rlike("STRING|BOOLEAN|VARIANT|OBJECT")


def _whole(value: Column) -> Column:
    """A posted number as an integer, null where it isn't one."""
    return F.when((value == F.rint(value)) & (F.abs(value) <= MAX_INT), value.cast("int"))


def _good_points(track: Column, n_points: int) -> Column:
    return (F.size(track) == n_points) & F.forall(
        track, lambda p: (F.size(p) == 2) & F.try_element_at(p, F.lit(1)).isNotNull()
        & F.try_element_at(p, F.lit(2)).isNotNull())


def _status(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit("ok")
    for name, failed in reversed(checks):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per (request_id, track_no) with its status; see REQUEST_COLUMNS."""
    df = requests.select("request_id", "endpoint", F.expr("try_parse_json(body)").alias("v"))
    parts = [_route_rows(df.filter(F.col("endpoint") == ROUTE)),
             _window_rows(df.filter(F.col("endpoint") == FORECAST), FORECAST),
             _window_rows(df.filter(F.col("endpoint") == ANOMALY), ANOMALY)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REQUEST_COLUMNS)


def _scalar_checks(df: DataFrame, fields: dict[str, str], has_horizon: bool) -> dict[str, Column]:
    epsg = F.col("epsg_d")
    bad_epsg = epsg.isNull() | ~epsg.isin(*[float(c) for c in SUPPORTED_EPSG])
    h = _whole(F.col("horizon_d"))
    bad_h = (h.isNull() | (h < 0)) if has_horizon else F.lit(False)
    missing = F.lit(False)
    for f in fields:
        missing = missing | ~_present(F.col("v"), f)
    return {"missing": missing, "bad_epsg": bad_epsg, "bad_h": bad_h}


def _route_rows(df: DataFrame) -> DataFrame:
    fields = BODY_SCHEMA[ROUTE]
    df = df.select("request_id", "endpoint", "v",
                   _typed("trajectory_data", fields["trajectory_data"]).alias("track"),
                   _typed("origin", "string").alias("origin"),
                   _typed("destination", "string").alias("destination"),
                   F.when(_numbers("horizon"), _typed("horizon", "double")).alias("horizon_d"),
                   _typed("EPSG", "double").alias("epsg_d"),
                   _numbers("trajectory_data").alias("numeric"))
    c = _scalar_checks(df, fields, True)
    bad_shape = F.col("track").isNull() | ~F.col("numeric") | ~_good_points(F.col("track"), ROUTE_POINTS)
    status = _status([("bad_json", F.col("v").isNull()), ("missing_field", c["missing"]),
                      ("bad_shape", bad_shape), ("bad_epsg", c["bad_epsg"]), ("bad_horizon", c["bad_h"])])
    ok_num = F.col("v").isNotNull()
    return df.select(
        "request_id", F.lit(0).alias("track_no"), "endpoint",
        F.when(ok_num, _whole(F.col("epsg_d"))).alias("epsg"),
        F.when(ok_num, F.col("origin")).alias("origin"),
        F.when(ok_num, F.col("destination")).alias("destination"),
        F.when(ok_num, _whole(F.col("horizon_d"))).alias("horizon"),
        F.lit(None).cast("double").alias("length"),
        F.when(ok_num, F.col("track")).alias("track"),
        status.alias("status"),
    )


def _window_rows(df: DataFrame, endpoint: str) -> DataFrame:
    fields = BODY_SCHEMA[endpoint]
    has_len = "length" in fields
    has_h = "horizon" in fields
    sel = [_typed("trajectory_data", fields["trajectory_data"]).alias("tracks"),
           _typed("origin", "array<string>").alias("origins"),
           _typed("destination", "array<string>").alias("destinations"),
           _typed("EPSG", "double").alias("epsg_d"),
           _numbers("trajectory_data").alias("numeric")]
    sel.append(_typed("length", "array<array<double>>").alias("lengths") if has_len
               else F.lit(None).cast("array<array<double>>").alias("lengths"))
    sel.append(F.when(_numbers("horizon"), _typed("horizon", "double")).alias("horizon_d") if has_h
               else F.lit(None).cast("double").alias("horizon_d"))
    df = df.select("request_id", "endpoint", "v", *sel)
    c = _scalar_checks(df, fields, has_h)
    n = F.size("tracks")
    shape_bad = (F.col("tracks").isNull() | ~F.col("numeric") | F.col("origins").isNull() | F.col("destinations").isNull()
                 | ~F.forall("tracks", lambda t: t.isNotNull() & _good_points(t, WINDOW_POINTS))
                 | (F.size("origins") != n) | (F.size("destinations") != n))
    if has_len:
        shape_bad = (shape_bad | F.col("lengths").isNull() | (F.size("lengths") != n)
                     | ~F.forall("lengths", lambda a: (F.size(a) == 1) & F.try_element_at(a, F.lit(1)).isNotNull()))
    status = _status([("bad_json", F.col("v").isNull()), ("missing_field", c["missing"]),
                      ("bad_shape", shape_bad), ("bad_epsg", c["bad_epsg"]), ("bad_horizon", c["bad_h"])])
    df = df.withColumn("status", status)
    # A request whose tracks cannot be listed still gives one row, track_no 0.
    listed = F.when(F.col("tracks").isNotNull() & (F.size("tracks") > 0), F.col("tracks")).otherwise(
        F.array(F.lit(None).cast("array<array<double>>")))
    df = df.select("*", F.posexplode(listed).alias("track_no", "track"))
    i = F.col("track_no")
    ok_num = F.col("v").isNotNull()
    return df.select(
        "request_id", F.col("track_no").cast("int").alias("track_no"), "endpoint",
        F.when(ok_num, _whole(F.col("epsg_d"))).alias("epsg"),
        F.when(ok_num, F.try_element_at("origins", i + 1)).alias("origin"),
        F.when(ok_num, F.try_element_at("destinations", i + 1)).alias("destination"),
        F.when(ok_num, _whole(F.col("horizon_d"))).alias("horizon"),
        F.when(ok_num, F.try_element_at(F.try_element_at("lengths", i + 1), F.lit(1))).alias("length"),
        F.when(ok_num, F.col("track")).alias("track"),
        "status",
    )


def read_requests(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Parsed request rows; rejected rows also go to ``quarantine_path`` (a new version) if given."""
    parsed = parse_requests(spark.read.parquet(path).select("request_id", "endpoint", "body"))
    if quarantine_path is not None:
        write_version(parsed.filter(F.col("status") != "ok"), quarantine_path)
    return parsed
