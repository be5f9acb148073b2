"""Text and binary geometry for trip points and paths.

WKT numbers are written as plain decimals with the shortest digits that read
back to the same double (Python's ``repr`` rule, without an exponent).  WKB
is little-endian OGC simple features: a 1-byte order mark, a uint32 type
(1 point, 2 line string), then doubles (lon, lat).
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def plain_number(v: float) -> str:
    """Shortest round-trip digits of a double, never in exponent form."""
    if v != v or v in (float("inf"), float("-inf")):
        return repr(v)
    r = repr(float(v))
    if "e" not in r and "E" not in r:
        return r[:-2] if r.endswith(".0") else r
    mantissa, exp = r.split("e")
    exp_i = int(exp)
    sign = ""
    if mantissa.startswith("-"):
        sign, mantissa = "-", mantissa[1:]
    digits, _, frac = mantissa.partition(".")
    all_digits = (digits + frac).rstrip("0") or "0"
    point = len(digits) + exp_i
    if point <= 0:
        out = "0." + "0" * (-point) + all_digits
    elif point >= len(all_digits):
        out = all_digits + "0" * (point - len(all_digits))
    else:
        out = all_digits[:point] + "." + all_digits[point:]
    return sign + out


def _point_text(lon: float, lat: float) -> str:
    return f"{plain_number(lon)} {plain_number(lat)}"


@pandas_udf(T.StringType())
def wkt_point(lon: pd.Series, lat: pd.Series) -> pd.Series:
    return pd.Series([None if a is None or b is None or a != a or b != b else f"POINT ({_point_text(a, b)})"
                      for a, b in zip(lon.tolist(), lat.tolist())])


@pandas_udf(T.StringType())
def wkt_linestring(lons: pd.Series, lats: pd.Series) -> pd.Series:
    out = []
    for xs, ys in zip(lons.tolist(), lats.tolist()):
        if xs is None or ys is None:
            out.append(None)
            continue
        out.append("LINESTRING (" + ", ".join(_point_text(a, b) for a, b in zip(xs, ys)) + ")")
    return pd.Series(out)


@pandas_udf(T.BinaryType())
def wkb_point(lon: pd.Series, lat: pd.Series) -> pd.Series:
    return pd.Series([struct.pack("<BIdd", 1, 1, a, b) for a, b in zip(lon.tolist(), lat.tolist())])


@pandas_udf(T.BinaryType())
def wkb_linestring(lons: pd.Series, lats: pd.Series) -> pd.Series:
    out = []
    for xs, ys in zip(lons.tolist(), lats.tolist()):
        xy = np.column_stack([np.asarray(xs, dtype="<f8"), np.asarray(ys, dtype="<f8")])
        out.append(struct.pack("<BII", 1, 2, len(xy)) + xy.tobytes())
    return pd.Series(out)


def trip_wkt(start_lon: Column, start_lat: Column, stop_lon: Column, stop_lat: Column,
             lons: Column, lats: Column) -> tuple[Column, Column, Column]:
    return wkt_point(start_lon, start_lat), wkt_point(stop_lon, stop_lat), wkt_linestring(lons, lats)


def parse_wkb_point(b: bytes) -> tuple[float, float]:
    order, kind, x, y = struct.unpack("<BIdd", b)
    assert order == 1 and kind == 1
    return x, y


def parse_wkb_linestring(b: bytes) -> list[tuple[float, float]]:
    order, kind, n = struct.unpack_from("<BII", b)
    assert order == 1 and kind == 2
    xy = np.frombuffer(b, dtype="<f8", offset=9, count=2 * n).reshape(n, 2)
    return [tuple(p) for p in xy.tolist()]

