"""EPSG:4326 <-> EPSG:3035 (ETRS89-LAEA) as column expressions or NumPy code.

EPSG:3035 is the ellipsoidal Lambert azimuthal equal-area projection on the
GRS80 ellipsoid, centred at 52N 10E with false origin (4321000, 3210000).  The
formulas follow Snyder, "Map Projections - A Working Manual" (1987), and IOGP
Guidance Note 7-2.  The same code runs on Spark columns (JVM-side, inside
whole-stage codegen) and on NumPy arrays (inside Arrow tasks), by passing the
matching math namespace.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the EPSG:3035 projection parameters.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
CENTRE_LAT_DEG = 52.0
CENTRE_LON_DEG = 10.0
FALSE_EASTING_M = 4321000.0
FALSE_NORTHING_M = 3210000.0

SUPPORTED_EPSG = (4326, 3035)

_FLAT = 1.0 / INVERSE_FLATTENING
_E2 = _FLAT * (2.0 - _FLAT)
_E = math.sqrt(_E2)


def _q_of_sin(s: float) -> float:
    return (1.0 - _E2) * (s / (1.0 - _E2 * s * s) - (1.0 / (2.0 * _E)) * math.log((1.0 - _E * s) / (1.0 + _E * s)))


_QP = _q_of_sin(1.0)
_SIN_LAT0 = math.sin(math.radians(CENTRE_LAT_DEG))
_COS_LAT0 = math.cos(math.radians(CENTRE_LAT_DEG))
_SIN_B1 = _q_of_sin(_SIN_LAT0) / _QP
_COS_B1 = math.sqrt(1.0 - _SIN_B1 * _SIN_B1)
_RQ = SEMI_MAJOR_M * math.sqrt(_QP / 2.0)
_D = SEMI_MAJOR_M * (_COS_LAT0 / math.sqrt(1.0 - _E2 * _SIN_LAT0 * _SIN_LAT0)) / (_RQ * _COS_B1)
# Series from authalic to geodetic latitude (Snyder eq. 3-18), refined by Newton steps.
_E4 = _E2 * _E2
_E6 = _E4 * _E2
_S2 = _E2 / 3.0 + 31.0 * _E4 / 180.0 + 517.0 * _E6 / 5040.0
_S4 = 23.0 * _E4 / 360.0 + 251.0 * _E6 / 3780.0
_S6 = 761.0 * _E6 / 45360.0


def _spark_let(value: Column, body):
    """Evaluate ``value`` once and pass it to ``body`` (a lambda-bound variable).

    Spark shares repeated subexpressions of a projection, but not inside the
    lambda of a higher-order function; binding keeps iterated formulas linear
    in size instead of growing with every reference.
    """
    return F.transform(F.array(value), body)[0]


SPARK = SimpleNamespace(
    sin=F.sin, cos=F.cos, asin=F.asin, atan2=F.atan2, sqrt=F.sqrt, log=F.log,
    radians=F.radians, degrees=F.degrees, least=F.least, greatest=F.greatest,
    where=lambda c, a, b: F.when(c, a).otherwise(b), lit=F.lit, let=_spark_let,
)
NUMPY = SimpleNamespace(
    sin=np.sin, cos=np.cos, asin=np.arcsin, atan2=np.arctan2, sqrt=np.sqrt, log=np.log,
    radians=np.radians, degrees=np.degrees, least=np.minimum, greatest=np.maximum,
    where=np.where, lit=lambda v: v, let=lambda value, body: body(value),
)


def laea_forward(lon, lat, m=SPARK):
    """(lon, lat) degrees -> (x, y) metres, for columns (m=SPARK) or arrays (m=NUMPY).

    Plain expressions: at the top of a projection Spark shares the repeated
    subexpressions, and the whole formula stays inside generated code.
    """
    phi = m.radians(lat)
    lam = m.radians(lon - CENTRE_LON_DEG)
    s = m.sin(phi)
    q = (1.0 - _E2) * (s / (1.0 - _E2 * s * s) - (1.0 / (2.0 * _E)) * m.log((1.0 - _E * s) / (1.0 + _E * s)))
    sinb = m.least(m.greatest(q / _QP, m.lit(-1.0)), m.lit(1.0))
    cosb = m.sqrt(1.0 - sinb * sinb)
    cl = m.cos(lam)
    b = _RQ * m.sqrt(2.0 / (1.0 + _SIN_B1 * sinb + _COS_B1 * cosb * cl))
    x = FALSE_EASTING_M + b * _D * cosb * m.sin(lam)
    y = FALSE_NORTHING_M + (b / _D) * (_COS_B1 * sinb - _SIN_B1 * cosb * cl)
    return x, y


def laea_inverse(x, y, m=SPARK):
    """(x, y) metres -> (lon, lat) degrees; the projection centre maps to (10, 52).

    Latitude comes from the authalic series refined by two Newton steps; each
    step's input is bound once (``m.let``), so the expression stays small.
    It runs on small tables only (library points, request tracks).
    """
    dx = x - FALSE_EASTING_M
    dy = y - FALSE_NORTHING_M
    rho = m.sqrt((dx / _D) * (dx / _D) + (_D * dy) * (_D * dy))
    at_centre = rho == 0.0
    rho_safe = m.where(at_centre, m.lit(1.0), rho)
    c = 2.0 * m.asin(m.least(rho_safe / (2.0 * _RQ), m.lit(1.0)))
    sc = m.sin(c)
    cc = m.cos(c)
    sinb = m.where(at_centre, m.lit(_SIN_B1), cc * _SIN_B1 + (_D * dy * sc * _COS_B1) / rho_safe)
    sinb = m.least(m.greatest(sinb, m.lit(-1.0)), m.lit(1.0))
    lam = m.where(at_centre, m.lit(0.0),
                  m.atan2(dx * sc, _D * rho_safe * _COS_B1 * cc - _D * _D * dy * _SIN_B1 * sc))

    def series(beta):
        return beta + _S2 * m.sin(2.0 * beta) + _S4 * m.sin(4.0 * beta) + _S6 * m.sin(6.0 * beta)

    def newton(q):
        def step(phi):
            def with_sin(s):
                one = 1.0 - _E2 * s * s
                return phi + (one * one) / (2.0 * m.cos(phi)) * (
                    q / (1.0 - _E2) - s / one + (1.0 / (2.0 * _E)) * m.log((1.0 - _E * s) / (1.0 + _E * s)))
            return m.let(m.sin(phi), with_sin)
        return step

    def latitude(sb):
        step = newton(_QP * sb)
        phi = m.let(m.asin(sb), series)
        for _ in range(2):
            phi = m.let(phi, step)
        return phi

    phi = m.let(sinb, latitude)
    return m.degrees(lam) + CENTRE_LON_DEG, m.degrees(phi)


def project_point(lon: Column, lat: Column) -> Column:
    """struct<x, y> metres of a degree position."""
    x, y = laea_forward(lon, lat)
    return F.struct(x.alias("x"), y.alias("y"))


def unproject_point(x: Column, y: Column) -> Column:
    """struct<lon, lat> degrees of an EPSG:3035 position."""
    lon, lat = laea_inverse(x, y)
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def project_track(track: Column) -> Column:
    """Map every [lon, lat] point of an array<array<double>> to [x, y] metres."""
    def one(p: Column) -> Column:
        x, y = laea_forward(F.try_element_at(p, F.lit(1)), F.try_element_at(p, F.lit(2)))
        return F.array(x, y)
    return F.transform(track, one)


def unproject_track(track: Column) -> Column:
    """Map every [x, y] point of an array<array<double>> to [lon, lat] degrees."""
    def one(p: Column) -> Column:
        lon, lat = laea_inverse(F.try_element_at(p, F.lit(1)), F.try_element_at(p, F.lit(2)))
        return F.array(lon, lat)
    return F.transform(track, one)


def track_to_3035(track: Column, epsg: Column) -> Column:
    """A track in metres: 4326 tracks projected, 3035 kept, other codes null."""
    return (F.when(epsg == 3035, track)
            .when(epsg == 4326, project_track(track))
            .otherwise(F.lit(None)))


def track_from_3035(track: Column, epsg: Column) -> Column:
    """A metre track returned in the request's coordinates (4326 or 3035)."""
    return (F.when(epsg == 3035, track)
            .when(epsg == 4326, unproject_track(track))
            .otherwise(F.lit(None)))


def project_array(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return laea_forward(np.asarray(lon, dtype=float), np.asarray(lat, dtype=float), NUMPY)


def unproject_array(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return laea_inverse(np.asarray(x, dtype=float), np.asarray(y, dtype=float), NUMPY)
