"""Reference SQL (DuckDB dialect) for the trip-building queries.

Each constant states, over views named after the input tables, what the
matching query returns.  They use plain whole-vessel windows, a different
formulation from the bucketed Spark plan, so agreement is a real check.
"""

from wakeline.plans.serving_sql import forward_sql

COMPLETE_REPORTS = """
SELECT * FROM ais_reports
WHERE mmsi IS NOT NULL AND imo_nr IS NOT NULL AND length IS NOT NULL AND date_time_utc IS NOT NULL
  AND lon IS NOT NULL AND lat IS NOT NULL AND sog IS NOT NULL AND cog IS NOT NULL
  AND true_heading IS NOT NULL AND nav_status IS NOT NULL AND ship_type IS NOT NULL
  AND vessel_name IS NOT NULL AND callsign IS NOT NULL AND destination IS NOT NULL
  AND received_utc IS NOT NULL
  AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(sog) AND NOT isnan(cog)
"""

_CLEAN = f"""
SELECT mmsi, imo_nr AS imo, length, date_time_utc AS ts, lon, lat, sog, cog
FROM ({COMPLETE_REPORTS}) c
WHERE imo_nr > 0 AND sog < 40 AND cog <= 360
"""

_FIXES = f"SELECT * FROM ({_CLEAN}) k WHERE sog > 0.2e0"

_DEDUPED = f"""
SELECT DISTINCT ON (imo, ts) imo, ts, mmsi, length, lon, lat, sog, cog
FROM ({_FIXES}) f
ORDER BY imo, ts, lon, lat, sog, cog, mmsi, length
"""

_SEGMENTED = f"""
WITH d AS (
  SELECT *, epoch_us(ts) AS us,
         epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY imo ORDER BY ts) AS gap
  FROM ({_DEDUPED}) x
), s AS (
  SELECT *, CAST(sum(CASE WHEN gap IS NULL OR gap > 600000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY imo ORDER BY ts ROWS UNBOUNDED PRECEDING) - 1 AS INTEGER) AS seg
  FROM d
)
SELECT *, count(*) OVER (PARTITION BY imo, seg) AS n_fixes FROM s
"""

_KEPT = f"SELECT * FROM ({_SEGMENTED}) s WHERE n_fixes > 10"

_GRID = f"""
WITH k AS (
  SELECT *,
         first_value(us) OVER (PARTITION BY imo, seg ORDER BY us) AS t0,
         first_value(mmsi) OVER (PARTITION BY imo, seg ORDER BY us) AS mmsi0,
         first_value(length) OVER (PARTITION BY imo, seg ORDER BY us) AS length0,
         lead(us) OVER w AS nus, lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat,
         lead(sog) OVER w AS nsog, lead(cog) OVER w AS ncog
  FROM ({_KEPT}) x
  WINDOW w AS (PARTITION BY imo, seg ORDER BY us)
), r AS (
  SELECT *, (us - t0 + 59999999) // 60000000 AS k_lo,
         CASE WHEN nus IS NOT NULL THEN (nus - t0 + 59999999) // 60000000 - 1
              WHEN (us - t0) % 60000000 = 0 THEN (us - t0) // 60000000
              ELSE (us - t0 + 59999999) // 60000000 - 1 END AS k_hi
  FROM k
), g AS (
  SELECT *, unnest(generate_series(k_lo, k_hi)) AS step FROM r WHERE k_hi >= k_lo
), f AS (
  SELECT *, t0 + step * 60000000 AS t,
         CASE WHEN nus IS NULL THEN 0.0e0
              ELSE CAST(t0 + step * 60000000 - us AS DOUBLE) / CAST(nus - us AS DOUBLE) END AS frac
  FROM g
)
SELECT imo, seg, CAST(step AS INTEGER) AS step, make_timestamp(t) AS ts,
       mmsi0 AS mmsi, length0 AS length,
       lon + (coalesce(nlon, lon) - lon) * frac AS lon,
       lat + (coalesce(nlat, lat) - lat) * frac AS lat,
       sog + (coalesce(nsog, sog) - sog) * frac AS sog,
       cog + (coalesce(ncog, cog) - cog) * frac AS cog
FROM f
"""

_TRIPS = f"""
SELECT imo,
       min(ts) AS start_time,
       first(mmsi ORDER BY step) AS mmsi,
       first(length ORDER BY step) AS length,
       max(ts) AS stop_time,
       first(lon ORDER BY step) AS start_lon, first(lat ORDER BY step) AS start_lat,
       last(lon ORDER BY step) AS stop_lon, last(lat ORDER BY step) AS stop_lat,
       avg(sog) AS avg_sog, avg(cog) AS avg_cog,
       list(sog ORDER BY step) AS sog, list(cog ORDER BY step) AS cog,
       list(ts ORDER BY step) AS ts, list(lon ORDER BY step) AS lon, list(lat ORDER BY step) AS lat
FROM ({_GRID}) g
GROUP BY imo, seg
HAVING count(*) > 2
"""

DROP_INCOMPLETE_SQL = COMPLETE_REPORTS

NORMALIZE_REPORTS_SQL = """
SELECT mmsi, imo_nr AS imo, length, date_time_utc AS ts, lon, lat, sog, cog FROM ais_reports
"""

READ_AIS_REPORTS_SQL = """
SELECT mmsi, imo_nr AS imo, length, date_time_utc AS ts, lon, lat, sog, cog, true_heading,
       nav_status, ship_type, vessel_name, callsign, destination, received_utc
FROM ais_reports
"""

CLEAN_REPORTS_SQL = _CLEAN

DROP_STATIONARY_SQL = _FIXES

DEDUPE_FIXES_SQL = _DEDUPED

SEGMENT_TRACKS_SQL = f"""
SELECT imo, ts, seg, n_fixes, mmsi, length, lon, lat, sog, cog FROM ({_SEGMENTED}) s
"""

DROP_SHORT_SEGMENTS_SQL = f"""
SELECT imo, ts, seg, n_fixes, mmsi, length, lon, lat, sog, cog FROM ({_KEPT}) s
"""

TIME_GRID_SQL = f"""
WITH s AS (SELECT imo, seg, min(us) AS t0, max(us) AS t1 FROM ({_KEPT}) k GROUP BY imo, seg)
SELECT imo, seg, CAST(step AS INTEGER) AS step, make_timestamp(t0 + step * 60000000) AS ts
FROM (SELECT *, unnest(generate_series(0, (t1 - t0) // 60000000)) AS step FROM s) g
"""

RESAMPLE_TRACKS_SQL = _GRID

BUILD_TRIPS_SQL = _TRIPS

VESSEL_TRIP_SUMMARY_SQL = f"""
SELECT imo,
       arg_min(mmsi, start_time) AS mmsi,
       count(*) AS n_trips,
       min(start_time) AS first_start,
       max(stop_time) AS last_stop,
       sum(epoch_us(stop_time) - epoch_us(start_time)) / 60000000.0e0 AS total_minutes,
       avg(avg_sog) AS mean_sog
FROM ({_TRIPS}) t
GROUP BY imo
"""

_SX, _SY = forward_sql("start_lon", "start_lat")
_EX, _EY = forward_sql("stop_lon", "stop_lat")

TRIP_ENDPOINTS_SQL = f"""
SELECT imo, start_time, 'start' AS role, {_SX} AS x, {_SY} AS y FROM ({_TRIPS}) t
UNION ALL
SELECT imo, start_time, 'stop' AS role, {_EX} AS x, {_EY} AS y FROM ({_TRIPS}) t
"""


def _num(v: str) -> str:
    # Shortest round-trip digits, without a trailing ".0".
    return f"regexp_replace(CAST({v} AS VARCHAR), '\\.0$', '')"


TRIP_GEOMETRY_SQL = f"""
SELECT imo, start_time,
       'POINT (' || {_num('start_lon')} || ' ' || {_num('start_lat')} || ')' AS start_loc,
       'POINT (' || {_num('stop_lon')} || ' ' || {_num('stop_lat')} || ')' AS stop_loc,
       'LINESTRING (' || array_to_string(list_transform(list_zip(lon, lat),
            lambda p: {_num('p[1]')} || ' ' || {_num('p[2]')}), ', ') || ')' AS loc
FROM ({_TRIPS}) t
"""
