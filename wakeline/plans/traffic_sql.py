"""Reference SQL (DuckDB dialect) for the traffic reports."""

from wakeline.plans import ports_sql, trips_sql
from wakeline.plans.serving_sql import forward_sql

_X, _Y = forward_sql("lon", "lat")
_ON_EARTH = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"

UNRESAMPLED_TRIPS_SQL = f"""
SELECT imo, min(ts) AS start_time, first(mmsi ORDER BY ts) AS mmsi, first(length ORDER BY ts) AS length,
       max(ts) AS stop_time, first(lon ORDER BY ts) AS start_lon, first(lat ORDER BY ts) AS start_lat,
       last(lon ORDER BY ts) AS stop_lon, last(lat ORDER BY ts) AS stop_lat, avg(sog) AS avg_sog, avg(cog) AS avg_cog,
       list(sog ORDER BY ts) AS sog, list(cog ORDER BY ts) AS cog, list(ts ORDER BY ts) AS ts,
       list(lon ORDER BY ts) AS lon, list(lat ORDER BY ts) AS lat
FROM ({trips_sql.DROP_SHORT_SEGMENTS_SQL}) k
GROUP BY imo, seg
"""

TRAFFIC_DENSITY_SQL = f"""
WITH p AS (
  SELECT imo, start_time, unnest(lon) AS lon, unnest(lat) AS lat, unnest(sog) AS sog FROM ({trips_sql.BUILD_TRIPS_SQL}) t
), m AS (SELECT *, {_X} AS x, {_Y} AS y FROM p WHERE {_ON_EARTH})
SELECT CAST(floor(x / 1000) AS BIGINT) AS cell_e, CAST(floor(y / 1000) AS BIGINT) AS cell_n,
       count(*) AS vessel_minutes, count(DISTINCT (imo, start_time)) AS n_trips, count(DISTINCT imo) AS n_vessels,
       avg(sog) AS mean_sog
FROM m GROUP BY ALL
"""

CLOSE_ENCOUNTERS_SQL = f"""
WITH f AS (
  SELECT *, epoch_us(ts) AS us FROM ({trips_sql.DROP_SHORT_SEGMENTS_SQL}) k WHERE {_ON_EARTH}
), n AS (
  SELECT *, lead(us) OVER w AS nus, lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat
  FROM f WINDOW w AS (PARTITION BY imo, seg ORDER BY us)
), g AS (
  SELECT *, unnest(generate_series((us + 59999999) // 60000000, (coalesce(nus - 1, us)) // 60000000)) AS minute FROM n
), q AS (
  SELECT imo, minute,
         lon + coalesce((nlon - lon) * (CAST(minute * 60000000 - us AS DOUBLE) / (nus - us)), 0) AS lon,
         lat + coalesce((nlat - lat) * (CAST(minute * 60000000 - us AS DOUBLE) / (nus - us)), 0) AS lat
  FROM g
), m AS (SELECT imo, minute, {_X} AS x, {_Y} AS y FROM q),
c AS (
  SELECT a.imo AS imo_a, b.imo AS imo_b, a.minute, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS apart
  FROM m a JOIN m b ON a.minute = b.minute AND a.imo < b.imo
  WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 1000
), r AS (SELECT *, minute - row_number() OVER (PARTITION BY imo_a, imo_b ORDER BY minute) AS run FROM c)
SELECT imo_a, imo_b, make_timestamp(min(minute) * 60000000) AS start_minute, make_timestamp(max(minute) * 60000000) AS end_minute,
       count(*) AS minutes, min(apart) AS min_dist_m, make_timestamp(first(minute ORDER BY apart, minute) * 60000000) AS closest_at
FROM r GROUP BY imo_a, imo_b, run
"""


def _comparable(text: str) -> str:
    return f"regexp_replace(upper({text}), '\\s', '', 'g')"


DECLARED_DESTINATION_CHECK_SQL = f"""
WITH t AS (
  SELECT n.imo, n.start_time, b.stop_time, trim(n.stop_loc_name) AS arrived
  FROM ({ports_sql.NAME_TRIP_ENDS_SQL}) n JOIN ({trips_sql.BUILD_TRIPS_SQL}) b USING (imo, start_time)
), c AS (
  SELECT t.imo, t.start_time, r.destination, count(*) AS n
  FROM t JOIN ais_reports r ON r.imo_nr = t.imo AND r.date_time_utc BETWEEN t.start_time AND t.stop_time
  WHERE r.destination IS NOT NULL GROUP BY ALL
), d AS (SELECT imo, start_time, first(destination ORDER BY n DESC, destination) AS typed FROM c GROUP BY ALL),
k AS (
  SELECT t.*, d.typed, {_comparable("regexp_replace(d.typed, '^.*>', '', 's')")} AS key FROM t LEFT JOIN d USING (imo, start_time)
), f AS (
  SELECT *, trim(coalesce((SELECT min(locode) FROM ports WHERE {_comparable('locode')} = key),
                          (SELECT min(locode) FROM ports WHERE {_comparable('port_name')} = key))) AS declared FROM k
)
SELECT imo, start_time, typed, declared, arrived,
       CASE WHEN declared IS NULL THEN 'unknown' WHEN declared = arrived THEN 'agrees' ELSE 'differs' END AS outcome
FROM f
"""
