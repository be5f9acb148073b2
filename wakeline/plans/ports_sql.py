"""Reference SQL (DuckDB dialect) for port discovery and naming.

DBSCAN here is the textbook definition over all point pairs within eps (a
band self-join), connected components by a recursive query, and border
points by their lowest adjacent label: a different formulation from the
grid-and-propagation Spark plan.
"""

from wakeline.plans.serving_sql import forward_sql
from wakeline.plans.trips_sql import _TRIPS

_SX, _SY = forward_sql("start_lon", "start_lat")
_EX, _EY = forward_sql("stop_lon", "stop_lat")

_ENDPOINTS = f"""
SELECT imo, start_time, 'start' AS role, {_SX} AS x, {_SY} AS y, length FROM ({_TRIPS}) t
UNION ALL
SELECT imo, start_time, 'stop' AS role, {_EX} AS x, {_EY} AS y, length FROM ({_TRIPS}) t
"""

_LABELS = f"""
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER (ORDER BY CASE WHEN role = 'start' THEN 0 ELSE 1 END, imo, start_time) AS pid
  FROM ({_ENDPOINTS}) e
), pairs AS (
  SELECT a.pid AS a, b.pid AS b FROM p a JOIN p b
    ON b.x BETWEEN a.x - 600.0 AND a.x + 600.0
   AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 360000.0
), core AS (
  SELECT a AS pid FROM pairs GROUP BY a HAVING count(*) >= 25
), links AS (
  SELECT pairs.a, pairs.b FROM pairs JOIN core ca ON pairs.a = ca.pid JOIN core cb ON pairs.b = cb.pid
), reach(pid, root) AS (
  SELECT pid, pid FROM core
  UNION
  SELECT l.b, r.root FROM reach r JOIN links l ON l.a = r.pid
), comp AS (
  SELECT pid, min(root) AS first FROM reach GROUP BY pid
), numbered AS (
  SELECT pid, CAST(dense_rank() OVER (ORDER BY first) - 1 AS INTEGER) AS label FROM comp
), border AS (
  SELECT pairs.a AS pid, min(n.label) AS label FROM pairs JOIN numbered n ON pairs.b = n.pid
  WHERE pairs.a NOT IN (SELECT pid FROM core) GROUP BY pairs.a
)
SELECT p.imo, p.start_time, p.role, p.x, p.y, p.length,
       CAST(coalesce(n.label, b.label, -1) AS INTEGER) AS label
FROM p LEFT JOIN numbered n ON p.pid = n.pid LEFT JOIN border b ON p.pid = b.pid
"""

CLUSTER_ENDPOINTS_SQL = f"SELECT imo, start_time, role, x, y, label FROM ({_LABELS}) l"

_LABELLED = f"""
SELECT t.imo, t.start_time, t.length, s.label AS start_label, e.label AS stop_label,
       t.start_lon, t.start_lat, t.stop_lon, t.stop_lat, t.stop_time, t.avg_sog
FROM ({_TRIPS}) t
JOIN ({_LABELS}) s ON s.imo = t.imo AND s.start_time = t.start_time AND s.role = 'start'
JOIN ({_LABELS}) e ON e.imo = t.imo AND e.start_time = t.start_time AND e.role = 'stop'
WHERE s.label <> -1 AND e.label <> -1
"""

LABEL_TRIPS_SQL = f"""
SELECT imo, start_time, length, start_label, stop_label, start_lon, start_lat, stop_lon, stop_lat
FROM ({_LABELLED}) l
"""

_KEPT = f"SELECT * FROM ({_LABELLED}) l WHERE length >= 45"

FILTER_VESSEL_LENGTH_SQL = f"""
SELECT imo, start_time, length, start_label, stop_label, start_lon, start_lat, stop_lon, stop_lat
FROM ({_KEPT}) k
"""

_KEPT_POINTS = f"""
SELECT 'start' AS role, start_label AS label, {_SX} AS x, {_SY} AS y FROM ({_KEPT}) k
UNION ALL
SELECT 'stop' AS role, stop_label AS label, {_EX} AS x, {_EY} AS y FROM ({_KEPT}) k
"""

_CENTRES = f"""
SELECT c.role, c.label, c.cx, c.cy, n.n_trips FROM
  (SELECT role, label, avg(x) AS cx, avg(y) AS cy FROM (SELECT DISTINCT role, label, x, y FROM ({_KEPT_POINTS}) a) d
   GROUP BY role, label) c
  JOIN (SELECT role, label, count(*) AS n_trips FROM ({_KEPT_POINTS}) b GROUP BY role, label) n
  ON c.role = n.role AND c.label = n.label
"""

CLUSTER_CENTRES_SQL = _CENTRES

_BOUNDS = f"""
SELECT min({_SX}) AS min_x, max({_SX}) AS max_x, min({_SY}) AS min_y, max({_SY}) AS max_y
FROM ({_KEPT}) k HAVING count(*) > 0
"""

COVERAGE_BOUNDS_SQL = _BOUNDS

_GX, _GY = forward_sql("lon", "lat")

NEAREST_PORT_SQL = f"""
SELECT role, label, locode, dist_m FROM (
  SELECT role, label, locode, dist_m, row_number() OVER (PARTITION BY role, label ORDER BY dist_m, locode) AS r
  FROM (
    SELECT c.role, c.label, g.locode,
           sqrt((c.cx - g.x) * (c.cx - g.x) + (c.cy - g.y) * (c.cy - g.y)) AS dist_m
    FROM ({_CENTRES}) c,
         (SELECT locode, {_GX} AS x, {_GY} AS y FROM ports
          WHERE locode IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND port_name IS NOT NULL) g
  ) d WHERE dist_m < 2000.0
) r WHERE r = 1
"""


def _seg(ax: str, ay: str, bx: str, by: str) -> str:
    vx, vy = f"({bx} - {ax})", f"({by} - {ay})"
    len2 = f"({vx} * {vx} + {vy} * {vy})"
    t = f"least(greatest(CASE WHEN {len2} > 0 THEN ((cx - {ax}) * {vx} + (cy - {ay}) * {vy}) / {len2} ELSE 0.0 END, 0.0), 1.0)"
    qx, qy = f"({ax} + {t} * {vx})", f"({ay} + {t} * {vy})"
    return f"sqrt((cx - {qx}) * (cx - {qx}) + (cy - {qy}) * (cy - {qy}))"


_EXIT = f"""
SELECT role, label,
       CASE WHEN dn <= ds AND dn <= de AND dn <= dw THEN 'OUT_NORTH'
            WHEN ds <= de AND ds <= dw THEN 'OUT_SOUTH'
            WHEN de <= dw THEN 'OUT_EAST' ELSE 'OUT_WEST' END AS name
FROM (
  SELECT c.role, c.label,
         {_seg('min_x', 'max_y', 'max_x', 'max_y')} AS dn,
         {_seg('min_x', 'min_y', 'max_x', 'min_y')} AS ds,
         {_seg('max_x', 'min_y', 'max_x', 'max_y')} AS de,
         {_seg('min_x', 'min_y', 'min_x', 'max_y')} AS dw
  FROM ({_CENTRES}) c, ({_BOUNDS}) b
  WHERE (c.role, c.label) NOT IN (SELECT (role, label) FROM ({NEAREST_PORT_SQL}) m)
) d
"""

EXIT_SIDE_SQL = _EXIT

_NAMES = f"""
SELECT role, label, locode AS name FROM ({NEAREST_PORT_SQL}) m
UNION ALL
SELECT role, label, name FROM ({_EXIT}) x
"""

_NAMED = f"""
SELECT k.*, s.name AS start_loc_name, e.name AS stop_loc_name
FROM ({_KEPT}) k
JOIN ({_NAMES}) s ON s.role = 'start' AND s.label = k.start_label
JOIN ({_NAMES}) e ON e.role = 'stop' AND e.label = k.stop_label
"""

NAME_TRIP_ENDS_SQL = f"""
SELECT imo, start_time, start_label, stop_label, start_loc_name, stop_loc_name FROM ({_NAMED}) n
"""

OD_TRIP_MATRIX_SQL = f"""
SELECT start_loc_name, stop_loc_name, count(*) AS n_trips, count(DISTINCT imo) AS n_vessels,
       avg((epoch_us(stop_time) - epoch_us(start_time)) / 60000000.0e0) AS mean_minutes,
       avg(avg_sog) AS mean_sog
FROM ({_NAMED}) n
GROUP BY start_loc_name, stop_loc_name
"""

EMBEDDING_SIZES_SQL = f"""
SELECT 'origin' AS "column", count(DISTINCT start_loc_name) AS cardinality, 3 AS width FROM ({_NAMED}) n
UNION ALL
SELECT 'destination' AS "column", count(DISTINCT stop_loc_name) AS cardinality, 3 AS width FROM ({_NAMED}) n
"""

ENCODE_CATEGORIES_SQL = f"""
WITH n AS ({_NAMED})
SELECT imo, start_time,
       CAST((SELECT count(DISTINCT o.start_loc_name) FROM n o WHERE o.start_loc_name < n.start_loc_name) AS INTEGER)
         AS origin_code,
       CAST((SELECT count(DISTINCT d.stop_loc_name) FROM n d WHERE d.stop_loc_name < n.stop_loc_name) AS INTEGER)
         AS destination_code
FROM n
"""

PORT_DWELL_TIMES_SQL = f"""
WITH n AS ({_NAMED}),
l AS (SELECT *, lag(stop_time) OVER (PARTITION BY imo ORDER BY start_time) AS prev_stop,
             lag(stop_loc_name) OVER (PARTITION BY imo ORDER BY start_time) AS prev_port FROM n)
SELECT start_loc_name AS port, imo, count(*) AS n_stays,
       avg((epoch_us(start_time) - epoch_us(prev_stop)) / 60000000.0e0) AS mean_stay_minutes,
       max((epoch_us(start_time) - epoch_us(prev_stop)) / 60000000.0e0) AS max_stay_minutes
FROM l WHERE prev_port = start_loc_name
GROUP BY start_loc_name, imo
"""
