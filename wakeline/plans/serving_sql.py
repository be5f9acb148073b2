"""Reference SQL (DuckDB dialect) for request parsing, analogue candidates and model tables.

Views are named after the input tables.  The projection is written out as
SQL arithmetic from the same constants as the Spark expressions.
"""

from wakeline.functions import geo as G


def forward_sql(lon: str, lat: str) -> tuple[str, str]:
    """EPSG:3035 x and y of SQL degree expressions, mirroring the column formula."""
    e2, e, qp = G._E2, G._E, G._QP
    s = f"sin(radians({lat}))"
    q = f"((1.0 - {e2!r}) * ({s} / (1.0 - {e2!r} * {s} * {s}) - (1.0 / (2.0 * {e!r})) * ln((1.0 - {e!r} * {s}) / (1.0 + {e!r} * {s}))))"
    sinb = f"least(greatest({q} / {qp!r}, -1.0), 1.0)"
    cosb = f"sqrt(1.0 - {sinb} * {sinb})"
    lam = f"radians({lon} - {G.CENTRE_LON_DEG!r})"
    b = f"({G._RQ!r} * sqrt(2.0 / (1.0 + {G._SIN_B1!r} * {sinb} + {G._COS_B1!r} * {cosb} * cos({lam}))))"
    x = f"({G.FALSE_EASTING_M!r} + {b} * {G._D!r} * {cosb} * sin({lam}))"
    y = f"({G.FALSE_NORTHING_M!r} + ({b} / {G._D!r}) * ({G._COS_B1!r} * {sinb} - {G._SIN_B1!r} * {cosb} * cos({lam})))"
    return x, y


_PX, _PY = forward_sql("p[1]", "p[2]")

_PARSED = """
WITH base AS (
  SELECT request_id, endpoint, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN body ELSE '{}' END AS j
  FROM service_requests
), f AS (
  SELECT *,
    coalesce(json_type(j, '$.trajectory_data') NOT IN ('NULL'), false) AS has_td,
    coalesce(json_type(j, '$.origin') NOT IN ('NULL'), false) AS has_o,
    coalesce(json_type(j, '$.destination') NOT IN ('NULL'), false) AS has_d,
    coalesce(json_type(j, '$.horizon') NOT IN ('NULL'), false) AS has_h,
    coalesce(json_type(j, '$.EPSG') NOT IN ('NULL'), false) AS has_e,
    coalesce(json_type(j, '$.length') NOT IN ('NULL'), false) AS has_l,
    try_cast(j->>'$.EPSG' AS DOUBLE) AS epsg_d,
    CASE WHEN json_type(j, '$.horizon') <> 'VARCHAR' THEN try_cast(j->>'$.horizon' AS DOUBLE) END AS horizon_d,
    -- text, true or false among the points
    coalesce(regexp_matches(CAST(j->'$.trajectory_data' AS VARCHAR), '["tf]'), false) AS not_numbers
  FROM base
), route AS (
  SELECT *, try_cast(j->'$.trajectory_data' AS DOUBLE[][]) AS track,
         j->>'$.origin' AS origin, j->>'$.destination' AS destination
  FROM f WHERE endpoint = 'route_prediction'
), route_rows AS (
  SELECT request_id, 0 AS track_no, endpoint,
    CASE WHEN ok_json AND epsg_d = round(epsg_d) AND abs(epsg_d) <= 2147483647 THEN CAST(epsg_d AS INTEGER) END AS epsg,
    CASE WHEN ok_json THEN origin END AS origin,
    CASE WHEN ok_json THEN destination END AS destination,
    CASE WHEN ok_json AND horizon_d = floor(horizon_d) AND abs(horizon_d) <= 2147483647
         THEN CAST(horizon_d AS INTEGER) END AS horizon,
    CAST(NULL AS DOUBLE) AS length,
    CASE WHEN ok_json THEN track END AS track,
    CASE WHEN NOT ok_json THEN 'bad_json'
         WHEN NOT (has_td AND has_o AND has_d AND has_h AND has_e) THEN 'missing_field'
         WHEN track IS NULL OR not_numbers OR len(track) <> 11
              OR NOT coalesce(list_bool_and(list_transform(track, lambda p: coalesce(len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL, false))), true)
              THEN 'bad_shape'
         WHEN epsg_d IS NULL OR epsg_d NOT IN (4326.0, 3035.0) THEN 'bad_epsg'
         WHEN horizon_d IS NULL OR horizon_d < 0 OR horizon_d <> floor(horizon_d) OR horizon_d > 2147483647 THEN 'bad_horizon'
         ELSE 'ok' END AS status
  FROM route
), win AS (
  SELECT *, try_cast(j->'$.trajectory_data' AS DOUBLE[][][]) AS tracks,
         try_cast(j->'$.origin' AS VARCHAR[]) AS origins,
         try_cast(j->'$.destination' AS VARCHAR[]) AS destinations,
         CASE WHEN endpoint = 'trajectory_prediction' THEN try_cast(j->'$.length' AS DOUBLE[][]) END AS lengths
  FROM f WHERE endpoint IN ('trajectory_prediction', 'anomaly_detection')
), win_status AS (
  SELECT *,
    CASE WHEN NOT ok_json THEN 'bad_json'
         WHEN NOT (has_td AND has_o AND has_d AND has_e
                   AND (endpoint = 'anomaly_detection' OR (has_l AND has_h))) THEN 'missing_field'
         WHEN tracks IS NULL OR not_numbers OR origins IS NULL OR destinations IS NULL
              OR NOT coalesce(list_bool_and(list_transform(tracks, lambda t: coalesce(t IS NOT NULL AND len(t) = 10
                    AND coalesce(list_bool_and(list_transform(t, lambda p: coalesce(len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL, false))), true), false))), true)
              OR len(origins) <> len(tracks) OR len(destinations) <> len(tracks)
              OR (endpoint = 'trajectory_prediction' AND (lengths IS NULL OR len(lengths) <> len(tracks)
                  OR NOT coalesce(list_bool_and(list_transform(lengths, lambda a: coalesce(len(a) = 1 AND a[1] IS NOT NULL, false))), true)))
              THEN 'bad_shape'
         WHEN epsg_d IS NULL OR epsg_d NOT IN (4326.0, 3035.0) THEN 'bad_epsg'
         WHEN endpoint = 'trajectory_prediction'
              AND (horizon_d IS NULL OR horizon_d < 0 OR horizon_d <> floor(horizon_d) OR horizon_d > 2147483647) THEN 'bad_horizon'
         ELSE 'ok' END AS status
  FROM win
), win_rows AS (
  SELECT request_id, CAST(k AS INTEGER) AS track_no, endpoint,
    CASE WHEN ok_json AND epsg_d = round(epsg_d) AND abs(epsg_d) <= 2147483647 THEN CAST(epsg_d AS INTEGER) END AS epsg,
    CASE WHEN ok_json THEN origins[k + 1] END AS origin,
    CASE WHEN ok_json THEN destinations[k + 1] END AS destination,
    CASE WHEN ok_json AND endpoint = 'trajectory_prediction' AND horizon_d = floor(horizon_d)
              AND abs(horizon_d) <= 2147483647 THEN CAST(horizon_d AS INTEGER) END AS horizon,
    CASE WHEN ok_json THEN lengths[k + 1][1] END AS length,
    CASE WHEN ok_json THEN tracks[k + 1] END AS track,
    status
  FROM (SELECT *, unnest(generate_series(0, greatest(coalesce(len(tracks), 0), 1) - 1)) AS k FROM win_status) w
)
SELECT * FROM route_rows UNION ALL SELECT * FROM win_rows
"""

READ_REQUESTS_SQL = _PARSED

SLICE_HORIZON_SQL = f"""
SELECT request_id, horizon,
       CAST(greatest(least(horizon, 50) - 4, 0) AS INTEGER) AS n_points,
       CASE WHEN greatest(least(horizon, 50) - 4, 0) > 0 THEN 5 END AS first_minute
FROM ({_PARSED}) r
WHERE endpoint = 'route_prediction' AND status = 'ok'
"""

_LIBRARY = """
SELECT lib_id, destination, src, trg FROM route_library
WHERE destination IS NOT NULL
  AND src IS NOT NULL AND len(src) = 11
  AND coalesce(list_bool_and(list_transform(src, lambda p: coalesce(p IS NOT NULL AND len(p) = 2 AND p[1] IS NOT NULL
      AND p[2] IS NOT NULL AND NOT isnan(p[1]) AND NOT isnan(p[2]), false))), true)
  AND trg IS NOT NULL AND len(trg) = 50
  AND coalesce(list_bool_and(list_transform(trg, lambda p: coalesce(p IS NOT NULL AND len(p) = 2 AND p[1] IS NOT NULL
      AND p[2] IS NOT NULL AND NOT isnan(p[1]) AND NOT isnan(p[2]), false))), true)
"""

READ_ROUTE_LIBRARY_SQL = _LIBRARY

_QUERIES = f"""
SELECT request_id, destination, horizon, epsg,
       flatten(CASE WHEN epsg = 3035 THEN track
                    ELSE list_transform(track, lambda p: [{_PX}, {_PY}]) END) AS q
FROM ({_PARSED}) r
WHERE endpoint = 'route_prediction' AND status = 'ok'
"""

_CANDIDATES = f"""
WITH q AS ({_QUERIES}), lib AS ({_LIBRARY}),
known AS (SELECT DISTINCT destination FROM lib)
SELECT q.request_id, lib.lib_id, false AS fallback
FROM q JOIN lib ON q.destination = lib.destination
UNION ALL
SELECT q.request_id, lib.lib_id, true AS fallback
FROM q, lib
WHERE q.destination IS NULL OR q.destination NOT IN (SELECT destination FROM known)
"""

ROUTE_CANDIDATES_SQL = _CANDIDATES

_DISTANCES = f"""
WITH q AS ({_QUERIES}), lib AS ({_LIBRARY}), c AS ({_CANDIDATES})
SELECT c.request_id, c.lib_id,
       sqrt(list_sum(list_transform(range(1, 23), lambda i: (q.q[i] - flatten(lib.src)[i]) * (q.q[i] - flatten(lib.src)[i])))) AS dist
FROM c JOIN q ON c.request_id = q.request_id JOIN lib ON c.lib_id = lib.lib_id
"""

TRACK_DISTANCE_SQL = _DISTANCES

_NEAREST = f"""
SELECT request_id, CAST(rank AS INTEGER) AS rank, lib_id, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist, lib_id) AS rank FROM ({_DISTANCES}) d
) r WHERE rank <= 50
"""

NEAREST_TRACKS_SQL = _NEAREST

NEIGHBOUR_WEIGHTS_SQL = f"""
WITH n AS ({_NEAREST}),
s AS (SELECT request_id, sum(CASE WHEN dist = 0 THEN 1 ELSE 0 END) AS nz,
             sum(CASE WHEN dist > 0 THEN 1.0 / (dist * dist) ELSE 0 END) AS inv FROM n GROUP BY request_id)
SELECT n.request_id, n.lib_id,
       CASE WHEN s.nz > 0 THEN (CASE WHEN n.dist = 0 THEN 1.0 ELSE 0.0 END) / s.nz
            ELSE (1.0 / (n.dist * n.dist)) / s.inv END AS w
FROM n JOIN s ON n.request_id = s.request_id
"""

MODEL_TABLES_SQL = """
SELECT model, tensor, CAST(len(vals) AS INTEGER) AS n_values,
       (list_reduce(list_transform(shape, lambda d: CAST(d AS BIGINT)), lambda a, b: a * b) = len(vals))
       AND (NOT starts_with(tensor, 'vocab_') OR coalesce(len(labels) = len(vals), false)) AS ok
FROM (SELECT DISTINCT ON (model, tensor) * FROM model_params ORDER BY model, tensor)
"""

_GX, _GY = forward_sql("lon", "lat")

READ_PORTS_SQL = f"""
SELECT locode, lon, lat, {_GX} AS x, {_GY} AS y FROM ports
WHERE locode IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND port_name IS NOT NULL
"""

PROJECT_POINTS_SQL = f"""
SELECT mmsi, date_time_utc, lon, lat, {_GX} AS x, {_GY} AS y FROM ais_reports
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""

PROJECT_TRACKS_SQL = f"""
SELECT request_id, track_no,
       CASE WHEN epsg = 3035 THEN track
            WHEN epsg = 4326 THEN list_transform(track, lambda p: [{_PX}, {_PY}]) END AS track_3035,
       CASE WHEN epsg IN (3035, 4326) THEN 'ok' ELSE 'bad_epsg' END AS status
FROM ({_PARSED}) r
"""


def _scaled_sql(model: str, with_length: bool) -> str:
    """Valid requests of one model's service, scaled and coded with that model's tensors."""
    endpoint = "trajectory_prediction" if model == "forecaster" else "anomaly_detection"
    s_len = ("(r.length - t.cont_min) / (t.cont_max - t.cont_min)" if with_length else "CAST(NULL AS DOUBLE)")
    return f"""
    SELECT r.request_id, r.track_no, r.endpoint,
           list_transform(CASE WHEN r.epsg = 3035 THEN r.track
                               ELSE list_transform(r.track, lambda p: [{_PX}, {_PY}]) END,
                          lambda p: [(p[1] - t.dmin[1]) / (t.dmax[1] - t.dmin[1]),
                                     (p[2] - t.dmin[2]) / (t.dmax[2] - t.dmin[2])]) AS sx,
           CAST(nullif(list_position(t.vo, r.origin), 0) - 1 AS INTEGER) AS origin_code,
           CAST(nullif(list_position(t.vd, r.destination), 0) - 1 AS INTEGER) AS destination_code,
           {s_len} AS s_length, t.dmin, t.dmax, t.eo, t.ed
    FROM ({_PARSED}) r, (
      SELECT max(vals) FILTER (WHERE tensor = 'dynamic_min') AS dmin,
             max(vals) FILTER (WHERE tensor = 'dynamic_max') AS dmax,
             max(vals[1]) FILTER (WHERE tensor = 'cont_min') AS cont_min,
             max(vals[1]) FILTER (WHERE tensor = 'cont_max') AS cont_max,
             max(labels) FILTER (WHERE tensor = 'vocab_origin') AS vo,
             max(labels) FILTER (WHERE tensor = 'vocab_destination') AS vd,
             max(vals) FILTER (WHERE tensor = 'emb_origin') AS eo,
             max(vals) FILTER (WHERE tensor = 'emb_destination') AS ed
      FROM model_params WHERE model = '{model}') t
    WHERE r.endpoint = '{endpoint}' AND r.status = 'ok'
    """


_SCALED = f"""
SELECT *, CASE WHEN origin_code IS NULL OR destination_code IS NULL THEN 'unknown_category' ELSE 'ok' END AS status
FROM ({_scaled_sql('forecaster', True)} UNION ALL {_scaled_sql('autoencoder', False)}) s
"""

SCALE_REQUESTS_SQL = f"""
SELECT request_id, track_no, sx, origin_code, destination_code, s_length, status FROM ({_SCALED}) s
"""

UNSCALE_SQL = f"""
SELECT request_id, track_no,
       list_transform(sx, lambda p: [p[1] * (dmax[1] - dmin[1]) + dmin[1], p[2] * (dmax[2] - dmin[2]) + dmin[2]])
         AS track_3035
FROM ({_SCALED}) s
"""

EMBED_CATEGORIES_SQL = f"""
SELECT request_id, track_no,
       CASE WHEN origin_code IS NOT NULL AND destination_code IS NOT NULL
            THEN list_concat(eo[origin_code * 3 + 1: origin_code * 3 + 3],
                             ed[destination_code * 3 + 1: destination_code * 3 + 3]) END AS emb
FROM ({_SCALED}) s
"""
