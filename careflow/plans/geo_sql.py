"""Reference SQL (DuckDB) for the name, boundary and map jobs."""

from careflow.plans.analyses_sql import COHORT

LOAD_PLACE_NAMES = """
SELECT substr(CAST(id AS VARCHAR), 1, 6) AS code, nome AS name FROM municipios"""

# Boundary features parsed into four nested lists (polygons, rings, points, [lon, lat]).
BOUNDARY_SUMMARY = """
b AS (
  SELECT substr(codarea, 1, 6) AS code, name AS geo_name, geom_type,
         flatten(flatten(g)) AS pts, len(g) AS n_polygons
  FROM (SELECT *, CAST(json_transform(CASE WHEN geom_type = 'Polygon' THEN '[' || coordinates || ']'
                                      ELSE coordinates END, '[[[["DOUBLE"]]]]') AS DOUBLE[][][][]) AS g
        FROM malha_municipal)
),
bs AS (
  SELECT code, geo_name, geom_type, CAST(n_polygons AS INTEGER) AS n_polygons, CAST(len(pts) AS BIGINT) AS n_vertices,
         list_min(list_transform(pts, lambda p: p[1])) AS min_lon, list_max(list_transform(pts, lambda p: p[1])) AS max_lon,
         list_min(list_transform(pts, lambda p: p[2])) AS min_lat, list_max(list_transform(pts, lambda p: p[2])) AS max_lat
  FROM b
)"""

LOAD_BOUNDARIES = "WITH" + BOUNDARY_SUMMARY + "\nSELECT * FROM bs"

_OUTFLOW = """,
o AS (
  SELECT origin, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
         count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
  FROM cohort GROUP BY origin HAVING count(*) > 50
),
""" + BOUNDARY_SUMMARY.lstrip()

CHOROPLETH_TABLE = COHORT + _OUTFLOW + """
SELECT o.origin, COALESCE(m.nome, bs.geo_name, 'Desconhecido') AS place_name, o.demand, o.migrant,
       COALESCE(o.outflow_rate, 0.0) AS outflow_rate, bs.n_vertices, bs.min_lon, bs.max_lon, bs.min_lat, bs.max_lat
FROM o JOIN bs ON bs.code = o.origin
LEFT JOIN municipios m ON starts_with(CAST(m.id AS VARCHAR), o.origin)"""

CHOROPLETH_FULL_MAP = COHORT + _OUTFLOW + """
SELECT bs.code, COALESCE(m.nome, bs.geo_name, 'Desconhecido') AS place_name, o.demand, o.migrant,
       COALESCE(o.outflow_rate, 0.0) AS outflow_rate
FROM bs LEFT JOIN o ON o.origin = bs.code
LEFT JOIN municipios m ON starts_with(CAST(m.id AS VARCHAR), bs.code)"""

TRAVEL_DISTANCE = COHORT + ",\n" + BOUNDARY_SUMMARY.lstrip() + """,
c AS (SELECT code, (min(min_lon) + min(max_lon)) / 2 AS lon, (min(min_lat) + min(max_lat)) / 2 AS lat
      FROM bs GROUP BY code HAVING count(*) = 1),
m AS (
  SELECT f.origin,
    CASE WHEN co.code IS NOT NULL AND cd.code IS NOT NULL THEN
      2 * 6371.0088 * asin(sqrt(pow(sin((radians(cd.lat) - radians(co.lat)) / 2), 2)
        + cos(radians(co.lat)) * cos(radians(cd.lat)) * pow(sin((radians(cd.lon) - radians(co.lon)) / 2), 2)))
    END AS km
  FROM cohort f LEFT JOIN c co ON co.code = f.origin LEFT JOIN c cd ON cd.code = f.destination
  WHERE f.is_migrant
)
SELECT origin, count(*) AS migrant, count(km) AS measured, avg(km) AS mean_km, max(km) AS max_km
FROM m GROUP BY origin"""

MUNICIPALITY_SUMMARY = COHORT + ",\n" + BOUNDARY_SUMMARY.lstrip() + """,
codes AS (SELECT origin AS code FROM cohort WHERE origin IS NOT NULL
          UNION SELECT destination FROM cohort WHERE destination IS NOT NULL),
o AS (SELECT origin AS code, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant_out
      FROM cohort GROUP BY origin),
d AS (SELECT destination AS code, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
      FROM cohort GROUP BY destination),
g AS (SELECT origin AS code, count(*) AS gaps FROM (
        SELECT origin, specialty FROM cohort GROUP BY origin, specialty
        HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10) GROUP BY origin)
SELECT c.code,
       (SELECT min(nome) FROM municipios m WHERE starts_with(CAST(m.id AS VARCHAR), c.code)) AS name,
       COALESCE(o.demand, 0) AS demand, COALESCE(o.migrant_out, 0) AS migrant_out,
       CASE WHEN COALESCE(o.demand, 0) > 0 THEN o.migrant_out * 100.0::DOUBLE / o.demand END AS outflow_rate,
       COALESCE(d.admissions, 0) AS admissions, COALESCE(d.received, 0) AS received, COALESCE(g.gaps, 0) AS gaps,
       EXISTS (SELECT 1 FROM bs WHERE bs.code = c.code) AS has_boundary
FROM codes c LEFT JOIN o ON o.code = c.code LEFT JOIN d ON d.code = c.code LEFT JOIN g ON g.code = c.code"""

SPECIALTY_TRAVEL_DISTANCE = COHORT + ",\n" + BOUNDARY_SUMMARY.lstrip() + """,
c AS (SELECT code, (min(min_lon) + min(max_lon)) / 2 AS lon, (min(min_lat) + min(max_lat)) / 2 AS lat
      FROM bs GROUP BY code HAVING count(*) = 1),
m AS (
  SELECT f.specialty,
    CASE WHEN co.code IS NOT NULL AND cd.code IS NOT NULL THEN
      2 * 6371.0088 * asin(sqrt(pow(sin((radians(cd.lat) - radians(co.lat)) / 2), 2)
        + cos(radians(co.lat)) * cos(radians(cd.lat)) * pow(sin((radians(cd.lon) - radians(co.lon)) / 2), 2)))
    END AS km
  FROM cohort f LEFT JOIN c co ON co.code = f.origin LEFT JOIN c cd ON cd.code = f.destination
  WHERE f.is_migrant
)
SELECT specialty, count(*) AS migrant, count(km) AS measured, avg(km) AS mean_km, max(km) AS max_km
FROM m GROUP BY specialty"""

FACILITY_CATCHMENT = COHORT + ",\n" + BOUNDARY_SUMMARY.lstrip() + """,
c AS (SELECT code, (min(min_lon) + min(max_lon)) / 2 AS lon, (min(min_lat) + min(max_lat)) / 2 AS lat
      FROM bs GROUP BY code HAVING count(*) = 1),
m AS (
  SELECT f.cnes, f.origin, f.is_migrant,
    CASE WHEN f.is_migrant AND co.code IS NOT NULL AND cd.code IS NOT NULL THEN
      2 * 6371.0088 * asin(sqrt(pow(sin((radians(cd.lat) - radians(co.lat)) / 2), 2)
        + cos(radians(co.lat)) * cos(radians(cd.lat)) * pow(sin((radians(cd.lon) - radians(co.lon)) / 2), 2)))
    END AS km
  FROM cohort f LEFT JOIN c co ON co.code = f.origin LEFT JOIN c cd ON cd.code = f.destination
  WHERE f.cnes IS NOT NULL
)
SELECT cnes, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS from_elsewhere,
       count(DISTINCT origin) AS origins, avg(km) AS mean_km, max(km) AS max_km
FROM m GROUP BY cnes"""

OUTFLOW_MAP_LAYER = COHORT + _OUTFLOW + """,
shapes AS (
  SELECT substr(codarea, 1, 6) AS code, CAST(json_transform(
    CASE WHEN geom_type = 'Polygon' THEN '[' || coordinates || ']' ELSE coordinates END, '[[[["DOUBLE"]]]]'
  ) AS DOUBLE[][][][]) AS geometry FROM malha_municipal
)
SELECT o.origin, COALESCE(m.nome, bs.geo_name, 'Desconhecido') AS place_name, o.demand, o.migrant,
       COALESCE(o.outflow_rate, 0.0) AS outflow_rate, shapes.geometry
FROM o JOIN bs ON bs.code = o.origin JOIN shapes ON shapes.code = o.origin
LEFT JOIN municipios m ON starts_with(CAST(m.id AS VARCHAR), o.origin)"""

BYPASSED_CARE = COHORT + ",\n" + BOUNDARY_SUMMARY.lstrip() + """,
c AS (SELECT code, (min(min_lon) + min(max_lon)) / 2 AS lon, (min(min_lat) + min(max_lat)) / 2 AS lat
      FROM bs GROUP BY code HAVING count(*) = 1),
treats AS (SELECT DISTINCT specialty, destination FROM cohort WHERE specialty IS NOT NULL AND destination IN (SELECT code FROM c)),
km AS (
  SELECT o.code AS origin, d.code AS destination,
    2 * 6371.0088 * asin(sqrt(pow(sin((radians(d.lat) - radians(o.lat)) / 2), 2)
      + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(o.lon)) / 2), 2))) AS km
  FROM (SELECT * FROM c WHERE code IN (SELECT origin FROM cohort WHERE is_migrant)) o,
       (SELECT * FROM c WHERE code IN (SELECT destination FROM treats)) d
),
m AS (
  SELECT f.origin, f.specialty, km.km, count(*) AS n FROM cohort f JOIN km USING (origin, destination)
  WHERE f.is_migrant AND f.specialty IS NOT NULL GROUP BY ALL
),
near AS (
  SELECT o.origin, o.specialty, min({'km': km.km, 'code': t.destination}) AS near
  FROM (SELECT DISTINCT origin, specialty FROM m) o JOIN treats t USING (specialty)
  JOIN km ON km.origin = o.origin AND km.destination = t.destination GROUP BY ALL
)
SELECT m.origin, m.specialty, CAST(sum(n) AS BIGINT) AS measured, near.code AS nearest, near.km AS nearest_km,
       CAST(COALESCE(sum(n) FILTER (m.km > near.km), 0) AS BIGINT) AS bypassed, sum(n * (m.km - near.km)) / sum(n) AS extra_km
FROM m JOIN near USING (origin, specialty) GROUP BY ALL"""
