"""Reference SQL (DuckDB) for the filter panel, the reports and the bundle."""

from careflow.plans.analyses_sql import COHORT, FLOWS
from careflow.plans.quality_sql import CORRECTED_FLOWS

# The 27 state codes and abbreviations, as a SQL VALUES list.
_STATES = """(VALUES ('11','RO'),('12','AC'),('13','AM'),('14','RR'),('15','PA'),('16','AP'),('17','TO'),
  ('21','MA'),('22','PI'),('23','CE'),('24','RN'),('25','PB'),('26','PE'),('27','AL'),('28','SE'),('29','BA'),
  ('31','MG'),('32','ES'),('33','RJ'),('35','SP'),('41','PR'),('42','SC'),('43','RS'),('50','MS'),('51','MT'),
  ('52','GO'),('53','DF')) AS s(state_code, state)"""

FILTER_OPTIONS = """
WITH y AS (SELECT COALESCE(CAST(max(year(dt_inter)) AS BIGINT), 2023) AS y FROM internacoes)
SELECT DISTINCT 'specialty' AS facet, descricao AS value FROM especialidade WHERE descricao IS NOT NULL
UNION ALL SELECT DISTINCT 'sex', sexo FROM internacoes WHERE sexo IS NOT NULL
UNION ALL SELECT DISTINCT 'state', substr(munic_res, 1, 2) FROM internacoes WHERE munic_res IS NOT NULL
UNION ALL SELECT 'year_min', CAST(y - 4 AS VARCHAR) FROM y
UNION ALL SELECT 'year_max', CAST(y AS VARCHAR) FROM y"""

KNOWN_STATES = """
SELECT s.state_code, s.state FROM """ + _STATES + """
WHERE s.state_code IN (SELECT substr(munic_res, 1, 2) FROM internacoes WHERE munic_res IS NOT NULL)"""

PLACE_OPTIONS = """
SELECT substr(CAST(id AS VARCHAR), 1, 6) AS code, substr(CAST(id AS VARCHAR), 1, 6) || ' - ' || nome AS label
FROM municipios WHERE substr(CAST(id AS VARCHAR), 1, 2) IN ('29', '35')"""

CITY_COHORT_KPI = COHORT + """,
top AS (SELECT munic_res AS code FROM internacoes WHERE munic_res IS NOT NULL
        GROUP BY munic_res ORDER BY count(*) DESC, munic_res LIMIT 3),
labelled AS (SELECT DISTINCT t.code FROM top t JOIN municipios m ON substr(CAST(m.id AS VARCHAR), 1, 6) = t.code),
c AS (SELECT * FROM cohort WHERE origin IN (SELECT code FROM labelled))
SELECT count(*) AS total, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       COALESCE(count(CASE WHEN is_migrant THEN 1 END)::DOUBLE / NULLIF(count(*), 0) * 100, 0.0) AS migrant_pct
FROM c"""

_NAMES = "names AS (SELECT substr(CAST(id AS VARCHAR), 1, 6) AS code, nome AS name FROM municipios)"

OUTFLOW_REPORT_EXPORT = COHORT + """,
o AS (
  SELECT origin, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
         count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
  FROM cohort GROUP BY origin HAVING count(*) > 50 ORDER BY outflow_rate DESC, origin NULLS LAST LIMIT 20
), """ + _NAMES + """
SELECT CASE WHEN o.origin IS NOT NULL THEN o.origin || ' - ' || COALESCE(n.name, 'Desconhecido') END AS place,
       o.demand, o.migrant, printf('%.2f', o.outflow_rate) || '%' AS outflow_pct
FROM o LEFT JOIN names n ON n.code = o.origin
ORDER BY o.outflow_rate DESC, o.origin NULLS LAST, place NULLS LAST"""

HUB_REPORT = COHORT + """,
h AS (
  SELECT destination, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
  FROM cohort GROUP BY destination ORDER BY received DESC, destination NULLS LAST LIMIT 20
), """ + _NAMES + """
SELECT CASE WHEN h.destination IS NOT NULL THEN h.destination || ' - ' || COALESCE(n.name, 'Desconhecido') END AS place,
       h.admissions, h.received
FROM h LEFT JOIN names n ON n.code = h.destination
ORDER BY h.received DESC, h.destination NULLS LAST, place NULLS LAST"""

GAP_REPORT = COHORT + """,
g AS (
  SELECT origin, specialty, count(*) AS displaced FROM cohort GROUP BY origin, specialty
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
), """ + _NAMES + """
SELECT CASE WHEN g.origin IS NOT NULL THEN g.origin || ' - ' || COALESCE(n.name, 'Desconhecido') END AS place,
       g.specialty, g.displaced
FROM g LEFT JOIN names n ON n.code = g.origin
ORDER BY g.displaced DESC, place NULLS LAST, g.specialty NULLS LAST"""

REPORT_BUNDLE_EXPORT = COHORT + """,
o AS (
  SELECT origin, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
         count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
  FROM cohort GROUP BY origin HAVING count(*) > 50 ORDER BY outflow_rate DESC, origin NULLS LAST LIMIT 20
),
h AS (
  SELECT destination, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
  FROM cohort GROUP BY destination ORDER BY received DESC, destination NULLS LAST LIMIT 20
), """ + _NAMES + """
SELECT 'Evasoes' AS sheet,
       CASE WHEN o.origin IS NOT NULL THEN o.origin || ' - ' || COALESCE(n.name, 'Desconhecido') END AS place,
       o.demand AS total, o.migrant, printf('%.2f', o.outflow_rate) || '%' AS outflow_pct
FROM o LEFT JOIN names n ON n.code = o.origin
UNION ALL
SELECT 'Polos Receptores',
       CASE WHEN h.destination IS NOT NULL THEN h.destination || ' - ' || COALESCE(n.name, 'Desconhecido') END,
       h.admissions, h.received, NULL
FROM h LEFT JOIN names n ON n.code = h.destination"""

KPI_DISPLAY = COHORT + """,
k AS (SELECT count(*) AS total, count(CASE WHEN is_migrant THEN 1 END) AS migrant FROM cohort)
SELECT replace(format('{:,}', total), ',', '.') AS total_text, replace(format('{:,}', migrant), ',', '.') AS migrant_text,
       printf('%.2f', COALESCE(migrant::DOUBLE / NULLIF(total, 0) * 100, 0.0)) || '%' AS migrant_pct_text
FROM k"""

ANALYSIS_BUNDLE = COHORT + """,
y AS (SELECT y - 4 AS year_min, y AS year_max FROM win),
k AS (SELECT count(*) AS total, count(CASE WHEN is_migrant THEN 1 END) AS migrant FROM cohort)
SELECT 'years' AS section, NULL AS k1, NULL AS k2, 'year_min' AS metric, CAST(year_min AS DOUBLE) AS value FROM y
UNION ALL SELECT 'years', NULL, NULL, 'year_max', year_max FROM y
UNION ALL SELECT 'kpi', NULL, NULL, 'total', total FROM k
UNION ALL SELECT 'kpi', NULL, NULL, 'migrant', migrant FROM k
UNION ALL SELECT 'kpi', NULL, NULL, 'migrant_pct', COALESCE(migrant::DOUBLE / NULLIF(total, 0) * 100, 0.0) FROM k
UNION ALL SELECT 'monthly', CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0'), NULL, 'local',
  count(CASE WHEN is_local THEN 1 END) FROM cohort GROUP BY year, month
UNION ALL SELECT 'monthly', CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0'), NULL, 'migrant',
  count(CASE WHEN is_migrant THEN 1 END) FROM cohort GROUP BY year, month
UNION ALL SELECT 'outflow', origin, NULL, 'demand', count(*) FROM cohort GROUP BY origin HAVING count(*) > 50
UNION ALL SELECT 'outflow', origin, NULL, 'migrant', count(CASE WHEN is_migrant THEN 1 END) FROM cohort
  GROUP BY origin HAVING count(*) > 50
UNION ALL SELECT 'outflow', origin, NULL, 'outflow_rate', count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*)
  FROM cohort GROUP BY origin HAVING count(*) > 50
UNION ALL SELECT 'gaps', origin, specialty, 'displaced', count(*) FROM cohort GROUP BY origin, specialty
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
UNION ALL SELECT 'hubs', destination, NULL, 'admissions', count(*) FROM cohort GROUP BY destination
UNION ALL SELECT 'hubs', destination, NULL, 'received', count(CASE WHEN is_migrant THEN 1 END) FROM cohort GROUP BY destination"""

# The same analyses over the corrected flows.
MONTHLY_PUBLICATION = ANALYSIS_BUNDLE.replace(FLOWS, " flows AS (" + CORRECTED_FLOWS + ")").replace(
    "FROM internacoes),\ncohort", "FROM (SELECT admitted_on AS dt_inter FROM flows)),\ncohort"
)

STATE_REPORT_SETS = COHORT + """,
r AS (
  SELECT cohort.*, NULL AS state FROM cohort
  UNION ALL SELECT cohort.*, s.state FROM cohort JOIN """ + _STATES + """ ON s.state_code = substr(origin, 1, 2)
),
o AS (
  SELECT state, origin, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
         count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
  FROM r GROUP BY state, origin HAVING count(*) > 50
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY outflow_rate DESC, origin NULLS LAST) <= 20
),
h AS (
  SELECT state, destination, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
  FROM r GROUP BY state, destination
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY received DESC, destination NULLS LAST) <= 20
),
g AS (
  SELECT state, origin, specialty, count(*) AS displaced FROM r GROUP BY state, origin, specialty
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
), """ + _NAMES + """
SELECT state, 'Evasoes' AS sheet, origin || ' - ' || COALESCE(n.name, 'Desconhecido') AS place, NULL AS specialty,
       demand AS total, migrant, printf('%.2f', outflow_rate) || '%' AS outflow_pct
FROM o LEFT JOIN names n ON n.code = origin
UNION ALL SELECT state, 'Polos Receptores', destination || ' - ' || COALESCE(n.name, 'Desconhecido'), NULL, admissions, received, NULL
FROM h LEFT JOIN names n ON n.code = destination
UNION ALL SELECT state, 'Vazios Assistenciais', origin || ' - ' || COALESCE(n.name, 'Desconhecido'), specialty, displaced, NULL, NULL
FROM g LEFT JOIN names n ON n.code = origin"""
