"""Reference SQL for the cohort analyses, written for DuckDB.

Each constant states, as plain SQL over the source tables (``internacoes``,
``hospital``, ``especialidade``), what the Spark job of the same name
returns. The tests run both and compare results.
"""

# The flows view: admissions left-joined with facilities and specialties.
FLOWS = """
flows AS (
  SELECT i.n_aih AS admission_id, i.dt_inter AS admitted_on,
         CAST(year(i.dt_inter) AS BIGINT) AS year, CAST(month(i.dt_inter) AS BIGINT) AS month,
         i.munic_res AS origin, h.munic_mov AS destination, i.espec AS specialty_code,
         e.descricao AS specialty, i.idade AS age, i.sexo AS sex, i.cnes AS cnes
  FROM internacoes i
  LEFT JOIN hospital h ON i.cnes = h.cnes
  LEFT JOIN especialidade e ON i.espec = e.espec
)"""

# The default cohort: five years ending at the latest admission year, ages 0-120.
COHORT = (
    "WITH"
    + FLOWS
    + """,
win AS (SELECT COALESCE(CAST(max(year(dt_inter)) AS BIGINT), 2023) AS y FROM internacoes),
cohort AS (
  SELECT f.*,
         CASE WHEN f.origin IS NULL OR f.destination IS NULL THEN NULL ELSE f.origin = f.destination END AS is_local,
         CASE WHEN f.origin IS NULL OR f.destination IS NULL THEN NULL ELSE f.origin <> f.destination END AS is_migrant
  FROM flows f, win
  WHERE f.year BETWEEN win.y - 4 AND win.y AND f.age BETWEEN 0 AND 120
)
"""
)

BUILD_FLOWS = "WITH" + FLOWS + """
SELECT admission_id, admitted_on, year, month, origin, destination, specialty_code, specialty, age, sex
FROM flows"""

COHORT_FLOWS = COHORT + """
SELECT admission_id, admitted_on, year, month, origin, destination, specialty_code, specialty,
       age, sex, is_local, is_migrant
FROM cohort"""

YEAR_WINDOW = """
SELECT y - 4 AS year_min, y AS year_max
FROM (SELECT COALESCE(CAST(max(year(dt_inter)) AS BIGINT), 2023) AS y FROM internacoes)"""

KPI_TOTALS = COHORT + """
SELECT count(*) AS total, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       COALESCE(count(CASE WHEN is_migrant THEN 1 END)::DOUBLE / NULLIF(count(*), 0) * 100, 0.0) AS migrant_pct
FROM cohort"""

MONTHLY_SERIES = COHORT + """
SELECT CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       count(CASE WHEN is_local THEN 1 END) AS local,
       count(CASE WHEN is_migrant THEN 1 END) AS migrant
FROM cohort GROUP BY year, month ORDER BY period"""

OUTFLOW_BY_ORIGIN = COHORT + """
SELECT origin, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
FROM cohort GROUP BY origin HAVING count(*) > 50
ORDER BY outflow_rate DESC, origin ASC NULLS LAST"""

SERVICE_GAPS = COHORT + """
SELECT origin, specialty, count(*) AS displaced
FROM cohort GROUP BY origin, specialty
HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
ORDER BY displaced DESC, origin ASC NULLS LAST, specialty ASC NULLS LAST"""

RECEIVING_HUBS = COHORT + """
SELECT destination, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
FROM cohort GROUP BY destination
ORDER BY received DESC, destination ASC NULLS LAST"""

GAP_VOLUME_BY_SPECIALTY = COHORT + """,
gaps AS (
  SELECT origin, specialty, count(*) AS displaced FROM cohort GROUP BY origin, specialty
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
),
vol AS (
  SELECT specialty, CAST(sum(displaced) AS BIGINT) AS displaced FROM gaps
  WHERE specialty IS NOT NULL GROUP BY specialty ORDER BY displaced DESC, specialty LIMIT 10
)
SELECT specialty, displaced FROM vol ORDER BY displaced, specialty"""

ORIGIN_MONTHLY_HISTORY = "WITH" + FLOWS + """
SELECT origin, year, month, count(*) AS total,
       count(CASE WHEN origin = destination THEN 1 END) AS local,
       count(CASE WHEN origin <> destination THEN 1 END) AS migrant
FROM flows GROUP BY origin, year, month"""

ORIGIN_DRILLDOWN = "WITH" + FLOWS + """,
busiest AS (
  SELECT munic_res AS code FROM internacoes WHERE munic_res IS NOT NULL
  GROUP BY munic_res ORDER BY count(*) DESC, munic_res LIMIT 1
)
SELECT year, month, count(CASE WHEN origin = destination THEN 1 END) AS local,
       count(CASE WHEN origin <> destination THEN 1 END) AS migrant,
       make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS month_start
FROM flows WHERE origin = (SELECT code FROM busiest)
GROUP BY year, month ORDER BY year NULLS LAST, month NULLS LAST"""

TOP_DESTINATIONS_PER_ORIGIN = COHORT + """,
pairs AS (SELECT origin, destination, count(*) AS admissions FROM cohort WHERE is_migrant GROUP BY origin, destination),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY admissions DESC, destination) AS INTEGER) AS rank,
         sum(admissions) OVER (PARTITION BY origin) AS total
  FROM pairs
)
SELECT origin, rank, destination, admissions, admissions::DOUBLE / total AS share FROM ranked WHERE rank <= 3"""

OUTFLOW_BY_STATE_MONTH = COHORT + """
SELECT substring(origin, 1, 2) AS state, year, month, count(*) AS demand,
       count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
FROM cohort GROUP BY substring(origin, 1, 2), year, month"""

OUTFLOW_RATE_YOY = COHORT + """,
y AS (
  SELECT origin, year, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
         count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
  FROM cohort GROUP BY origin, year
)
SELECT a.origin, a.year, a.demand, a.migrant, a.outflow_rate, b.outflow_rate AS prev_rate,
       a.outflow_rate - b.outflow_rate AS change
FROM y a LEFT JOIN y b ON a.origin IS NOT DISTINCT FROM b.origin AND b.year = a.year - 1"""

ROLLING_STATE_OUTFLOW = COHORT + """,
m AS (
  SELECT substring(origin, 1, 2) AS state, year, month, year * 12 + month - 1 AS idx,
         count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant
  FROM cohort WHERE origin IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.state, a.year, a.month, CAST(sum(b.demand) AS BIGINT) AS demand_12m,
       CAST(sum(b.migrant) AS BIGINT) AS migrant_12m,
       sum(b.migrant) * 100.0::DOUBLE / sum(b.demand) AS rate_12m
FROM m a JOIN m b ON a.state = b.state AND b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY a.state, a.year, a.month"""

HUB_CATCHMENT = COHORT + """
SELECT destination, count(*) AS received, count(DISTINCT origin) AS origins,
       count(CASE WHEN substring(origin, 1, 2) <> substring(destination, 1, 2) THEN 1 END) AS other_state,
       count(CASE WHEN substring(origin, 1, 2) <> substring(destination, 1, 2) THEN 1 END)::DOUBLE / count(*) AS other_state_share
FROM cohort WHERE is_migrant GROUP BY destination"""

DESTINATION_CONCENTRATION = COHORT + """,
p AS (SELECT origin, destination, count(*) AS c FROM cohort WHERE is_migrant GROUP BY origin, destination)
SELECT origin, CAST(sum(c) AS BIGINT) AS migrant, count(*) AS destinations,
       max(c)::DOUBLE / sum(c) AS top_share, sum(c * c)::DOUBLE / (sum(c)::DOUBLE * sum(c)::DOUBLE) AS hhi
FROM p GROUP BY origin"""

SPECIALTY_OUTFLOW_RATES = COHORT + """
SELECT specialty, count(*) AS demand, count(CASE WHEN is_local THEN 1 END) AS local,
       count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
FROM cohort GROUP BY specialty"""

AGE_SEX_OUTFLOW = COHORT + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, sex, count(*) AS demand,
       count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
FROM cohort GROUP BY 1, 2"""

ORIGIN_SPECIALTY_OUTFLOW = COHORT + """
SELECT origin, specialty, count(*) AS demand, count(CASE WHEN is_migrant THEN 1 END) AS migrant,
       count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS outflow_rate
FROM cohort GROUP BY origin, specialty HAVING count(*) > 50"""

FACILITY_LOAD_RANKING = COHORT + """,
f AS (
  SELECT cnes, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS from_elsewhere
  FROM cohort WHERE cnes IS NOT NULL GROUP BY cnes
)
SELECT cnes, CAST(row_number() OVER (ORDER BY admissions DESC, cnes) AS INTEGER) AS rank,
       admissions, from_elsewhere, from_elsewhere::DOUBLE / admissions AS share
FROM f ORDER BY admissions DESC, cnes LIMIT 100"""

OUTFLOW_ANOMALIES = COHORT + """,
m AS (
  SELECT origin, year, month, count(*) AS demand,
         count(CASE WHEN is_migrant THEN 1 END) * 100.0::DOUBLE / count(*) AS rate
  FROM cohort WHERE origin IS NOT NULL GROUP BY origin, year, month HAVING count(*) >= 20
),
s AS (SELECT *, avg(rate) OVER (PARTITION BY origin) AS mu, stddev_pop(rate) OVER (PARTITION BY origin) AS sd FROM m)
SELECT origin, year, month, demand, rate, (rate - mu) / sd AS z FROM s
WHERE sd > 0 AND abs((rate - mu) / sd) > 3"""

OD_MATRIX = COHORT + """
SELECT origin, destination, count(*) AS admissions,
       CASE WHEN origin IS NULL OR destination IS NULL THEN NULL ELSE origin = destination END AS is_local
FROM cohort GROUP BY origin, destination"""

STATE_OD_MATRIX = COHORT + """
SELECT substring(origin, 1, 2) AS origin_state, substring(destination, 1, 2) AS destination_state,
       count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS migrant
FROM cohort GROUP BY 1, 2"""

NET_FLOW_BALANCE = COHORT + """,
codes AS (SELECT origin AS code FROM cohort WHERE origin IS NOT NULL
          UNION SELECT destination FROM cohort WHERE destination IS NOT NULL),
s AS (SELECT origin AS code, count(*) AS n FROM cohort WHERE is_migrant GROUP BY origin),
r AS (SELECT destination AS code, count(*) AS n FROM cohort WHERE is_migrant GROUP BY destination)
SELECT c.code, COALESCE(s.n, 0) AS sent, COALESCE(r.n, 0) AS received,
       COALESCE(r.n, 0) - COALESCE(s.n, 0) AS net
FROM codes c LEFT JOIN s ON s.code = c.code LEFT JOIN r ON r.code = c.code"""

HUBS_BY_STATE = COHORT + """,
h AS (
  SELECT destination, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
  FROM cohort WHERE destination IS NOT NULL GROUP BY destination
),
r AS (
  SELECT substring(destination, 1, 2) AS state,
         CAST(row_number() OVER (PARTITION BY substring(destination, 1, 2) ORDER BY received DESC, destination) AS INTEGER) AS rank,
         destination, admissions, received
  FROM h
)
SELECT * FROM r WHERE rank <= 5"""

GAP_PERSISTENCE = COHORT + """,
g AS (
  SELECT origin, specialty, year, count(*) AS n FROM cohort GROUP BY origin, specialty, year
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
)
SELECT origin, specialty, CAST(count(*) AS INTEGER) AS gap_years, min(year) AS first_year,
       max(year) AS last_year, CAST(sum(n) AS BIGINT) AS displaced
FROM g GROUP BY origin, specialty"""

LOCAL_SERVICE_COVERAGE = COHORT + """,
p AS (
  SELECT origin, specialty, count(CASE WHEN is_local THEN 1 END) AS l FROM cohort
  WHERE origin IS NOT NULL AND specialty IS NOT NULL GROUP BY origin, specialty
)
SELECT origin, count(*) AS demanded, count(CASE WHEN l > 0 THEN 1 END) AS served,
       count(CASE WHEN l > 0 THEN 1 END)::DOUBLE / count(*) AS coverage
FROM p GROUP BY origin"""

SPECIALTY_GAPS_BY_STATE = COHORT + """,
gaps AS (
  SELECT origin, specialty, count(*) AS displaced FROM cohort GROUP BY origin, specialty
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
)
SELECT substring(origin, 1, 2) AS state, specialty, count(*) AS gaps, CAST(sum(displaced) AS BIGINT) AS displaced
FROM gaps GROUP BY 1, 2"""

GAP_DESTINATIONS = COHORT + """,
gaps AS (
  SELECT origin, specialty, count(*) AS displaced FROM cohort GROUP BY origin, specialty
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
),
d AS (
  SELECT origin, specialty, destination, count(*) AS c FROM cohort
  WHERE destination IS NOT NULL GROUP BY origin, specialty, destination
),
k AS (
  SELECT origin, specialty, CAST(sum(c) AS BIGINT) AS known,
         arg_min(destination, (-c, destination)) AS top_destination, max(c) AS top_rows
  FROM d GROUP BY origin, specialty
)
SELECT g.origin, g.specialty, g.displaced, COALESCE(k.known, 0) AS known, k.top_destination,
       k.top_rows, k.top_rows::DOUBLE / k.known AS top_share
FROM gaps g LEFT JOIN k ON g.origin IS NOT DISTINCT FROM k.origin AND g.specialty IS NOT DISTINCT FROM k.specialty"""

PERIOD_COMPARISON = "WITH" + FLOWS + """,
p AS (
  SELECT origin,
         count(CASE WHEN year BETWEEN 2020 AND 2021 THEN 1 END) AS demand_a,
         count(CASE WHEN year BETWEEN 2020 AND 2021 AND origin <> destination THEN 1 END) AS migrant_a,
         count(CASE WHEN year BETWEEN 2023 AND 2024 THEN 1 END) AS demand_b,
         count(CASE WHEN year BETWEEN 2023 AND 2024 AND origin <> destination THEN 1 END) AS migrant_b
  FROM flows WHERE age BETWEEN 0 AND 120 GROUP BY origin
)
SELECT origin, demand_a, migrant_a * 100.0::DOUBLE / demand_a AS rate_a,
       demand_b, migrant_b * 100.0::DOUBLE / demand_b AS rate_b,
       migrant_b * 100.0::DOUBLE / demand_b - migrant_a * 100.0::DOUBLE / demand_a AS change
FROM p WHERE demand_a > 50 AND demand_b > 50"""

HUB_MONTHLY_RECEIVED = COHORT + """
SELECT destination, year, month, count(*) AS admissions, count(CASE WHEN is_migrant THEN 1 END) AS received
FROM cohort WHERE destination IS NOT NULL GROUP BY destination, year, month"""

CUSTOM_COHORT_COUNTS = "WITH" + FLOWS + """
SELECT origin, specialty, count(*) AS demand,
       count(CASE WHEN origin = destination THEN 1 END) AS local,
       count(CASE WHEN origin <> destination THEN 1 END) AS migrant
FROM flows
WHERE year BETWEEN 2021 AND 2023 AND specialty IN ('Obstetricia', 'Pediatria')
  AND substring(origin, 1, 2) IN ('29', '35') AND sex IN ('3') AND age BETWEEN 15 AND 45
GROUP BY origin, specialty"""

GAP_TREND = COHORT + """,
g AS (
  SELECT origin, specialty, year, count(*) AS n FROM cohort GROUP BY origin, specialty, year
  HAVING count(CASE WHEN is_local THEN 1 END) = 0 AND count(*) >= 10
)
SELECT substring(origin, 1, 2) AS state, year, count(*) AS gaps, CAST(sum(n) AS BIGINT) AS displaced
FROM g GROUP BY 1, 2"""

HUB_DEPENDENCY = COHORT + """,
p AS (SELECT origin, destination, count(*) AS c FROM cohort WHERE is_migrant GROUP BY origin, destination),
h AS (SELECT origin, destination AS hub FROM p
      QUALIFY row_number() OVER (PARTITION BY origin ORDER BY c DESC, destination) = 1)
SELECT c.origin, c.year, h.hub, count(*) AS migrant, count(CASE WHEN c.destination = h.hub THEN 1 END) AS to_hub,
       count(CASE WHEN c.destination = h.hub THEN 1 END)::DOUBLE / count(*) AS hub_share
FROM cohort c JOIN h ON h.origin = c.origin WHERE c.is_migrant GROUP BY ALL"""

ADJUSTED_OUTFLOW = COHORT + """,
r AS (SELECT origin, is_migrant::INTEGER AS m,
             avg(is_migrant::INTEGER) OVER (PARTITION BY specialty, floor(age / 10), sex) AS share
      FROM cohort WHERE is_migrant IS NOT NULL),
o AS (SELECT origin, count(*) AS admissions, CAST(sum(m) AS BIGINT) AS migrant, sum(share) AS expected FROM r GROUP BY origin)
SELECT origin, admissions, migrant, expected, migrant / nullif(expected, 0) AS ratio,
       migrant / nullif(expected, 0) * 100 * (SELECT avg(m) FROM r) AS adjusted_rate
FROM o"""
