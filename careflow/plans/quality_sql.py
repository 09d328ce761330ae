"""Reference SQL (DuckDB) for the ingest, de-duplication and profiling jobs."""

# Validation of each raw admission: the first failed check names the reason.
INGEST_ADMISSIONS = """
SELECT *, CASE
    WHEN n_aih IS NULL OR NOT regexp_full_match(n_aih, '[0-9]{13}') THEN 'no_number'
    WHEN dt_inter IS NULL THEN 'no_date'
    WHEN munic_res IS NULL OR NOT regexp_full_match(munic_res, '[0-9]{6}') THEN 'bad_origin'
    WHEN cnes IS NULL OR NOT regexp_full_match(cnes, '[0-9]{7}') THEN 'bad_facility'
    WHEN espec IS NULL THEN 'no_specialty'
    WHEN idade IS NOT NULL AND (idade < 0 OR idade > 130) THEN 'bad_age'
  END AS reason
FROM internacoes"""

# Latest version of each admission number.
DEDUPE_ADMISSIONS = """
SELECT n_aih, dt_inter, munic_res, cnes, espec, idade, sexo, competencia, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY n_aih ORDER BY loaded_at DESC NULLS LAST, competencia DESC NULLS LAST,
      dt_inter DESC NULLS LAST, munic_res DESC NULLS LAST, cnes DESC NULLS LAST, espec DESC NULLS LAST,
      idade DESC NULLS LAST, sexo DESC NULLS LAST) AS rn
  FROM internacoes)
WHERE rn = 1"""

INCREMENTAL_MERGE_ADMISSIONS = DEDUPE_ADMISSIONS

DATA_QUALITY_PROFILE = """
WITH p AS (
  SELECT 1 AS pos, 'n_aih' AS column_name, count(*) AS rows, count(*) - count(n_aih) AS nulls,
         count(DISTINCT n_aih) AS distinct_values,
         count(CASE WHEN NOT regexp_full_match(n_aih, '[0-9]{13}') THEN 1 END) AS invalid FROM internacoes
  UNION ALL SELECT 2, 'dt_inter', count(*), count(*) - count(dt_inter), count(DISTINCT dt_inter), 0 FROM internacoes
  UNION ALL SELECT 3, 'munic_res', count(*), count(*) - count(munic_res), count(DISTINCT munic_res),
         count(CASE WHEN NOT regexp_full_match(munic_res, '[0-9]{6}') THEN 1 END) FROM internacoes
  UNION ALL SELECT 4, 'cnes', count(*), count(*) - count(cnes), count(DISTINCT cnes),
         count(CASE WHEN NOT regexp_full_match(cnes, '[0-9]{7}') THEN 1 END) FROM internacoes
  UNION ALL SELECT 5, 'espec', count(*), count(*) - count(espec), count(DISTINCT espec),
         count(CASE WHEN espec IS NOT NULL AND espec NOT IN (SELECT espec FROM especialidade WHERE espec IS NOT NULL) THEN 1 END)
         FROM internacoes
  UNION ALL SELECT 6, 'idade', count(*), count(*) - count(idade), count(DISTINCT idade),
         count(CASE WHEN idade < 0 OR idade > 120 THEN 1 END) FROM internacoes
  UNION ALL SELECT 7, 'sexo', count(*), count(*) - count(sexo), count(DISTINCT sexo),
         count(CASE WHEN sexo NOT IN ('1', '3') THEN 1 END) FROM internacoes
  UNION ALL SELECT 8, 'competencia', count(*), count(*) - count(competencia), count(DISTINCT competencia),
         count(CASE WHEN NOT regexp_full_match(competencia, '[0-9]{4}(0[1-9]|1[0-2])') THEN 1 END) FROM internacoes
  UNION ALL SELECT 9, 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at), 0 FROM internacoes
)
SELECT column_name, rows, nulls, distinct_values, invalid FROM p ORDER BY pos"""

UNMATCHED_CODES = """
WITH f AS (SELECT 'facility' AS kind, cnes AS code, count(*) AS rows FROM internacoes
           WHERE cnes IS NOT NULL AND cnes NOT IN (SELECT cnes FROM hospital WHERE cnes IS NOT NULL) GROUP BY cnes),
s AS (SELECT 'specialty', espec, count(*) FROM internacoes
      WHERE espec IS NOT NULL AND espec NOT IN (SELECT espec FROM especialidade WHERE espec IS NOT NULL) GROUP BY espec),
n AS (SELECT 'name', munic_res, count(*) FROM internacoes
      WHERE munic_res IS NOT NULL AND munic_res NOT IN (SELECT substr(CAST(id AS VARCHAR), 1, 6) FROM municipios WHERE id IS NOT NULL)
      GROUP BY munic_res),
b AS (SELECT 'boundary', munic_res, count(*) FROM internacoes
      WHERE munic_res IS NOT NULL AND munic_res NOT IN (SELECT substr(codarea, 1, 6) FROM malha_municipal WHERE codarea IS NOT NULL)
      GROUP BY munic_res)
SELECT * FROM f UNION ALL SELECT * FROM s UNION ALL SELECT * FROM n UNION ALL SELECT * FROM b"""

HOSPITAL_CONFLICTS = """
WITH l AS (SELECT cnes, count(*) AS listings, count(DISTINCT munic_mov) AS municipalities
           FROM hospital GROUP BY cnes HAVING count(*) > 1),
a AS (SELECT cnes, count(*) AS n FROM internacoes GROUP BY cnes)
SELECT l.cnes, l.listings, l.municipalities, COALESCE(a.n, 0) AS admissions,
       COALESCE(a.n, 0) * (l.listings - 1) AS extra_rows
FROM l LEFT JOIN a ON a.cnes = l.cnes"""

RESUBMISSION_CHANGES = """
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY n_aih ORDER BY loaded_at DESC NULLS LAST, competencia DESC NULLS LAST,
      dt_inter DESC NULLS LAST, munic_res DESC NULLS LAST, cnes DESC NULLS LAST, espec DESC NULLS LAST,
      idade DESC NULLS LAST, sexo DESC NULLS LAST) AS last_rn,
    row_number() OVER (PARTITION BY n_aih ORDER BY loaded_at ASC NULLS FIRST, competencia ASC NULLS FIRST,
      dt_inter ASC NULLS FIRST, munic_res ASC NULLS FIRST, cnes ASC NULLS FIRST, espec ASC NULLS FIRST,
      idade ASC NULLS FIRST, sexo ASC NULLS FIRST) AS first_rn
  FROM internacoes
),
c AS (SELECT n_aih, count(*) AS copies,
             count(DISTINCT (dt_inter, munic_res, cnes, espec, idade, sexo, competencia, loaded_at)) AS versions
      FROM internacoes GROUP BY n_aih HAVING count(*) > 1),
f AS (SELECT * FROM r WHERE first_rn = 1),
l AS (SELECT * FROM r WHERE last_rn = 1)
SELECT c.n_aih, c.copies, c.versions,
  list_filter([
    CASE WHEN f.dt_inter IS DISTINCT FROM l.dt_inter THEN 'dt_inter' END,
    CASE WHEN f.munic_res IS DISTINCT FROM l.munic_res THEN 'munic_res' END,
    CASE WHEN f.cnes IS DISTINCT FROM l.cnes THEN 'cnes' END,
    CASE WHEN f.espec IS DISTINCT FROM l.espec THEN 'espec' END,
    CASE WHEN f.idade IS DISTINCT FROM l.idade THEN 'idade' END,
    CASE WHEN f.sexo IS DISTINCT FROM l.sexo THEN 'sexo' END], lambda x: x IS NOT NULL) AS changed
FROM c JOIN f ON f.n_aih = c.n_aih JOIN l ON l.n_aih = c.n_aih"""

LATE_ARRIVALS = """
WITH t AS (
  SELECT competencia,
    CAST(substr(competencia, 1, 4) AS INTEGER) * 12 + CAST(substr(competencia, 5, 2) AS INTEGER)
      - (year(dt_inter) * 12 + month(dt_inter)) AS lag, dt_inter
  FROM internacoes
)
SELECT competencia, CASE WHEN dt_inter IS NULL THEN 'no_date' WHEN lag < 0 THEN 'early'
  WHEN lag <= 1 THEN 'on_time' WHEN lag <= 6 THEN 'late' ELSE 'very_late' END AS bucket, count(*) AS rows
FROM t GROUP BY 1, 2"""

SPECIALTY_NAME_MERGES = """
WITH s AS (SELECT descricao AS specialty, list_sort(list(DISTINCT espec)) AS codes FROM especialidade
           WHERE descricao IS NOT NULL GROUP BY descricao HAVING count(DISTINCT espec) > 1)
SELECT s.specialty, s.codes,
       (SELECT count(*) FROM internacoes i WHERE list_contains(s.codes, i.espec)) AS admissions
FROM s"""

CORRECTED_FLOWS = "WITH d AS (" + DEDUPE_ADMISSIONS + """),
t AS (
  SELECT *, trim(munic_res, ' ') AS place, trim(cnes, ' ') AS facility, trim(espec, ' ') AS code FROM d
),
c AS (
  SELECT *, CASE WHEN regexp_full_match(place, '[0-9]{7}') THEN substr(place, 1, 6) ELSE place END AS place6,
         CASE WHEN regexp_full_match(code, '[0-9]') AND code NOT IN (SELECT espec FROM especialidade)
              THEN '0' || code ELSE code END AS code2
  FROM t
),
h AS (SELECT cnes, min(munic_mov) AS munic_mov FROM hospital GROUP BY cnes HAVING count(DISTINCT munic_mov) = 1)
SELECT c.n_aih AS admission_id, c.dt_inter AS admitted_on, year(c.dt_inter) AS year, month(c.dt_inter) AS month,
       CASE WHEN regexp_full_match(place6, '[0-9]{6}') AND substr(place6, 1, 2) IN (
         '11', '12', '13', '14', '15', '16', '17', '21', '22', '23', '24', '25', '26', '27', '28', '29', '31', '32',
         '33', '35', '41', '42', '43', '50', '51', '52', '53') THEN place6 END AS origin,
       CASE WHEN regexp_full_match(facility, '[0-9]{7}') THEN h.munic_mov END AS destination,
       e.espec AS specialty_code, e.descricao AS specialty,
       CASE WHEN idade BETWEEN 0 AND 120 THEN idade END AS age, CASE WHEN sexo IN ('1', '3') THEN sexo END AS sex
FROM c LEFT JOIN h ON h.cnes = c.facility LEFT JOIN especialidade e ON e.espec = c.code2"""
