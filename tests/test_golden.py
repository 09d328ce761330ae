"""Golden results on the hand-built fixture, in order."""

import datetime as dt

import pytest

from careflow.operators import analyses as A
from careflow.operators import options as O
from careflow.operators import reports as R
from careflow.plans.flows import CohortFilter, build_flows, cohort, year_window
from careflow.sources.tables import admissions_from
from tests.fixtures import ADMISSIONS_DDL, PLACE_NAMES, golden


@pytest.fixture(scope="module")
def inputs(spark):
    return golden(spark)


@pytest.fixture(scope="module")
def flows(inputs):
    adm, fac, spec = inputs
    return cohort(adm, fac, spec).flows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_year_window(inputs):
    assert year_window(inputs[0].frame) == (2019, 2023)


def test_known_states(spark, inputs):
    got = sorted(rows(O.known_states(spark, inputs[0].frame)))
    assert got == [("11", "RO"), ("29", "BA"), ("35", "SP"), ("43", "RS")]


def test_kpi(flows):
    assert rows(A.kpi_totals(flows)) == [(252, 94, 37.301587301587304)]


def test_monthly(flows):
    assert rows(A.monthly_series(flows)) == [("2023-01", 30, 50), ("2023-02", 62, 31), ("2023-04", 0, 13)]


def test_outflow(flows):
    assert rows(A.outflow_by_origin(flows)) == [
        ("110001", 64, 31, 48.4375), ("350001", 64, 2, 3.125), (None, 51, 0, 0.0)
    ]


def test_gaps(flows):
    assert rows(A.service_gaps(flows)) == [
        (None, "Surgery", 51), ("290001", "Surgery", 41), ("430001", "Children's", 12),
        ("430001", None, 11), ("110001", "Children's", 10),
    ]


def test_hubs(flows):
    assert rows(A.receiving_hubs(flows)) == [("350001", 143, 81), ("110001", 94, 13), (None, 15, 0)]


def test_gap_volume(flows):
    assert rows(A.gap_volume_by_specialty(A.service_gaps(flows))) == [("Children's", 22), ("Surgery", 92)]


def test_drilldown_ignores_filters(inputs):
    adm, fac, spec = inputs
    got = rows(A.origin_drilldown(build_flows(adm.frame, fac, spec), "110001"))
    assert got == [
        (2018, 12, 5, 0, dt.date(2018, 12, 1)), (2023, 1, 30, 0, dt.date(2023, 1, 1)),
        (2023, 2, 0, 31, dt.date(2023, 2, 1)), (2023, 4, 0, 0, dt.date(2023, 4, 1)),
    ]


def test_outflow_report_labels_and_rounding(spark, flows):
    names = spark.createDataFrame(PLACE_NAMES, "id long, nome string").selectExpr(
        "substring(cast(id as string), 1, 6) as code", "nome as name"
    )
    got = rows(R.outflow_report(A.outflow_by_origin(flows), names))
    assert got == [("110001 - Alfa", 64, 31, "48.44%"), ("350001 - São Beta", 64, 2, "3.12%"), (None, 51, 0, "0.00%")]


def test_filter_on_name_with_apostrophe(inputs):
    adm, fac, spec = inputs
    c = cohort(adm, fac, spec, CohortFilter(years=(2019, 2023), specialties=("Children's",)))
    assert c.flows.count() == 31


def test_no_age_column_skips_age_filter(spark):
    adm, fac, spec = golden(spark, drop=("idade",))
    assert not adm.has_age
    assert cohort(adm, fac, spec).flows.count() == 258


def test_no_sex_column(spark):
    adm, fac, spec = golden(spark, drop=("sexo",))
    c = cohort(adm, fac, spec, CohortFilter(years=(2019, 2023), sexes=("1",)))
    assert c.flows.count() == 252


def test_repeated_facility_doubles_rows(spark, inputs):
    adm, fac, spec = inputs
    doubled = fac.unionByName(fac.where("cnes = 'H2'"))
    assert cohort(adm, doubled, spec).flows.count() == 395


def test_empty_fact(spark, inputs):
    _, fac, spec = inputs
    empty = admissions_from(spark.createDataFrame([], ADMISSIONS_DDL))
    assert year_window(empty.frame) == (2019, 2023)
    c = cohort(empty, fac, spec)
    assert rows(A.kpi_totals(c.flows)) == [(0, 0, 0.0)]
    assert A.outflow_by_origin(c.flows).count() == 0
    assert A.monthly_series(c.flows).columns == ["period", "local", "migrant"]
    bundle = R.analysis_bundle(c.flows, c.year_min, c.year_max)
    assert {(r["section"], r["metric"], r["value"]) for r in bundle.collect()} == {
        ("years", "year_min", 2019.0), ("years", "year_max", 2023.0),
        ("kpi", "total", 0.0), ("kpi", "migrant", 0.0), ("kpi", "migrant_pct", 0.0),
    }


def test_upper_case_names_and_integer_codes(spark):
    # Made-up admissions with upper-case column names and integer codes.
    rows_int = [("1", dt.date(2023, 1, 1), 110001, 5, 1, 40, 1), ("2", dt.date(2023, 1, 2), 110001, 6, 1, 40, 3)]
    frame = spark.createDataFrame(
        rows_int, "N_AIH string, DT_INTER date, MUNIC_RES int, CNES int, ESPEC int, IDADE int, SEXO int"
    )
    adm = admissions_from(frame)
    fac = spark.createDataFrame([("5", "110001", None), ("6", "350001", None)], "cnes string, munic_mov string, nome_fantasia string")
    spec = spark.createDataFrame([("1", "Surgery")], "espec string, descricao string")
    got = rows(A.kpi_totals(cohort(adm, fac, spec).flows))
    assert got == [(2, 1, 50.0)]
