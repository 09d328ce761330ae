"""Properties that hold for any admissions: conservation, bounds, partitioning invariance."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careflow.operators import analyses as A
from careflow.plans.analyses import default_cohort
from careflow.plans.flows import cohort
from careflow.sources.tables import admissions_from
from tests.fixtures import ADMISSIONS_DDL


def test_totals_agree_across_analyses(spark, sf001):
    flows = default_cohort(spark, sf001)
    kpi = A.kpi_totals(flows).first()
    monthly = A.monthly_series(flows).agg(F.sum("migrant"), F.sum("local")).first()
    hubs = A.receiving_hubs(flows).agg(F.sum("received"), F.sum("admissions")).first()
    assert monthly[0] == kpi["migrant"] == hubs[0]
    assert hubs[1] == kpi["total"]
    counts = A.flow_counts(flows, "origin").where("local + migrant > total").count()
    assert counts == 0
    rates = A.outflow_by_origin(flows).agg(F.min("outflow_rate"), F.max("outflow_rate")).first()
    assert 0.0 <= rates[0] <= rates[1] <= 100.0


def test_repartitioning_changes_nothing(spark, sf001):
    flows = default_cohort(spark, sf001)
    a = sorted(map(tuple, A.service_gaps(flows).collect()), key=str)
    b = sorted(map(tuple, A.service_gaps(flows.repartition(7, "specialty")).collect()), key=str)
    assert a == b


# Made-up codes for generated admissions: a few places, a padded code, a seven-digit code and NULL.
PLACES = st.sampled_from(["110001", "350001", "290001", " 35000", "3500011", None])
FACILITY = st.sampled_from(["H1", "H2", "H3", None])
ROW = st.tuples(PLACES, FACILITY, st.sampled_from(["1", "2", None]), st.one_of(st.none(), st.integers(-1, 125)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=40))
def test_outflow_counts_match_a_plain_count(spark, rows):
    day = dt.date(2023, 5, 1)
    data = [(f"{i:013d}", day, o, c, e, a, "1") for i, (o, c, e, a) in enumerate(rows)]
    adm = admissions_from(spark.createDataFrame(data, ADMISSIONS_DDL))
    facilities = spark.createDataFrame(
        [("H1", "110001", None), ("H2", "350001", None), ("H2", "290001", None)], "cnes string, munic_mov string, nome_fantasia string"
    )
    specialties = spark.createDataFrame([("1", "A"), ("2", "B")], "espec string, descricao string")
    got = {r["origin"]: (r["total"], r["local"], r["migrant"]) for r in
           A.flow_counts(cohort(adm, facilities, specialties).flows, "origin").collect()}
    where = {"H1": ["110001"], "H2": ["350001", "290001"]}
    expected = Counter()
    for origin, cnes, _, age in rows:
        if age is None or not 0 <= age <= 120:
            continue
        for dest in where.get(cnes, [None]):
            t, l, m = expected.get(origin, (0, 0, 0))
            known = origin is not None and dest is not None
            expected[origin] = (t + 1, l + int(known and origin == dest), m + int(known and origin != dest))
    assert got == dict(expected)
