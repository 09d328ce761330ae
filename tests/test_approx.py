"""Approximate aggregates stay within their stated bounds of the exact answers."""

import math

from careflow.plans import network as jobs
from careflow.plans.analyses_sql import COHORT
from tests.compare import duckdb_result


def test_distinct_origins_within_bounds(spark, sf001):
    exact = duckdb_result(sf001, COHORT + """
        SELECT destination, count(*) AS received, count(DISTINCT origin) AS origins
        FROM cohort WHERE is_migrant GROUP BY destination""")
    truth = {r.destination: (r.received, r.origins) for r in exact.itertuples()}
    got = {r["destination"]: (r["received"], r["origins_est"]) for r in jobs.approx_distinct_origins(spark, sf001).collect()}
    assert set(got) == set(truth)
    within10 = 0
    for d, (received, est) in got.items():
        n_true = truth[d][1]
        assert received == truth[d][0]
        if n_true <= 10:
            assert est == n_true
        assert abs(est - n_true) <= 0.25 * n_true
        within10 += abs(est - n_true) <= 0.10 * n_true
    assert within10 >= 0.95 * len(got)


def test_age_quantiles_within_rank_tolerance(spark, sf001):
    ages = duckdb_result(sf001, COHORT + """
        SELECT specialty, list(age ORDER BY age) AS ages FROM cohort WHERE specialty IS NOT NULL GROUP BY specialty""")
    truth = {r.specialty: list(r.ages) for r in ages.itertuples()}
    for row in jobs.approx_age_quantiles(spark, sf001).collect():
        values = truth[row["specialty"]]
        n = len(values)
        assert row["n"] == n
        for q, got in ((0.5, row["age_p50"]), (0.9, row["age_p90"])):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_heavy_pairs_within_bounds(spark, sf001):
    pairs = duckdb_result(sf001, COHORT + """
        SELECT origin, destination, count(*) AS c FROM cohort WHERE is_migrant GROUP BY 1, 2""")
    m = pairs["c"].sum()
    counts = {(r.origin, r.destination): r.c for r in pairs.itertuples()}
    got = {(r["origin"], r["destination"]): r["admissions_est"] for r in jobs.heavy_od_pairs(spark, sf001).collect()}
    for key, c in counts.items():
        if c >= 0.001 * m:
            assert key in got
        if c < 0.0005 * m:
            assert key not in got
    for key, est in got.items():
        assert counts[key] <= est <= counts[key] + 0.0005 * m
