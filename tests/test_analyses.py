"""Each cohort analysis against its reference SQL, on the regular and the odd tables."""

import pytest

from careflow.plans import analyses as jobs
from careflow.plans import analyses_sql as sql
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("build_flows", jobs.build_flows_table, sql.BUILD_FLOWS),
    ("cohort_flows", jobs.cohort_flows, sql.COHORT_FLOWS),
    ("year_window", jobs.year_window, sql.YEAR_WINDOW),
    ("kpi_totals", jobs.kpi_totals, sql.KPI_TOTALS),
    ("monthly_series", jobs.monthly_series, sql.MONTHLY_SERIES),
    ("outflow_by_origin", jobs.outflow_by_origin, sql.OUTFLOW_BY_ORIGIN),
    ("service_gaps", jobs.service_gaps, sql.SERVICE_GAPS),
    ("receiving_hubs", jobs.receiving_hubs, sql.RECEIVING_HUBS),
    ("gap_volume_by_specialty", jobs.gap_volume_by_specialty, sql.GAP_VOLUME_BY_SPECIALTY),
    ("origin_monthly_history", jobs.origin_monthly_history, sql.ORIGIN_MONTHLY_HISTORY),
    ("origin_drilldown", jobs.origin_drilldown, sql.ORIGIN_DRILLDOWN),
    ("top_destinations_per_origin", jobs.top_destinations_per_origin, sql.TOP_DESTINATIONS_PER_ORIGIN),
    ("outflow_by_state_month", jobs.outflow_by_state_month, sql.OUTFLOW_BY_STATE_MONTH),
    ("outflow_rate_yoy", jobs.outflow_rate_yoy, sql.OUTFLOW_RATE_YOY),
    ("rolling_state_outflow", jobs.rolling_state_outflow, sql.ROLLING_STATE_OUTFLOW),
    ("hub_catchment", jobs.hub_catchment, sql.HUB_CATCHMENT),
    ("destination_concentration", jobs.destination_concentration, sql.DESTINATION_CONCENTRATION),
    ("specialty_outflow_rates", jobs.specialty_outflow_rates, sql.SPECIALTY_OUTFLOW_RATES),
    ("age_sex_outflow", jobs.age_sex_outflow, sql.AGE_SEX_OUTFLOW),
    ("origin_specialty_outflow", jobs.origin_specialty_outflow, sql.ORIGIN_SPECIALTY_OUTFLOW),
    ("facility_load_ranking", jobs.facility_load_ranking, sql.FACILITY_LOAD_RANKING),
    ("outflow_anomalies", jobs.outflow_anomalies, sql.OUTFLOW_ANOMALIES),
    ("od_matrix", jobs.od_matrix, sql.OD_MATRIX),
    ("state_od_matrix", jobs.state_od_matrix, sql.STATE_OD_MATRIX),
    ("net_flow_balance", jobs.net_flow_balance, sql.NET_FLOW_BALANCE),
    ("hubs_by_state", jobs.hubs_by_state, sql.HUBS_BY_STATE),
    ("gap_persistence", jobs.gap_persistence, sql.GAP_PERSISTENCE),
    ("local_service_coverage", jobs.local_service_coverage, sql.LOCAL_SERVICE_COVERAGE),
    ("specialty_gaps_by_state", jobs.specialty_gaps_by_state, sql.SPECIALTY_GAPS_BY_STATE),
    ("gap_destinations", jobs.gap_destinations, sql.GAP_DESTINATIONS),
    ("period_comparison", jobs.period_comparison, sql.PERIOD_COMPARISON),
    ("hub_monthly_received", jobs.hub_monthly_received, sql.HUB_MONTHLY_RECEIVED),
    ("custom_cohort_counts", jobs.custom_cohort_counts, sql.CUSTOM_COHORT_COUNTS),
    ("gap_trend", jobs.gap_trend, sql.GAP_TREND),
    ("hub_dependency", jobs.hub_dependency, sql.HUB_DEPENDENCY),
    ("adjusted_outflow", jobs.adjusted_outflow, sql.ADJUSTED_OUTFLOW),
]

ORDERED = {"monthly_series", "outflow_by_origin", "service_gaps", "receiving_hubs",
           "gap_volume_by_specialty", "origin_drilldown"}


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name, job, query):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), duckdb_result(base, query), ordered=name in ORDERED)
