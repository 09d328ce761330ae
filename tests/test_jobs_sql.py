"""Quality, map, option and report jobs against their reference SQL."""

import json

import pytest

from careflow.plans import geo, geo_sql, quality, quality_sql, reports, reports_sql
from careflow.sources.sinks import read_csv
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("ingest_admissions", quality.ingest_admissions, quality_sql.INGEST_ADMISSIONS),
    ("dedupe_admissions", quality.dedupe_admissions, quality_sql.DEDUPE_ADMISSIONS),
    ("data_quality_profile", quality.data_quality_profile, quality_sql.DATA_QUALITY_PROFILE),
    ("unmatched_codes", quality.unmatched_codes, quality_sql.UNMATCHED_CODES),
    ("hospital_conflicts", quality.hospital_conflicts, quality_sql.HOSPITAL_CONFLICTS),
    ("resubmission_changes", quality.resubmission_changes, quality_sql.RESUBMISSION_CHANGES),
    ("late_arrivals", quality.late_arrivals, quality_sql.LATE_ARRIVALS),
    ("specialty_name_merges", quality.specialty_name_merges, quality_sql.SPECIALTY_NAME_MERGES),
    ("corrected_flows", quality.corrected_flows, quality_sql.CORRECTED_FLOWS),
    ("outflow_map_layer", geo.outflow_map_layer, geo_sql.OUTFLOW_MAP_LAYER),
    ("load_place_names", geo.load_place_names, geo_sql.LOAD_PLACE_NAMES),
    ("load_boundaries", geo.load_boundaries, geo_sql.LOAD_BOUNDARIES),
    ("choropleth_table", geo.choropleth_table, geo_sql.CHOROPLETH_TABLE),
    ("choropleth_full_map", geo.choropleth_full_map, geo_sql.CHOROPLETH_FULL_MAP),
    ("travel_distance", geo.travel_distance, geo_sql.TRAVEL_DISTANCE),
    ("bypassed_care", geo.bypassed_care, geo_sql.BYPASSED_CARE),
    ("municipality_summary", geo.municipality_summary, geo_sql.MUNICIPALITY_SUMMARY),
    ("filter_options", reports.filter_options, reports_sql.FILTER_OPTIONS),
    ("known_states", reports.known_states, reports_sql.KNOWN_STATES),
    ("place_options", reports.place_options, reports_sql.PLACE_OPTIONS),
    ("city_cohort_kpi", reports.city_cohort_kpi, reports_sql.CITY_COHORT_KPI),
    ("outflow_report_export", reports.outflow_report_export, reports_sql.OUTFLOW_REPORT_EXPORT),
    ("hub_report", reports.hub_report, reports_sql.HUB_REPORT),
    ("gap_report", reports.gap_report, reports_sql.GAP_REPORT),
    ("report_bundle_export", reports.report_bundle_export, reports_sql.REPORT_BUNDLE_EXPORT),
    ("state_report_sets", reports.state_report_sets, reports_sql.STATE_REPORT_SETS),
    ("kpi_display", reports.kpi_display, reports_sql.KPI_DISPLAY),
    ("analysis_bundle", reports.analysis_bundle, reports_sql.ANALYSIS_BUNDLE),
]

ORDERED = {"outflow_report_export", "hub_report", "gap_report", "data_quality_profile"}


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name, job, query):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), duckdb_result(base, query), ordered=name in ORDERED)


def test_specialty_travel_distance(spark, sf001):
    from careflow.plans import geo as g

    assert_same_rows(g.specialty_travel_distance(spark, sf001), duckdb_result(sf001, geo_sql.SPECIALTY_TRAVEL_DISTANCE))


def test_map_layer_keeps_geometry(spark, sf001):
    from careflow.plans import geo as g

    layer = g.choropleth_map_layer(spark, sf001)
    table = g.choropleth_table(spark, sf001)
    assert layer.columns == table.columns + ["geometry"]
    assert layer.count() == table.count()
    row = layer.where("geometry is not null").first()
    assert row is not None and len(row["geometry"][0][0][0]) == 2


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_facility_catchment(spark, request, tables):
    from careflow.plans import geo as g

    base = request.getfixturevalue(tables)
    assert_same_rows(g.facility_catchment(spark, base), duckdb_result(base, geo_sql.FACILITY_CATCHMENT))


def test_map_features_are_geojson(spark, sf001, scratch):
    layer = geo.outflow_map_layer(spark, sf001, f"{scratch}/features")
    features = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/features").collect()]
    written = {f["properties"]["code"]: (f["properties"]["rate"], f["geometry"]["coordinates"]) for f in features}
    assert written == {r["origin"]: (r["outflow_rate"], r["geometry"]) for r in layer.collect()}


def test_state_report_set_files(spark, sf001, scratch):
    rows = reports.state_report_sets(spark, sf001, ("SP",), scratch)
    assert {r["state"] for r in rows.select("state").distinct().collect()} == {"SP"}
    years = reports.year_window_job(spark, sf001).first()
    folder = f"{scratch}/relatorio_sih_SP_{years['year_min']}_{years['year_max']}"
    hubs = read_csv(spark, f"{folder}/Polos Receptores").collect()
    assert hubs[0].asDict().keys() == {"Mun. Destino", "Admissões Totais", "Pacientes de Fora"}
    received = [int(r["Pacientes de Fora"]) for r in hubs]
    assert received == sorted(received, reverse=True) and len(received) <= 20
    gaps = read_csv(spark, f"{folder}/Vazios Assistenciais")
    assert gaps.columns == ["Municipio", "Especialidade", "Volume Deslocado"]
