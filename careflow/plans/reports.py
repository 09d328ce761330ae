"""Jobs behind the filter panel, the exported reports and the analysis bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import analyses as A
from careflow.operators import options as O
from careflow.operators import reports as R
from careflow.plans.analyses import year_window as year_window_job
from careflow.plans.flows import CohortFilter, cohort, year_window
from careflow.session import reliable_checkpoint
from careflow.sources.places import read_place_names
from careflow.sources.sinks import REPORT_SET_NAME, work_dir, write_ranking_csv, write_report_set
from careflow.sources.tables import read_admissions, read_flow_inputs, read_specialties, table_path


def _names(spark, base_dir) -> DataFrame:
    return read_place_names(spark, table_path(base_dir, "municipios"))


def _default(spark, base_dir):
    inputs = read_flow_inputs(spark, base_dir)
    c = cohort(inputs.admissions, inputs.facilities, inputs.specialties)
    return c


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domains of the filter panel as (facet, value) rows."""
    adm = read_admissions(spark, table_path(base_dir, "internacoes"))
    return O.filter_options(
        adm, read_specialties(spark, table_path(base_dir, "especialidade")), year_window_job(spark, base_dir)
    )


def known_states(spark, base_dir):
    """Origin state prefixes that are real state codes, with abbreviations."""
    return O.known_states(spark, read_admissions(spark, table_path(base_dir, "internacoes")).frame)


def place_options(spark, base_dir, states=("29", "35")):
    """Labelled municipality choices for the city filter, in the chosen states."""
    return O.place_options(_names(spark, base_dir), states)


def city_cohort_kpi(spark, base_dir, labels=None, top_k: int = 3):
    """KPI of the default cohort restricted to the chosen cities.

    Without ``labels``, the cities are the ``top_k`` busiest home
    municipalities, labelled from the name lookup.
    """
    inputs = read_flow_inputs(spark, base_dir)
    if labels is None:
        codes = A.top_origins(inputs.admissions.frame, top_k)
        labels = [r["label"] for r in O.labels_for_codes(_names(spark, base_dir), codes).collect()]
    spec = CohortFilter(years=year_window(inputs.admissions.frame), cities=tuple(labels))
    c = cohort(inputs.admissions, inputs.facilities, inputs.specialties, spec=spec)
    return A.kpi_totals(c.flows)


def outflow_report(spark, base_dir):
    """Labelled top-20 outflow ranking with the rate as text."""
    c = _default(spark, base_dir)
    return R.outflow_report(A.outflow_by_origin(c.flows), _names(spark, base_dir))


def outflow_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled top-20 outflow ranking, written as CSV named by the year window."""
    c = _default(spark, base_dir)
    report = reliable_checkpoint(R.outflow_report(A.outflow_by_origin(c.flows), _names(spark, base_dir)))
    write_ranking_csv(R.with_headers(report, R.OUTFLOW_HEADERS), out_dir or work_dir(spark, "export"), (c.year_min, c.year_max))
    return report


def hub_report(spark, base_dir):
    """Labelled top-20 receiving municipalities."""
    c = _default(spark, base_dir)
    return R.hub_report(A.receiving_hubs(c.flows), _names(spark, base_dir))


def gap_report(spark, base_dir):
    """Every service gap, labelled with the municipality name."""
    c = _default(spark, base_dir)
    return R.gap_report(A.service_gaps(c.flows), _names(spark, base_dir))


def report_bundle_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both labelled rankings, written as one report set named by the year window."""
    c = _default(spark, base_dir)
    names = _names(spark, base_dir)
    outflow, hubs = reliable_checkpoint(A.outflow_by_origin(c.flows)), reliable_checkpoint(A.receiving_hubs(c.flows))
    sheets = {
        R.OUTFLOW_SHEET: R.with_headers(R.outflow_report(outflow, names), R.OUTFLOW_HEADERS),
        R.HUB_SHEET: R.with_headers(R.hub_report(hubs, names), R.HUB_HEADERS),
    }
    write_report_set(sheets, out_dir or work_dir(spark, "report-set"), (c.year_min, c.year_max))
    return R.report_bundle(outflow, hubs, names)


def kpi_display(spark, base_dir):
    """Headline figures formatted for display."""
    return R.kpi_display(A.kpi_totals(_default(spark, base_dir).flows))


def analysis_bundle(spark: SparkSession, base_dir: str, spec: CohortFilter | None = None) -> DataFrame:
    """Year window and the five analyses under one filter, as one long table."""
    inputs = read_flow_inputs(spark, base_dir)
    c = cohort(inputs.admissions, inputs.facilities, inputs.specialties, spec=spec)
    years = c.year_min, c.year_max
    if years == (None, None):  # without a year filter, the years that the rows cover
        years = c.flows.agg(F.min("year"), F.max("year")).first()
    return R.analysis_bundle(c.flows, *years)


def state_report_sets(
    spark: SparkSession, base_dir: str, states: tuple[str, ...] = (), out_dir: str | None = None
) -> DataFrame:
    """The labelled reports of every home state and of the country, written as one report set each."""
    c = _default(spark, base_dir)
    reports = reliable_checkpoint(R.state_report_sets(c.flows, _names(spark, base_dir), states))
    out_dir = out_dir or work_dir(spark, "state-reports")
    sets: dict[str | None, dict[str, DataFrame]] = {}
    for state, sheet in reports.select("state", "sheet").distinct().collect():
        columns, headers = R.STATE_SHEETS[sheet]
        rows = reports.where(F.col("state").eqNullSafe(F.lit(state)) & (F.col("sheet") == sheet)).orderBy("position")
        sets.setdefault(state, {})[sheet] = R.with_headers(rows.select(*columns), headers)
    for state, sheets in sets.items():
        prefix = REPORT_SET_NAME if state is None else f"{REPORT_SET_NAME}_{state}"
        write_report_set(sheets, out_dir, (c.year_min, c.year_max), prefix=prefix)
    return reports.drop("position")
