"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

import contextlib
import io

from careflow.plans import analyses, reports


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cohort_date_range_is_pushed_into_the_scan(spark, sf001):
    text = plan_text(analyses.outflow_by_origin(spark, sf001))
    assert "GreaterThanOrEqual(dt_inter" in text and "LessThan(dt_inter" in text


def test_dimensions_are_broadcast(spark, sf001):
    text = plan_text(analyses.kpi_totals(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(analyses.kpi_totals(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("loaded_at" in s or "competencia" in s for s in scans)


def test_core_analyses_run_without_python(spark, sf001):
    for job in (analyses.monthly_series, analyses.service_gaps, analyses.receiving_hubs, reports.analysis_bundle):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_bundle_reads_admissions_once(spark, sf001):
    text = plan_text(reports.analysis_bundle(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "internacoes.parquet" in line]
    assert len(scans) == 1
