"""Incremental merge: equals the one-pass de-duplication, resumes, and ignores replays."""

import os

from careflow.operators.quality import latest_versions
from careflow.plans.merge import MergeTarget, merge_by_processing_month
from careflow.plans.quality_sql import DEDUPE_ADMISSIONS
from careflow.sources.tables import read_admissions, table_path
from tests.compare import assert_same_rows, duckdb_result


def test_merge_equals_dedupe_and_is_idempotent(spark, odd, scratch):
    adm = read_admissions(spark, table_path(odd, "internacoes")).frame
    months = sorted(r[0] for r in adm.select("competencia").distinct().collect())
    expected = duckdb_result(odd, DEDUPE_ADMISSIONS)
    target = MergeTarget(spark, os.path.join(scratch, "t"))
    # Merge the later half first, stop, then resume in a new session object.
    for m in months[len(months) // 2:]:
        target.merge(m, adm.where(adm.competencia == m))
    resumed = MergeTarget(spark, os.path.join(scratch, "t"))
    result = merge_by_processing_month(adm, resumed)
    assert_same_rows(result, expected)
    assert resumed.merge(months[0], adm.where(adm.competencia == months[0])) is False
    assert_same_rows(resumed.current(), expected)


def test_latest_version_tie_rules(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 5)
    # Made-up resubmissions of one admission number.
    rows = [
        ("1", dt.date(2024, 1, 1), "110001", "1", "01", 5, "1", "202401", t),
        ("1", dt.date(2024, 1, 1), "110001", "2", "01", 5, "1", "202402", t),
        ("1", dt.date(2024, 1, 1), None, "3", "01", 5, "1", "202402", t),
        ("2", None, "110001", "1", "01", None, "1", "202401", t),
        ("2", None, "110001", "1", "01", None, "1", "202401", t),
    ]
    ddl = ("n_aih string, dt_inter date, munic_res string, cnes string, espec string, idade int, sexo string, "
           "competencia string, loaded_at timestamp")
    got = {r["n_aih"]: tuple(r) for r in latest_versions(spark.createDataFrame(rows, ddl)).collect()}
    assert got["1"][3] == "2" and got["1"][7] == "202402"
    assert got["2"] == rows[3]


def test_ingest_writes_partitioned_valid_rows_and_counts_reasons(spark, odd, scratch):
    from careflow.operators.quality import validate_admissions
    from careflow.plans.quality import read_ingested, write_ingest
    from careflow.plans.quality_sql import INGEST_ADMISSIONS

    adm = read_admissions(spark, table_path(odd, "internacoes")).frame
    valid_path, quarantine_path = os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine")
    counts = {r["reason"]: r["rows"] for r in write_ingest(validate_admissions(adm), valid_path, quarantine_path).collect()}
    expected = duckdb_result(odd, INGEST_ADMISSIONS)
    assert counts == expected["reason"].fillna("<valid>").value_counts().rename({"<valid>": None}).to_dict()
    assert all(d.startswith("admission_month=") for d in os.listdir(valid_path) if not d.startswith(("_", ".")))
    assert_same_rows(read_ingested(spark, valid_path, quarantine_path), expected)
