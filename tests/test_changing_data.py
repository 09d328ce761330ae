"""Jobs on data that grows, stops half-way, is empty or is invalid throughout."""

import pytest
from pyspark.sql import functions as F

from careflow.functions.states import state_code
from careflow.operators.quality import ADMISSION_COLUMNS, data_quality_profile, specialty_name_merges, validate_admissions
from careflow.plans import analyses, quality
from careflow.plans.flows import CohortFilter, cohort
from careflow.plans.merge import MergeTarget
from careflow.sources.tables import read_admissions, read_flow_inputs, read_specialties
from careflow.streaming.jobs import StreamFolders, run_upsert_admissions


@pytest.fixture(scope="module")
def admissions(spark, sf0001):
    return read_admissions(spark, f"{sf0001}/internacoes.parquet").frame


def test_window_follows_later_rows(spark, sf0001, scratch):
    folder = f"{scratch}/tables"
    for name in ("hospital", "especialidade"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/internacoes.parquet")
    years = F.year("dt_inter")
    # The table is a folder of files, to which the later years are added.
    rows.where(years <= 2022).write.parquet(f"{folder}/internacoes.parquet")
    assert analyses.year_window(spark, folder).first()["year_max"] == 2022
    before = analyses.kpi_totals(spark, folder).first()
    rows.where(years > 2022).write.mode("append").parquet(f"{folder}/internacoes.parquet")
    after = analyses.kpi_totals(spark, folder).first()
    assert after != before
    assert after == analyses.kpi_totals(spark, sf0001).first()


def test_half_written_batch_is_written_again(spark, admissions, scratch):
    month = admissions.where("competencia = '202001'")
    month.limit(3).select(*ADMISSION_COLUMNS).write.parquet(f"{scratch}/t/rows/batch=202001")
    target = MergeTarget(spark, f"{scratch}/t")
    assert target.current().count() == 0
    assert target.merge("202001", month)
    assert target.current().count() == month.select("n_aih").distinct().count() > 3
    assert not MergeTarget(spark, f"{scratch}/t").merge("202001", month)


def test_second_stream_adds_to_the_same_table(spark, admissions, scratch):
    for name, rows in (("a", admissions.where("competencia < '202001'")), ("b", admissions.where("competencia >= '202001'"))):
        rows.select(*ADMISSION_COLUMNS).coalesce(1).write.parquet(f"{scratch}/{name}")
        result = run_upsert_admissions(spark, f"{scratch}/{name}", StreamFolders(f"{scratch}/checkpoint-{name}", f"{scratch}/out"))
    assert result.count() == admissions.select("n_aih").distinct().count()


def test_trailing_line_break_is_invalid(admissions):
    valid = validate_admissions(admissions).where("reason is null").select(*ADMISSION_COLUMNS).limit(5)
    broken = valid.withColumn("munic_res", F.concat("munic_res", F.lit("\n")))
    assert validate_admissions(valid).where("reason is null").count() == 5
    assert validate_admissions(broken).where("reason is null").count() == 0


def test_ingest_without_a_valid_row(spark, admissions, scratch):
    invalid = admissions.limit(7).withColumn("n_aih", F.lit("x"))
    counts = quality.write_ingest(validate_admissions(invalid), f"{scratch}/valid", f"{scratch}/failed")
    assert [r["rows"] for r in counts.collect()] == [7]
    assert quality.read_ingested(spark, f"{scratch}/valid", f"{scratch}/failed").count() == 7


def test_profile_of_an_empty_table(spark, admissions, sf0001):
    rows = data_quality_profile(admissions.limit(0), read_specialties(spark, f"{sf0001}/especialidade.parquet")).collect()
    assert [tuple(r) for r in rows] == [(c, 0, 0, 0, 0) for c in ADMISSION_COLUMNS]


def test_code_listed_twice_is_no_merged_name(spark, admissions):
    names = [("01", "Clinica"), ("01", "Clinica"), ("02", "Cirurgia"), ("03", "Cirurgia"), ("03", "Cirurgia")]
    found = specialty_name_merges(spark.createDataFrame(names, "espec string, descricao string"), admissions).collect()
    count = admissions.where("espec in ('02', '03')").count()
    assert [tuple(r) for r in found] == [("Cirurgia", ["02", "03"], count)]


def test_states_by_abbreviation(spark, sf0001):
    inputs = read_flow_inputs(spark, sf0001)
    counts = [
        cohort(inputs.admissions, inputs.facilities, inputs.specialties, CohortFilter(states=(s,))).flows.count() for s in ("SP", "35")
    ]
    assert counts[0] == counts[1] > 0
    with pytest.raises(ValueError, match="unknown state"):
        state_code("XX")
