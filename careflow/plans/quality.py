"""Jobs that ingest, de-duplicate and profile raw admission records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from careflow.operators import quality as Q
from careflow.plans.analyses import read_flows, write_flows
from careflow.sources.boundaries import boundary_summary, read_boundary_table
from careflow.sources.places import read_place_names
from careflow.sources.sinks import work_dir
from careflow.sources.tables import ADMISSIONS_SCHEMA, read_admissions, read_facilities, read_specialties, table_path

VALIDATED_COLUMNS = (*Q.ADMISSION_COLUMNS, "reason")
QUARANTINE_SCHEMA = StructType([*ADMISSIONS_SCHEMA.fields, StructField("reason", StringType())])


def _admissions(spark, base_dir) -> DataFrame:
    return read_admissions(spark, table_path(base_dir, "internacoes")).frame


def write_ingest(validated: DataFrame, admissions_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows partitioned by admission month and failed rows to quarantine.

    Returns the row count per reason (NULL for valid rows), counted in the
    written tables.
    """
    validated = validated.withColumn("admission_month", F.date_format("dt_inter", "yyyyMM"))
    valid = validated.where(F.col("reason").isNull()).drop("reason")
    valid.write.mode("overwrite").partitionBy("admission_month").parquet(admissions_path)
    validated.where(F.col("reason").isNotNull()).drop("admission_month").write.mode("overwrite").parquet(quarantine_path)
    written = read_ingested(validated.sparkSession, admissions_path, quarantine_path)
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def read_ingested(spark: SparkSession, admissions_path: str, quarantine_path: str) -> DataFrame:
    valid = spark.read.schema(ADMISSIONS_SCHEMA).parquet(admissions_path).select(*Q.ADMISSION_COLUMNS).withColumn(
        "reason", F.lit(None).cast("string")
    )
    return valid.unionByName(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(*VALIDATED_COLUMNS))


def ingest_admissions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every admission row, write valid and quarantined rows, return both with reasons.

    The number of rows per reason (NULL for valid rows) is written beside them, to ``counts``.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    validated = Q.validate_admissions(_admissions(spark, base_dir))
    counts = write_ingest(validated, f"{out_dir}/admissions", f"{out_dir}/quarantine")
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    return read_ingested(spark, f"{out_dir}/admissions", f"{out_dir}/quarantine")


def dedupe_admissions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The current admissions table: one latest version per admission number, written and read back."""
    out_path = out_path or f"{work_dir(spark, 'current')}/admissions"
    Q.latest_versions(_admissions(spark, base_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def data_quality_profile(spark, base_dir):
    """Rows, NULLs, distinct values and malformed values of each admission column."""
    return Q.data_quality_profile(
        _admissions(spark, base_dir), read_specialties(spark, table_path(base_dir, "especialidade"))
    )


def unmatched_codes(spark, base_dir):
    """Admission codes matching no facility, specialty, place name or boundary, with row counts."""
    return Q.unmatched_codes(
        _admissions(spark, base_dir),
        read_facilities(spark, table_path(base_dir, "hospital")),
        read_specialties(spark, table_path(base_dir, "especialidade")),
        read_place_names(spark, table_path(base_dir, "municipios")),
        boundary_summary(read_boundary_table(spark, table_path(base_dir, "malha_municipal"))).select("code"),
    )


def hospital_conflicts(spark, base_dir):
    """Facility codes listed more than once and the admission rows they add."""
    return Q.hospital_conflicts(read_facilities(spark, table_path(base_dir, "hospital")), _admissions(spark, base_dir))


def resubmission_changes(spark, base_dir):
    """Admission numbers delivered more than once and the fields that changed."""
    return Q.resubmission_changes(_admissions(spark, base_dir))


def late_arrivals(spark, base_dir):
    """Rows per processing month by delay since the admission month."""
    return Q.late_arrivals(_admissions(spark, base_dir))


def specialty_name_merges(spark, base_dir):
    """Specialty names held by several codes and the admissions they merge."""
    return Q.specialty_name_merges(read_specialties(spark, table_path(base_dir, "especialidade")), _admissions(spark, base_dir))


def corrected_flows(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One repaired flow per admission number, written by year like the flows table and read back."""
    flows = Q.corrected_flows(
        Q.latest_versions(_admissions(spark, base_dir)),
        read_facilities(spark, table_path(base_dir, "hospital")),
        read_specialties(spark, table_path(base_dir, "especialidade")),
    )
    return read_flows(spark, write_flows(flows, out_path or f"{work_dir(spark, 'corrected')}/flows"))
