"""Incremental, restartable merge of admission batches into a current table.

A target folder holds the rows of each batch as delivered, in ``rows/batch=<id>``,
and ``merged``, a table with the id of every batch that arrived whole. A batch
is a processing month or a streaming micro-batch. Merging one writes its own
rows and nothing else. The current rows are the latest version of each admission number over all
merged batches, so they don't depend on the order in which batches came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from careflow.operators.quality import ADMISSION_COLUMNS, latest_versions
from careflow.sources.tables import ADMISSIONS_SCHEMA

BATCHES_SCHEMA = StructType([*ADMISSIONS_SCHEMA.fields, StructField("batch", StringType())])


class MergeTarget:
    """A table of current admissions, made of batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._merged: set[str] | None = None

    def merged_batches(self) -> set[str]:
        """Ids of the batches that the table holds, read once and kept up to date here."""
        if self._merged is None:
            try:
                self._merged = {r["batch"] for r in self.spark.read.schema("batch string").parquet(f"{self.path}/merged").collect()}
            except AnalysisException as error:
                if "PATH_NOT_FOUND" not in str(error):
                    raise
                self._merged = set()
        return self._merged

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge one batch; returns False if the table has it already.

        A batch whose writing was stopped half-way is not read, and is written anew when it comes again.
        """
        if batch_id in self.merged_batches():
            return False
        rows.select(*ADMISSION_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/rows/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch string").coalesce(1).write.mode("append").parquet(f"{self.path}/merged")
        self._merged.add(batch_id)
        return True

    def current(self) -> DataFrame:
        """The current table: one row per admission number."""
        merged = sorted(self.merged_batches())
        if not merged:
            return self.spark.createDataFrame([], ADMISSIONS_SCHEMA)
        rows = self.spark.read.schema(BATCHES_SCHEMA).parquet(f"{self.path}/rows").where(F.col("batch").isin(merged))
        return latest_versions(rows.select(*ADMISSION_COLUMNS))


def merge_by_processing_month(admissions: DataFrame, target: MergeTarget) -> DataFrame:
    """Merge ``admissions`` one ``competencia`` at a time, in ascending order.

    Months that the target has already are skipped, so a stopped run
    resumes from the first month not yet merged. The distinct months (one
    value per processing month) are the only thing read back to the driver.
    """
    months = [r[0] for r in admissions.select("competencia").distinct().orderBy("competencia").collect()]
    done = target.merged_batches()
    for month in months:
        if month not in done:
            target.merge(month, admissions.where(F.col("competencia") == F.lit(month)))
    return target.current()


def incremental_merge_admissions(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge every processing month of the admissions table into a current table."""
    from careflow.sources.sinks import work_dir
    from careflow.sources.tables import read_admissions, table_path

    target = MergeTarget(spark, target_path or f"{work_dir(spark, 'merge')}/current")
    return merge_by_processing_month(read_admissions(spark, table_path(base_dir, "internacoes")).frame, target)
