"""How streams compute and save the results that they publish."""

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from careflow.sources.tables import ADMISSIONS_SCHEMA, FACILITIES_SCHEMA, SPECIALTIES_SCHEMA
from careflow.streaming import jobs


def test_a_result_is_computed_by_many_tasks_and_written_as_one_file(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    jobs.publish(spark.range(0, 80, 1, 8).withColumn("task", task("id")), scratch)
    result = jobs.read_published(spark, scratch)
    assert result.count() == 80 and result.select("task").distinct().count() == 8
    assert len(result.inputFiles()) == 1


def test_a_row_per_month_needs_few_partitions_of_state(spark, scratch):
    spark.createDataFrame([], ADMISSIONS_SCHEMA).write.parquet(f"{scratch}/files")
    facilities, specialties = (spark.createDataFrame([], s) for s in (FACILITIES_SCHEMA, SPECIALTIES_SCHEMA))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        folders = jobs.StreamFolders(f"{scratch}/checkpoint", f"{scratch}/output")
        assert jobs.run_monthly_counts(spark, f"{scratch}/files", facilities, specialties, folders).count() == 0
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = [d for d in os.listdir(f"{scratch}/checkpoint/monthly_counts/state/0") if d.isdigit()]
    assert len(state) == jobs.MONTH_PARTITIONS
