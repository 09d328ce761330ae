"""How rows are grouped by admission number: in tasks of bounded size, whatever the files and the numbers are like."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careflow.operators import quality
from careflow.sources.tables import ADMISSIONS_SCHEMA
from tests.test_plans import plan_text


def _admissions(spark, numbers):
    """Made-up admissions with the given numbers; each row is loaded a second after the one before it."""
    start = dt.datetime(2024, 1, 1)
    rows = [(n, None, None, str(i), "01", 5, "1", f"2024{1 + i % 12:02d}", start + dt.timedelta(seconds=i)) for i, n in enumerate(numbers)]
    return spark.createDataFrame(rows, ADMISSIONS_SCHEMA)


@pytest.mark.parametrize("summarize", [quality.latest_versions, quality.version_changes])
def test_rows_are_dealt_out_before_they_are_sorted(spark, monkeypatch, summarize):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 40)
    tree = plan_text(summarize(_admissions(spark, [str(i) for i in range(2000)]))).split("\n\n")[0]
    # The plan is printed from its result down to its source.
    assert tree.count("Exchange") == 1 and "Sort" not in tree[tree.index("Exchange"):]


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 40)
    latest = quality.latest_versions(_admissions(spark, [str(i) for i in range(2000)]))
    assert latest.groupBy(F.spark_partition_id()).count().count() == 50


def test_a_very_frequent_number_is_combined_where_it_is_read(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 400)
    rows = _admissions(spark, ["7", None, "7", None, *map(str, range(100, 104))] * 100)
    latest = {r["n_aih"]: r["cnes"] for r in quality.latest_versions(rows).collect()}
    assert latest == {"7": "794", None: "795", "100": "796", "101": "797", "102": "798", "103": "799"}
    tree = plan_text(quality.latest_versions(rows)).split("\n\n")[0]
    assert "Union" in tree and "Sort" in tree[tree.rindex("Exchange"):]
