"""The monthly run: correct the admissions and publish the analyses after each processing month.

A publication is one file, so it appears whole, and names its processing
month. Readers take the newest; a month that has one is not published again,
and a stopped run goes on with the first month that has none.

The admissions are read once per run, however many months it publishes. They are
reduced to changes: in which month a version of an admission starts or stops
to count. The changes are summed for each group that the analyses report on, so
that a month's publication takes work in proportion to places, not to admissions
or to pairs of places.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import quality as Q
from careflow.operators import reports as R
from careflow.plans.flows import DEFAULT_AGE_RANGE, DEFAULT_LATEST_YEAR, DEFAULT_WINDOW_YEARS
from careflow.session import reliable_checkpoint
from careflow.sources.sinks import work_dir
from careflow.sources.tables import FlowInputs, read_flow_inputs

PUBLICATION_SCHEMA = "as_of string, section string, k1 string, k2 string, metric string, value double"


def flow_changes(inputs: FlowInputs) -> DataFrame:
    """Corrected admissions gained or lost per processing month, by everything the analyses group by.

    ``in_age_range`` marks those that the default filter keeps.
    """
    flows = Q.corrected_flows(
        Q.version_changes(inputs.admissions.frame), inputs.facilities, inputs.specialties, keep=("as_of", "change")
    )
    in_range = F.coalesce(F.col("age").between(*DEFAULT_AGE_RANGE), F.lit(False)) if inputs.admissions.has_age else F.lit(True)
    keys = ("as_of", "year", "month", "origin", "destination", "specialty", "in_age_range")
    return flows.withColumn("in_age_range", in_range).groupBy(*keys).agg(F.sum("change").alias("change")).where("change != 0")


def count_changes(changes: DataFrame) -> DataFrame:
    """``changes`` summed for each group of the analyses, per processing month, admission year and ``in_age_range``."""
    dated = changes.withColumn("admitted", F.col("year"))
    return R.bundle_counts(dated, F.col("change"), by=("as_of", "admitted", "in_age_range"))


def latest_years(counts: DataFrame) -> dict[str, int]:
    """The latest admission year among the admissions that count, as of each processing month."""
    totals = counts.where(" and ".join(f"{flag} = 1" for flag in R.BUNDLE_FLAGS))
    yearly: dict[str, dict[int, int]] = defaultdict(dict)
    for row in totals.groupBy("as_of", "admitted").agg(F.sum("total").alias("change")).collect():
        yearly[row["as_of"]][row["admitted"]] = row["change"]
    years: Counter[int] = Counter()
    latest = {}
    for month in sorted(yearly):
        years.update({year: n for year, n in yearly[month].items() if year is not None})
        latest[month] = max((year for year, n in years.items() if n > 0), default=DEFAULT_LATEST_YEAR)
    return latest


def publish_months(inputs: FlowInputs, path: str) -> None:
    """Publish the analyses as of every processing month that has no publication at ``path`` yet."""
    spark = inputs.admissions.frame.sparkSession
    published = spark.createDataFrame([], PUBLICATION_SCHEMA)
    published.write.mode("append").parquet(path)  # the first run finds a table too
    done = {r["as_of"] for r in spark.read.schema(PUBLICATION_SCHEMA).parquet(path).select("as_of").distinct().collect()}
    months = {r[0] for r in inputs.admissions.frame.select("competencia").distinct().collect()}
    if months <= done:
        return
    counts = reliable_checkpoint(count_changes(flow_changes(inputs)))
    latest = latest_years(counts)
    year_max = DEFAULT_LATEST_YEAR
    for month in sorted(months):
        year_max = latest.get(month, year_max)
        if month in done:
            continue
        year_min = year_max - (DEFAULT_WINDOW_YEARS - 1)
        so_far = counts.where((F.col("as_of") <= month) & F.col("in_age_range") & F.col("admitted").between(year_min, year_max))
        bundle = R.bundle_of_counts(R.add_up_counts(so_far), year_min, year_max)
        bundle.select(F.lit(month).alias("as_of"), "*").coalesce(1).write.mode("append").parquet(path)


def read_publication(spark: SparkSession, path: str) -> DataFrame:
    """The newest publication at ``path``."""
    published = spark.read.schema(PUBLICATION_SCHEMA).parquet(path)
    newest = published.agg(F.max("as_of")).first()[0]
    return published.where(F.col("as_of") == newest).drop("as_of")


def monthly_publication(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the dashboard's analyses, on corrected admissions, after each processing month; returns the last."""
    path = out_path or f"{work_dir(spark, 'publication')}/analyses"
    publish_months(read_flow_inputs(spark, base_dir), path)
    return read_publication(spark, path)
