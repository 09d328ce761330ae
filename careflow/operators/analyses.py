"""The core analyses: totals, monthly series, outflow, service gaps, hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import (
    count_local,
    count_migrant,
    month_start,
    outflow_rate,
    period_label,
    share_pct,
)

# Origins need more than this many admissions to be ranked by outflow.
OUTFLOW_MIN_DEMAND = 50
# A service gap needs at least this many admissions and no local one.
GAP_MIN_DEMAND = 10
# Number of specialties in the gap-volume chart.
GAP_TOP_SPECIALTIES = 10


def flow_counts(flows: DataFrame, *keys: str) -> DataFrame:
    """Rows, local rows and migrant rows per group of ``keys``.

    NULL keys form their own groups. Rows with an unknown origin or
    destination count in ``total`` but in neither of the other two.
    """
    aggs = [
        F.count(F.lit(1)).alias("total"),
        count_local().alias("local"),
        count_migrant().alias("migrant"),
    ]
    return flows.groupBy(*keys).agg(*aggs) if keys else flows.agg(*aggs)


def kpi_totals(flows: DataFrame) -> DataFrame:
    """One row, also for an empty cohort: total, migrant and the migrant share in percent."""
    return flows.agg(
        F.count(F.lit(1)).alias("total"), count_migrant().alias("migrant")
    ).select("total", "migrant", share_pct("migrant", "total").alias("migrant_pct"))


def monthly_series(flows: DataFrame) -> DataFrame:
    """Local and migrant rows per (year, month) present, in date order."""
    counts = flow_counts(flows.where(F.col("year").isNotNull()), "year", "month")
    return counts.select(
        period_label("year", "month").alias("period"), "local", "migrant"
    ).orderBy("period")


def outflow_by_origin(flows: DataFrame, min_demand: int = OUTFLOW_MIN_DEMAND) -> DataFrame:
    """Share of each origin's admissions treated elsewhere, for origins above ``min_demand``."""
    counts = flow_counts(flows, "origin").where(F.col("total") > min_demand)
    return counts.select(
        "origin",
        F.col("total").alias("demand"),
        "migrant",
        outflow_rate("migrant", "total").alias("outflow_rate"),
    ).orderBy(F.desc("outflow_rate"), F.asc_nulls_last("origin"))


def service_gaps(flows: DataFrame, min_demand: int = GAP_MIN_DEMAND) -> DataFrame:
    """(origin, specialty name) pairs with no local admission and at least ``min_demand`` rows.

    ``displaced`` is the whole demand of the pair, including rows whose
    destination is unknown.
    """
    counts = flow_counts(flows, "origin", "specialty")
    return (
        counts.where((F.col("local") == 0) & (F.col("total") >= min_demand))
        .select("origin", "specialty", F.col("total").alias("displaced"))
        .orderBy(F.desc("displaced"), F.asc_nulls_last("origin"), F.asc_nulls_last("specialty"))
    )


def receiving_hubs(flows: DataFrame) -> DataFrame:
    """Admissions and migrant admissions per destination, most migrants first."""
    counts = flow_counts(flows, "destination")
    return counts.select(
        "destination", F.col("total").alias("admissions"), F.col("migrant").alias("received")
    ).orderBy(F.desc("received"), F.asc_nulls_last("destination"))


def gap_volume_by_specialty(gaps: DataFrame, k: int = GAP_TOP_SPECIALTIES) -> DataFrame:
    """The ``k`` specialties with the most displaced patients, listed smallest first."""
    volumes = (
        gaps.where(F.col("specialty").isNotNull())
        .groupBy("specialty")
        .agg(F.sum("displaced").cast("long").alias("displaced"))
    )
    top = volumes.orderBy(F.desc("displaced"), F.asc("specialty")).limit(k)
    return top.orderBy("displaced", "specialty")


def origin_monthly_history(flows: DataFrame) -> DataFrame:
    """Rows, local and migrant rows per (origin, year, month), every group kept."""
    return flow_counts(flows, "origin", "year", "month").orderBy(
        F.asc_nulls_last("origin"), F.asc_nulls_last("year"), F.asc_nulls_last("month")
    )


def origin_drilldown(flows: DataFrame, code: str) -> DataFrame:
    """Whole monthly history of one home municipality, NULL dates as their own month."""
    counts = flow_counts(flows.where(F.col("origin") == F.lit(code)), "year", "month")
    return counts.select(
        "year", "month", "local", "migrant", month_start("year", "month").alias("month_start")
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def most_frequent_origin(admissions: DataFrame) -> str | None:
    """The non-NULL home municipality with the most admission rows (ties: smaller code)."""
    row = (
        admissions.where(F.col("munic_res").isNotNull())
        .groupBy("munic_res")
        .count()
        .orderBy(F.desc("count"), "munic_res")
        .first()
    )
    return row["munic_res"] if row else None


def top_origins(admissions: DataFrame, k: int) -> list[str]:
    """The ``k`` non-NULL home municipalities with the most rows (a top-k report)."""
    rows = (
        admissions.where(F.col("munic_res").isNotNull())
        .groupBy("munic_res")
        .count()
        .orderBy(F.desc("count"), "munic_res")
        .limit(k)
        .collect()
    )
    return [r["munic_res"] for r in rows]
