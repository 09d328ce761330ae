"""Lasting shifts in the monthly outflow of municipalities."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Shortest stretch between two shifts, in months that have rows.
MIN_MONTHS = 6
# Totals that differ by less count as equal.
TIE = 1e-6


def _log_term(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """part * ln(part / whole), and 0 where there is no part."""
    return part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, whole, 1))


def best_cuts(rows: np.ndarray, migrant: np.ndarray, min_months: int = MIN_MONTHS) -> list[int]:
    """Months before which to cut a series so that the outflow rate is steady within each stretch.

    A stretch costs twice the negative log-likelihood of its months under one common rate, a cut costs twice the
    logarithm of the number of months. Of equally good ways the one with fewer cuts counts, then the one whose first different cut comes earlier.
    """
    months = len(rows)
    n, m = (np.concatenate([[0], np.cumsum(x)]) for x in (rows, migrant))
    # From the last month backwards: the cost of the rest, its number of cuts, and its first cut.
    cost, cuts, first = np.full(months + 1, np.inf), np.zeros(months + 1, int), np.full(months + 1, months)
    for start in range(months - min(min_months, months), -1, -1):
        ends = np.append(np.arange(start + min_months, months - min_months + 1), months)
        size, sent = n[ends] - n[start], m[ends] - m[start]
        total = -2 * (_log_term(sent, size) + _log_term(size - sent, size))
        later = ends < months
        total[later] += cost[ends[later]] + 2 * math.log(months)
        number = np.where(later, cuts[ends] + 1, 0)
        equal = np.flatnonzero(total <= total.min() + TIE)
        best = min(equal, key=lambda k: (number[k], ends[k]))
        cost[start], cuts[start], first[start] = total[best], number[best], ends[best]
    found, at = [], 0
    while months and (at := int(first[at])) < months:
        found.append(at)
    return found


def outflow_shifts(flows: DataFrame, min_rows: int = 50) -> DataFrame:
    """(origin, year, month, rate_before, rate_after): the months from which an origin's outflow stays higher or lower.

    Uses the dated rows with both municipalities, of origins with more than ``min_rows`` of them. The rates are those of
    the whole stretches before and after the shift, in percent. Rows are counted per month before the
    series of an origin, with a row for each month, comes to one task.
    """
    known = flows.where("year is not null and month is not null and origin is not null and destination is not null")
    monthly = known.groupBy("origin", "year", "month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("origin") != F.col("destination")).alias("migrant"))
    total = F.sum("rows").over(Window.partitionBy("origin"))
    monthly = monthly.withColumn("total", total).where(F.col("total") > min_rows).drop("total")

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["year", "month"], ignore_index=True)
        cuts = best_cuts(series["rows"].to_numpy(), series["migrant"].to_numpy())
        bounds = np.array([0, *cuts])
        rates = np.add.reduceat(series["migrant"].to_numpy(), bounds) * 100 / np.add.reduceat(series["rows"].to_numpy(), bounds)
        return series.loc[cuts, ["origin", "year", "month"]].assign(rate_before=rates[:-1], rate_after=rates[1:])

    return monthly.groupBy("origin").applyInPandas(shifts, "origin string, year long, month long, rate_before double, rate_after double")
