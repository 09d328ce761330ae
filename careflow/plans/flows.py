"""The flows table and the analysis cohort.

``build_flows`` joins admissions with facilities (for the treating
municipality) and specialties (for the specialty name). Both joins are left
joins on exact codes, so an admission with no facility or specialty match
keeps one row with NULLs, and a code listed twice in a dimension multiplies
the admission. Both dimensions are small and fixed in size, so Spark
broadcasts them and the large admissions side is not shuffled for the join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import is_local, is_migrant, month_of, year_of
from careflow.functions.states import state_code
from careflow.sources.tables import Admissions

FLOW_COLUMNS = (
    "admission_id",
    "admitted_on",
    "year",
    "month",
    "origin",
    "destination",
    "specialty_code",
    "specialty",
    "age",
    "sex",
)

# Latest admission year assumed when the data has no dated admission.
DEFAULT_LATEST_YEAR = 2023
# Width of the default analysis window in years, the latest year included.
DEFAULT_WINDOW_YEARS = 5
# Default age range of the cohort, inclusive.
DEFAULT_AGE_RANGE = (0, 120)


def build_flows(
    admissions: DataFrame,
    facilities: DataFrame,
    specialties: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Flows: one row per admission and matching facility and specialty rows.

    ``keep`` passes extra admission columns through (for example ``cnes`` or
    ``competencia``) for analyses that need them.
    """
    facility_side = facilities.select("cnes", F.col("munic_mov").alias("destination"))
    specialty_side = specialties.select("espec", F.col("descricao").alias("specialty"))
    joined = admissions.join(facility_side, on="cnes", how="left").join(
        specialty_side, on="espec", how="left"
    )
    return joined.select(
        F.col("n_aih").alias("admission_id"),
        F.col("dt_inter").alias("admitted_on"),
        year_of("dt_inter").alias("year"),
        month_of("dt_inter").alias("month"),
        F.col("munic_res").alias("origin"),
        "destination",
        F.col("espec").alias("specialty_code"),
        "specialty",
        F.col("idade").alias("age"),
        F.col("sexo").alias("sex"),
        *keep,
    )


def latest_year(admissions: DataFrame, default: int = DEFAULT_LATEST_YEAR) -> int:
    """Latest calendar year of ``dt_inter``; ``default`` without any date.

    Runs one aggregation over a single column; only the scalar reaches the
    driver. It is read anew for every job, so a job sees data that arrived before it.
    """
    latest = admissions.agg(F.max("dt_inter").alias("d")).first()["d"]
    return default if latest is None else latest.year


def year_window(admissions: DataFrame, years: int = DEFAULT_WINDOW_YEARS) -> tuple[int, int]:
    """Default analysis window: the latest year and the ``years - 1`` before it."""
    hi = latest_year(admissions)
    return hi - (years - 1), hi


def _in_list(column: Column, values) -> Column:
    return column.isin(list(values))


@dataclass(frozen=True)
class CohortFilter:
    """A filter set for the analyses. Empty tuples mean no restriction.

    ``years`` and ``ages`` are inclusive ranges (``None`` for no limit).
    ``states`` holds two-digit codes or abbreviations (``35`` or ``SP``); an
    unknown one is an error.
    ``states`` and ``cities`` restrict the home municipality only, so filtered
    receiving hubs read as "where these residents go". ``cities`` holds
    ``code - name`` labels or bare codes. Age and sex filters are skipped when
    the admissions source has no such column.
    """

    years: tuple[int, int] | None = None
    specialties: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sexes: tuple[str, ...] = ()
    ages: tuple[int, int] | None = DEFAULT_AGE_RANGE
    extra: tuple[Column, ...] = field(default=(), compare=False)

    def predicate(self, has_age: bool = True, has_sex: bool = True) -> Column | None:
        parts: list[Column] = []
        if self.years is not None:
            lo, hi = self.years
            # A range on the raw date reaches the Parquet scan; year(d) would not.
            parts.append(
                (F.col("admitted_on") >= F.lit(f"{lo:04d}-01-01").cast("date"))
                & (F.col("admitted_on") < F.lit(f"{hi + 1:04d}-01-01").cast("date"))
            )
        if self.specialties:
            parts.append(_in_list(F.col("specialty"), self.specialties))
        if self.states:
            codes = [state_code(s) for s in self.states]
            parts.append(_any([F.col("origin").startswith(c) for c in codes]))
        if self.cities:
            parts.append(_in_list(F.col("origin"), cities_to_codes(self.cities)))
        if self.sexes and has_sex:
            parts.append(_in_list(F.col("sex"), [str(s) for s in self.sexes]))
        if self.ages is not None and has_age:
            parts.append(F.col("age").between(int(self.ages[0]), int(self.ages[1])))
        parts.extend(self.extra)
        return _all(parts)


def _all(parts: list[Column]) -> Column | None:
    out = None
    for p in parts:
        out = p if out is None else out & p
    return out


def _any(parts: list[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def apply_filter(flows: DataFrame, spec: CohortFilter, has_age: bool = True, has_sex: bool = True) -> DataFrame:
    """Rows of ``flows`` that pass ``spec``; NULL values fail every test.

    The predicate is applied as is (a NULL outcome drops the row), so that
    Spark can push its date range and code tests into the Parquet scan.
    """
    pred = spec.predicate(has_age, has_sex)
    return flows if pred is None else flows.where(pred)


def flag_flows(flows: DataFrame) -> DataFrame:
    """Add ``is_local`` and ``is_migrant`` (NULL when either side is NULL)."""
    return flows.withColumns({"is_local": is_local(), "is_migrant": is_migrant()})


def cities_to_codes(labels) -> list[str]:
    """Codes from ``code - name`` labels (text before the first separator)."""
    return sorted({str(c).split(" - ", 1)[0] for c in labels})


@dataclass(frozen=True)
class Cohort:
    """Filtered flows plus the window the default filter used."""

    flows: DataFrame
    year_min: int
    year_max: int


def default_filter(admissions: Admissions | DataFrame) -> CohortFilter:
    frame = admissions.frame if isinstance(admissions, Admissions) else admissions
    return CohortFilter(years=year_window(frame))


def cohort(
    admissions: Admissions,
    facilities: DataFrame,
    specialties: DataFrame,
    spec: CohortFilter | None = None,
    keep: tuple[str, ...] = (),
) -> Cohort:
    """Build flows and apply ``spec`` (the default five-year, age 0-120 filter if omitted)."""
    if spec is None:
        spec = default_filter(admissions)
    flows = build_flows(admissions.frame, facilities, specialties, keep)
    lo, hi = spec.years if spec.years is not None else (None, None)
    return Cohort(apply_filter(flows, spec, admissions.has_age, admissions.has_sex), lo, hi)
