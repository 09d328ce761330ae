"""Jobs over the analysis cohort.

Each job takes a Spark session and the folder that holds the tables (one
Parquet dataset per table: ``internacoes``, ``hospital``, ``especialidade``
...), builds the flows and the cohort, and returns one result DataFrame.

The default cohort is the five calendar years ending at the latest admission
year, ages 0 to 120 (skipped when the source has no age column), and no other
restriction. Its year range is a range on the admission date, so Spark pushes
it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import analyses as A
from careflow.operators import breakdowns as B
from careflow.operators import shifts
from careflow.plans.flows import (
    DEFAULT_AGE_RANGE,
    DEFAULT_LATEST_YEAR,
    DEFAULT_WINDOW_YEARS,
    FLOW_COLUMNS,
    CohortFilter,
    apply_filter,
    build_flows,
    cohort,
    flag_flows,
)
from careflow.sources.tables import read_admissions, read_flow_inputs, table_path


def default_cohort(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    inputs = read_flow_inputs(spark, base_dir)
    return cohort(inputs.admissions, inputs.facilities, inputs.specialties, keep=keep).flows


def all_flows(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    inputs = read_flow_inputs(spark, base_dir)
    return build_flows(inputs.admissions.frame, inputs.facilities, inputs.specialties, keep)


FLOWS_TABLE_SCHEMA = (
    "admission_id string, admitted_on date, month bigint, origin string, destination string, "
    "specialty_code string, specialty string, age int, sex string, year bigint"
)


def write_flows(flows: DataFrame, path: str) -> str:
    """Write the flows table partitioned by admission year, so year filters prune folders."""
    flows.select(*FLOW_COLUMNS).write.mode("overwrite").partitionBy("year").parquet(path)
    return path


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FLOWS_TABLE_SCHEMA).parquet(path).select(*FLOW_COLUMNS)


def build_flows_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The flows table: every admission joined with its facility and specialty rows, written and read back."""
    from careflow.sources.sinks import work_dir

    out_path = out_path or f"{work_dir(spark, 'flows')}/flows"
    write_flows(all_flows(spark, base_dir), out_path)
    return read_flows(spark, out_path)


def cohort_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default cohort rows with their local and migrant flags."""
    return flag_flows(default_cohort(spark, base_dir))


def year_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default window: the latest admission year and the four before it (2023 without dates)."""
    adm = read_admissions(spark, table_path(base_dir, "internacoes")).frame
    latest = F.coalesce(F.year(F.max("dt_inter")).cast("long"), F.lit(DEFAULT_LATEST_YEAR).cast("long"))
    return adm.agg(latest.alias("year_max")).select(
        (F.col("year_max") - (DEFAULT_WINDOW_YEARS - 1)).alias("year_min"), "year_max"
    )


def kpi_totals(spark, base_dir):
    """Cohort admissions, migrant admissions and the migrant share in percent."""
    return A.kpi_totals(default_cohort(spark, base_dir))


def monthly_series(spark, base_dir):
    """Local and migrant cohort admissions per calendar month, in date order."""
    return A.monthly_series(default_cohort(spark, base_dir))


def outflow_by_origin(spark, base_dir):
    """Share of each home municipality's cohort admissions treated elsewhere (more than 50 admissions)."""
    return A.outflow_by_origin(default_cohort(spark, base_dir))


def service_gaps(spark, base_dir):
    """(home municipality, specialty name) pairs with at least 10 cohort admissions and none local."""
    return A.service_gaps(default_cohort(spark, base_dir))


def receiving_hubs(spark, base_dir):
    """Cohort admissions and patients from elsewhere per treating municipality."""
    return A.receiving_hubs(default_cohort(spark, base_dir))


def gap_volume_by_specialty(spark, base_dir):
    """The ten specialty names with the most patients displaced by service gaps."""
    return A.gap_volume_by_specialty(A.service_gaps(default_cohort(spark, base_dir)))


def origin_drilldown(spark, base_dir, code: str | None = None):
    """Monthly history of one origin over all flows; defaults to the busiest origin."""
    inputs = read_flow_inputs(spark, base_dir)
    if code is None:
        code = A.most_frequent_origin(inputs.admissions.frame)
    flows = build_flows(inputs.admissions.frame, inputs.facilities, inputs.specialties)
    return A.origin_drilldown(flows, code)


def origin_monthly_history(spark, base_dir):
    """Rows, local and migrant rows per (home municipality, year, month), unfiltered."""
    return A.origin_monthly_history(all_flows(spark, base_dir))


def top_destinations_per_origin(spark, base_dir):
    """The three main destinations of each home municipality's migrant patients."""
    return B.top_destinations_per_origin(default_cohort(spark, base_dir))


def outflow_by_state_month(spark, base_dir):
    """Monthly outflow rate per home state."""
    return B.outflow_by_state_month(default_cohort(spark, base_dir))


def outflow_rate_yoy(spark, base_dir):
    """Yearly outflow rate per home municipality and its change from the year before."""
    return B.outflow_rate_yoy(default_cohort(spark, base_dir))


def rolling_state_outflow(spark, base_dir):
    """Twelve-month rolling migrant share per home state."""
    return B.rolling_state_outflow(default_cohort(spark, base_dir))


def hub_catchment(spark, base_dir):
    """Distinct home municipalities and share from other states per receiving municipality."""
    return B.hub_catchment(default_cohort(spark, base_dir))


def destination_concentration(spark, base_dir):
    """Number of destinations, top share and Herfindahl index per home municipality."""
    return B.destination_concentration(default_cohort(spark, base_dir))


def specialty_outflow_rates(spark, base_dir):
    """Outflow rate per specialty name."""
    return B.specialty_outflow_rates(default_cohort(spark, base_dir))


def age_sex_outflow(spark, base_dir):
    """Outflow rate per ten-year age band and sex code."""
    return B.age_sex_outflow(default_cohort(spark, base_dir))


def origin_specialty_outflow(spark, base_dir):
    """Outflow rate per home municipality and specialty (more than 50 admissions)."""
    return B.origin_specialty_outflow(default_cohort(spark, base_dir))


def facility_load_ranking(spark, base_dir):
    """The 100 facilities with the most cohort admissions and their share of outside patients."""
    return B.facility_load_ranking(default_cohort(spark, base_dir, keep=("cnes",)))


def outflow_anomalies(spark, base_dir):
    """Origin months whose outflow rate is more than three deviations from the origin's mean."""
    return B.outflow_anomalies(default_cohort(spark, base_dir))


def od_matrix(spark, base_dir):
    """Cohort admissions per (origin, destination) pair."""
    return B.od_matrix(default_cohort(spark, base_dir))


def state_od_matrix(spark, base_dir):
    """Cohort admissions between home state and treating state."""
    return B.state_od_matrix(default_cohort(spark, base_dir))


def net_flow_balance(spark, base_dir):
    """Migrant patients received minus sent per municipality."""
    return B.net_flow_balance(default_cohort(spark, base_dir))


def hubs_by_state(spark, base_dir):
    """The five main receiving municipalities within each treating state."""
    return B.hubs_by_state(A.receiving_hubs(default_cohort(spark, base_dir)))


def gap_persistence(spark, base_dir):
    """Years in which each (home municipality, specialty) pair was a service gap."""
    return B.gap_persistence(default_cohort(spark, base_dir))


def local_service_coverage(spark, base_dir):
    """Share of demanded specialty names that each municipality treats at home at least once."""
    return B.local_service_coverage(default_cohort(spark, base_dir))


def specialty_gaps_by_state(spark, base_dir):
    """Service gaps rolled up by home state and specialty."""
    return B.specialty_gaps_by_state(A.service_gaps(default_cohort(spark, base_dir)))


def gap_destinations(spark, base_dir):
    """Main destination and its share for the patients of each service gap."""
    return B.gap_destinations(default_cohort(spark, base_dir))


def hub_monthly_received(spark, base_dir):
    """Monthly admissions and patients from elsewhere per treating municipality."""
    return B.hub_monthly_received(default_cohort(spark, base_dir))


def period_comparison(spark, base_dir, period_a=(2020, 2021), period_b=(2023, 2024)):
    """Outflow per origin in two periods, ages 0-120, no other filter."""
    inputs = read_flow_inputs(spark, base_dir)
    flows = build_flows(inputs.admissions.frame, inputs.facilities, inputs.specialties)
    lo, hi = min(period_a[0], period_b[0]), max(period_a[1], period_b[1])
    spec = CohortFilter(years=(lo, hi), ages=DEFAULT_AGE_RANGE)
    scoped = apply_filter(flows, spec, inputs.admissions.has_age, inputs.admissions.has_sex)
    return B.period_comparison(scoped, period_a, period_b)


# Filter used by the combined-filter example: the obstetric and paediatric
# admissions of women aged 15 to 45 living in states 29 and 35, 2021-2023.
EXAMPLE_FILTER = CohortFilter(
    years=(2021, 2023),
    specialties=("Obstetricia", "Pediatria"),
    states=("29", "35"),
    sexes=("3",),
    ages=(15, 45),
)


def custom_cohort_counts(spark, base_dir, spec: CohortFilter = EXAMPLE_FILTER):
    """Counts per origin and specialty under a combined filter of every facet."""
    inputs = read_flow_inputs(spark, base_dir)
    c = cohort(inputs.admissions, inputs.facilities, inputs.specialties, spec=spec)
    return B.cohort_counts(c.flows, "origin", "specialty")




def gap_trend(spark, base_dir):
    """Service gaps per home state and year, to see whether gaps close over time."""
    return B.gap_trend(default_cohort(spark, base_dir))


def hub_dependency(spark, base_dir):
    """Share of each home municipality's outflow that its main hub takes, per year."""
    return B.hub_dependency(default_cohort(spark, base_dir))


def adjusted_outflow(spark, base_dir):
    """Outflow of each home municipality against what its patient mix leads one to expect."""
    return B.adjusted_outflow(default_cohort(spark, base_dir))


def outflow_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months from which a municipality's outflow stays higher or lower than before."""
    return shifts.outflow_shifts(all_flows(spark, base_dir))
