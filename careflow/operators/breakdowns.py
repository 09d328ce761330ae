"""Breakdowns of the cohort by place, time, specialty, facility and person.

All of them aggregate first, at a small grain such as (origin, destination)
or (origin, year, month), and only then rank, window or join. Windows are
therefore partitioned over aggregated rows, never over raw admissions, so a
very large home municipality does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.functions.columns import (
    count_local,
    count_migrant,
    is_local,
    is_migrant,
    outflow_rate,
    ratio,
    state_prefix,
)
from careflow.operators.analyses import GAP_MIN_DEMAND, OUTFLOW_MIN_DEMAND, flow_counts


def _rate_table(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.select(
        *keys,
        F.col("total").alias("demand"),
        "migrant",
        outflow_rate("migrant", "total").alias("outflow_rate"),
    )


def migrant_rows(flows: DataFrame) -> DataFrame:
    """Rows treated outside the home municipality (both sides known)."""
    return flows.where(is_migrant())


def pair_counts(flows: DataFrame, *extra: str) -> DataFrame:
    """Rows per (origin, destination[, extra]) pair, with the migrant flag of the pair."""
    return flows.groupBy("origin", "destination", *extra).agg(F.count(F.lit(1)).alias("admissions"))


def top_destinations_per_origin(flows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` destinations receiving most of each origin's migrant patients."""
    pairs = pair_counts(migrant_rows(flows))
    by_origin = Window.partitionBy("origin")
    ranked = pairs.withColumns(
        {
            "rank": F.row_number().over(by_origin.orderBy(F.desc("admissions"), "destination")),
            "origin_migrant": F.sum("admissions").over(by_origin),
        }
    )
    return ranked.where(F.col("rank") <= k).select(
        "origin",
        F.col("rank").cast("int").alias("rank"),
        "destination",
        "admissions",
        ratio("admissions", "origin_migrant").alias("share"),
    )


def outflow_by_state_month(flows: DataFrame) -> DataFrame:
    counts = flow_counts(flows.withColumn("state", state_prefix("origin")), "state", "year", "month")
    return _rate_table(counts, "state", "year", "month")


def outflow_rate_yoy(flows: DataFrame) -> DataFrame:
    """Yearly outflow rate per origin and its change from the year before."""
    yearly = _rate_table(flow_counts(flows, "origin", "year"), "origin", "year")
    w = Window.partitionBy("origin").orderBy("year")
    prev_rate = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("outflow_rate").over(w))
    return yearly.withColumn("prev_rate", prev_rate).withColumn(
        "change", F.col("outflow_rate") - F.col("prev_rate")
    )


def rolling_state_outflow(flows: DataFrame, months: int = 12) -> DataFrame:
    """Migrant share per home state over the ``months`` calendar months ending at each month."""
    monthly = flow_counts(
        flows.where(F.col("origin").isNotNull() & F.col("year").isNotNull()).withColumn(
            "state", state_prefix("origin")
        ),
        "state",
        "year",
        "month",
    ).withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    w = Window.partitionBy("state").orderBy("month_index").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "state",
        "year",
        "month",
        F.sum("total").over(w).alias("demand_12m"),
        F.sum("migrant").over(w).alias("migrant_12m"),
    ).withColumn("rate_12m", outflow_rate("migrant_12m", "demand_12m"))


def hub_catchment(flows: DataFrame) -> DataFrame:
    """Distinct home municipalities and share from other states per destination."""
    pairs = pair_counts(migrant_rows(flows))
    other = state_prefix("origin") != state_prefix("destination")
    return (
        pairs.groupBy("destination")
        .agg(
            F.sum("admissions").alias("received"),
            F.count(F.lit(1)).alias("origins"),
            F.sum(F.when(other, F.col("admissions")).otherwise(0)).alias("other_state"),
        )
        .withColumn("other_state_share", ratio("other_state", "received"))
    )


def destination_concentration(flows: DataFrame) -> DataFrame:
    """Number of destinations, top share and Herfindahl index of each origin's migrants."""
    pairs = pair_counts(migrant_rows(flows))
    c = F.col("admissions")
    return (
        pairs.groupBy("origin")
        .agg(
            F.sum(c).alias("migrant"),
            F.count(F.lit(1)).alias("destinations"),
            F.max(c).alias("top"),
            F.sum(c * c).alias("sq"),
        )
        .select(
            "origin",
            "migrant",
            "destinations",
            ratio("top", "migrant").alias("top_share"),
            (F.col("sq").cast("double") / (F.col("migrant").cast("double") ** 2)).alias("hhi"),
        )
    )


def specialty_outflow_rates(flows: DataFrame) -> DataFrame:
    counts = flow_counts(flows, "specialty")
    return counts.select(
        "specialty",
        F.col("total").alias("demand"),
        "local",
        "migrant",
        outflow_rate("migrant", "total").alias("outflow_rate"),
    )


def age_sex_outflow(flows: DataFrame, band: int = 10) -> DataFrame:
    banded = flows.withColumn("age_band", (F.floor(F.col("age") / band) * band).cast("int"))
    return _rate_table(flow_counts(banded, "age_band", "sex"), "age_band", "sex")


def origin_specialty_outflow(flows: DataFrame, min_demand: int = OUTFLOW_MIN_DEMAND) -> DataFrame:
    counts = flow_counts(flows, "origin", "specialty").where(F.col("total") > min_demand)
    return _rate_table(counts, "origin", "specialty")


def facility_load_ranking(flows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` facilities with the most rows and their share of migrant patients.

    Needs the flows built with ``keep=("cnes",)``. The ranking is a top-k:
    Spark keeps only ``k`` rows per partition before the final sort.
    """
    per_facility = (
        flows.where(F.col("cnes").isNotNull())
        .groupBy("cnes")
        .agg(F.count(F.lit(1)).alias("admissions"), count_migrant().alias("from_elsewhere"))
    )
    top = per_facility.orderBy(F.desc("admissions"), "cnes").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("admissions"), "cnes")).cast("int")
    )
    return ranked.select(
        "cnes", "rank", "admissions", "from_elsewhere", ratio("from_elsewhere", "admissions").alias("share")
    )


def outflow_anomalies(flows: DataFrame, min_demand: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Origin months whose outflow rate lies more than ``z_limit`` deviations from the origin's mean."""
    months = (
        flow_counts(flows.where(F.col("origin").isNotNull()), "origin", "year", "month")
        .where(F.col("total") >= min_demand)
        .select("origin", "year", "month", F.col("total").alias("demand"), outflow_rate("migrant", "total").alias("rate"))
    )
    w = Window.partitionBy("origin")
    scored = months.withColumns(
        {"mean": F.avg("rate").over(w), "dev": F.stddev_pop("rate").over(w)}
    ).withColumn("z", (F.col("rate") - F.col("mean")) / F.col("dev"))
    return scored.where((F.col("dev") > 0) & (F.abs(F.col("z")) > z_limit)).select(
        "origin", "year", "month", "demand", "rate", "z"
    )


def od_matrix(flows: DataFrame) -> DataFrame:
    return pair_counts(flows).withColumn("is_local", is_local())


def state_od_matrix(flows: DataFrame) -> DataFrame:
    staged = flows.select(
        state_prefix("origin").alias("origin_state"),
        state_prefix("destination").alias("destination_state"),
        is_migrant().alias("m"),
    )
    return staged.groupBy("origin_state", "destination_state").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if("m").alias("migrant")
    )


def net_flow_balance(flows: DataFrame) -> DataFrame:
    """Migrant patients received minus sent, per municipality seen on either side."""
    pairs = flows.groupBy("origin", "destination").agg(count_migrant().alias("m"))
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.col("m").alias("sent"), F.lit(0).cast("long").alias("received")),
                F.struct(F.col("destination").alias("code"), F.lit(0).cast("long").alias("sent"), F.col("m").alias("received")),
            )
        ).alias("s")
    ).select("s.*")
    return (
        sides.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.sum("sent").cast("long").alias("sent"), F.sum("received").cast("long").alias("received"))
        .withColumn("net", F.col("received") - F.col("sent"))
    )


def hubs_by_state(hubs: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` receiving municipalities within each treating state."""
    with_state = hubs.where(F.col("destination").isNotNull()).withColumn(
        "state", state_prefix("destination")
    )
    w = Window.partitionBy("state").orderBy(F.desc("received"), "destination")
    return (
        with_state.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("state", "rank", "destination", "admissions", "received")
    )


def gap_persistence(flows: DataFrame, min_demand: int = GAP_MIN_DEMAND) -> DataFrame:
    """Years in which each (origin, specialty) pair was a service gap."""
    yearly = flow_counts(flows, "origin", "specialty", "year").where(
        (F.col("local") == 0) & (F.col("total") >= min_demand)
    )
    return yearly.groupBy("origin", "specialty").agg(
        F.count(F.lit(1)).cast("int").alias("gap_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("total").cast("long").alias("displaced"),
    )


def local_service_coverage(flows: DataFrame) -> DataFrame:
    """Share of demanded specialty names treated at home at least once."""
    pairs = flows.where(F.col("origin").isNotNull() & F.col("specialty").isNotNull()).groupBy(
        "origin", "specialty"
    ).agg(count_local().alias("local"))
    return (
        pairs.groupBy("origin")
        .agg(F.count(F.lit(1)).alias("demanded"), F.count_if(F.col("local") > 0).alias("served"))
        .withColumn("coverage", ratio("served", "demanded"))
    )


def specialty_gaps_by_state(gaps: DataFrame) -> DataFrame:
    return (
        gaps.withColumn("state", state_prefix("origin"))
        .groupBy("state", "specialty")
        .agg(F.count(F.lit(1)).alias("gaps"), F.sum("displaced").cast("long").alias("displaced"))
    )


def gap_destinations(flows: DataFrame, min_demand: int = GAP_MIN_DEMAND) -> DataFrame:
    """For each service gap: known destinations, the main one and its share.

    One aggregation at (origin, specialty, destination) grain serves both the
    gap test and the destination ranking, so no join back to the gaps is
    needed.
    """
    triples = flows.groupBy("origin", "specialty", "destination").agg(
        F.count(F.lit(1)).alias("c"), count_local().alias("l")
    )
    known = F.col("destination").isNotNull()
    per_pair = triples.groupBy("origin", "specialty").agg(
        F.sum("c").alias("displaced"),
        F.sum("l").alias("local"),
        F.sum(F.when(known, F.col("c")).otherwise(0)).alias("known"),
        F.min_by(
            F.when(known, F.struct(F.col("destination"), F.col("c"))),
            F.when(known, F.struct((-F.col("c")).alias("neg"), F.col("destination"))),
        ).alias("top"),
    )
    kept = per_pair.where((F.col("local") == 0) & (F.col("displaced") >= min_demand))
    has_known = F.col("known") > 0
    return kept.select(
        "origin",
        "specialty",
        F.col("displaced").cast("long").alias("displaced"),
        F.col("known").cast("long").alias("known"),
        F.when(has_known, F.col("top.destination")).alias("top_destination"),
        F.when(has_known, F.col("top.c")).cast("long").alias("top_rows"),
        F.when(has_known, ratio("top.c", "known")).alias("top_share"),
    )


def period_comparison(
    flows: DataFrame,
    period_a: tuple[int, int] = (2020, 2021),
    period_b: tuple[int, int] = (2023, 2024),
    min_demand: int = OUTFLOW_MIN_DEMAND,
) -> DataFrame:
    """Outflow rate per origin in two periods, in one pass over the rows."""
    in_a = F.col("year").between(*period_a)
    in_b = F.col("year").between(*period_b)
    mig = is_migrant()
    per_origin = flows.groupBy("origin").agg(
        F.count_if(in_a).alias("demand_a"),
        F.count_if(in_a & mig).alias("migrant_a"),
        F.count_if(in_b).alias("demand_b"),
        F.count_if(in_b & mig).alias("migrant_b"),
    )
    kept = per_origin.where((F.col("demand_a") > min_demand) & (F.col("demand_b") > min_demand))
    return kept.select(
        "origin",
        "demand_a",
        outflow_rate("migrant_a", "demand_a").alias("rate_a"),
        "demand_b",
        outflow_rate("migrant_b", "demand_b").alias("rate_b"),
    ).withColumn("change", F.col("rate_b") - F.col("rate_a"))


def hub_monthly_received(flows: DataFrame) -> DataFrame:
    counts = flow_counts(flows.where(F.col("destination").isNotNull()), "destination", "year", "month")
    return counts.select(
        "destination", "year", "month", F.col("total").alias("admissions"), F.col("migrant").alias("received")
    )


def cohort_counts(flows: DataFrame, *keys: str) -> DataFrame:
    counts = flow_counts(flows, *keys)
    return counts.select(*keys, F.col("total").alias("demand"), "local", "migrant")


def gap_trend(flows: DataFrame, min_demand: int = GAP_MIN_DEMAND) -> DataFrame:
    """Service gaps per home state and year: how many pairs, and how many patients they displace.

    The gap test is applied within each year, as in ``gap_persistence``;
    a NULL origin gives a NULL state.
    """
    yearly = flow_counts(flows, "origin", "specialty", "year").where(
        (F.col("local") == 0) & (F.col("total") >= min_demand)
    )
    return yearly.groupBy(state_prefix("origin").alias("state"), "year").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("total").cast("long").alias("displaced")
    )


def hub_dependency(flows: DataFrame) -> DataFrame:
    """Share of each origin's migrants that its main destination takes, year by year.

    The main destination (``hub``) has the most of the origin's migrants over
    all years together; ties go to the smaller code.
    """
    pairs = pair_counts(migrant_rows(flows), "year").withColumn(
        "all_years", F.sum("admissions").over(Window.partitionBy("origin", "destination"))
    )
    main = F.min(F.struct(-F.col("all_years"), "destination")).over(Window.partitionBy("origin"))["destination"]
    yearly = pairs.withColumn("hub", main).groupBy("origin", "year", "hub").agg(
        F.sum("admissions").alias("migrant"),
        F.sum(F.when(F.col("destination") == F.col("hub"), F.col("admissions")).otherwise(0)).alias("to_hub"),
    )
    return yearly.select("origin", "year", "hub", "migrant", "to_hub", ratio("to_hub", "migrant").alias("hub_share"))


def adjusted_outflow(flows: DataFrame, band: int = 10) -> DataFrame:
    """Each origin's migrants against those its mix of patients would lead one to expect.

    The expectation gives every admission the migrant share that its
    specialty, age band and sex have over all origins (NULL counts as a value of its own). A
    ``ratio`` above 1 means more outflow than the mix explains, and
    ``adjusted_rate`` is the overall rate in percent times that ratio.
    """
    known = flows.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    stratum = ("specialty", "age_band", "sex")
    counts = flow_counts(known.withColumn("age_band", F.floor(F.col("age") / band)), "origin", *stratum)
    in_stratum = Window.partitionBy(*stratum)
    expected = F.col("total") * F.sum("migrant").over(in_stratum) / F.sum("total").over(in_stratum)
    per_origin = counts.withColumn("expected", expected).groupBy("origin").agg(
        F.sum("total").alias("admissions"), F.sum("migrant").alias("migrant"), F.sum("expected").alias("expected")
    )
    overall = per_origin.agg(outflow_rate(F.sum("migrant"), F.sum("admissions"))).scalar()
    per_origin = per_origin.withColumn("ratio", ratio("migrant", "expected"))
    return per_origin.withColumn("adjusted_rate", F.col("ratio") * overall)
