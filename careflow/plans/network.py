"""Jobs over the patient-flow network and the approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import approx as X
from careflow.operators import network as N
from careflow.plans.analyses import default_cohort


def hub_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every municipality in the network of migrant flows."""
    return N.pagerank(N.migrant_edges(default_cohort(spark, base_dir)))


def flow_components(spark, base_dir):
    """Groups of municipalities linked by at least 20 migrant admissions either way."""
    return N.flow_components(N.migrant_edges(default_cohort(spark, base_dir)))


def hub_hierarchy(spark, base_dir):
    """Main destination, ultimate referral hub and depth of every home municipality."""
    return N.hub_hierarchy(N.top_destinations(default_cohort(spark, base_dir)))


def catchment_regions(spark, base_dir):
    """Municipalities grouped into regions by their ultimate referral hub."""
    pairs = N.origin_pairs(default_cohort(spark, base_dir))
    return N.catchment_regions(N.hub_hierarchy(N.top_destinations(pairs=pairs)), pairs)


def approx_distinct_origins(spark, base_dir):
    """Migrant admissions and estimated distinct home municipalities per destination."""
    return X.approx_distinct_origins(default_cohort(spark, base_dir))


def approx_age_quantiles(spark, base_dir):
    """Approximate median and 90th percentile age per specialty."""
    return X.approx_age_quantiles(default_cohort(spark, base_dir))


def heavy_od_pairs(spark, base_dir):
    """Origin-destination pairs carrying at least a thousandth of migrant admissions."""
    return X.heavy_od_pairs(default_cohort(spark, base_dir))


def region_flow_matrix(spark, base_dir):
    """Admissions between catchment regions of the default cohort."""
    pairs = N.origin_pairs(default_cohort(spark, base_dir))
    return N.region_flow_matrix(N.hub_hierarchy(N.top_destinations(pairs=pairs)), pairs)
