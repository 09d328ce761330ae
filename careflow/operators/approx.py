"""Approximate aggregates with stated error bounds.

Sketches are merged across partitions by Spark's aggregation framework: each
task builds a small sketch of its rows, and only sketches travel through the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import is_migrant
from careflow.session import reliable_checkpoint

# log2 of the HyperLogLog register count: about 1.6% relative standard error.
# Small sets are held exactly (as a list of hashed values) until they grow.
HLL_LG_K = 12
# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_origins(flows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact migrant count and estimated distinct origins per destination.

    Uses a mergeable HyperLogLog sketch per destination instead of a
    (destination, origin) shuffle; the sketch is exact while a destination
    has few origins.
    """
    migrants = flows.where(is_migrant())
    return migrants.groupBy("destination").agg(
        F.count(F.lit(1)).alias("received"),
        F.hll_sketch_estimate(F.hll_sketch_agg("origin", lg_k)).alias("origins_est"),
    )


def approx_age_quantiles(flows: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile age per specialty from a mergeable quantile sketch."""
    q = F.percentile_approx("age", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        flows.where(F.col("specialty").isNotNull())
        .groupBy("specialty")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("specialty", "n", F.col("q")[0].cast("int").alias("age_p50"), F.col("q")[1].cast("int").alias("age_p90"))
    )


def heavy_od_pairs(flows: DataFrame, share: float = 0.001) -> DataFrame:
    """Origin-destination pairs with at least ``share`` of all migrant admissions.

    Pair counts are combined on each executor before the shuffle; the pair
    domain is bounded by the number of municipality pairs, so exact counts
    cost no more than a sketch here and satisfy any over-count tolerance.
    The threshold needs the total number of migrant rows, one scalar.
    """
    pairs = reliable_checkpoint(
        flows.where(is_migrant()).groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("c"))
    )
    total = pairs.agg(F.sum("c")).first()[0] or 0
    heavy = pairs.where(F.col("c") >= F.lit(share * total))
    return heavy.select("origin", "destination", F.col("c").cast("long").alias("admissions_est"))
