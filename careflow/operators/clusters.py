"""Areas whose municipalities together send away clearly more patients than the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.operators.geo import box_centres, cell_of, cells_around, haversine_km
from careflow.session import reliable_checkpoint

MAX_KM = 100.0
MIN_GAIN = 10.0


def _log_likelihood(rows: Column, migrant: Column) -> Column:
    """Log-likelihood of rows under their own migrant share."""

    def term(part: Column) -> Column:
        return F.when(part > 0, part * F.log(part / rows)).otherwise(0.0)

    return term(migrant) + term(rows - migrant)


def outflow_clusters(flows: DataFrame, boundary_summary: DataFrame, max_km: float = MAX_KM, min_gain: float = MIN_GAIN) -> DataFrame:
    """Non-overlapping zones of high outflow, the clearest first.

    A zone is all origins within some distance, ``max_km`` at most, of the centre of one of them. Its gain is how much
    likelier the data become if the zone has a migrant share of its own; only zones with a higher share than the rest count. Each
    cluster is the zone with the most gain that shares no origin with earlier ones, down to ``min_gain``.

    Places and the pairs of near ones are few however many admissions there are. In every round, all zones that are
    better than any zone they overlap with are taken at once, which gives the same clusters as taking one by one.
    """
    counts = flows.where("destination is not null").groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("origin") != F.col("destination")).alias("migrant")
    )
    places = box_centres(boundary_summary).where("lon is not null and lat is not null")
    places = reliable_checkpoint(counts.join(places, F.col("origin") == F.col("code")).drop("code"))
    totals = places.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("migrant"), F.lit(0))).first()
    all_rows, all_migrant = (F.lit(t) for t in totals)

    centres = places.select(F.col("origin").alias("centre"), F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat"))
    centres = centres.withColumn("cell", F.explode(cells_around(F.col("c_lon"), F.col("c_lat"), F.lit(max_km))))
    near = centres.join(places.withColumn("cell", cell_of(F.col("lon"), F.col("lat"))), "cell")
    km = F.when(F.col("centre") == F.col("origin"), 0.0).otherwise(haversine_km("c_lon", "c_lat", "lon", "lat"))
    within = Window.partitionBy("centre").orderBy("km").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    zones = near.withColumn("km", km).where(F.col("km") <= max_km).select(
        "centre", "origin", "km", F.sum("rows").over(within).alias("rows"), F.sum("migrant").over(within).alias("migrant"), F.count(F.lit(1)).over(within).alias("size")
    )
    rows, migrant = F.col("rows"), F.col("migrant")
    gain = _log_likelihood(rows, migrant) + _log_likelihood(all_rows - rows, all_migrant - migrant) - _log_likelihood(all_rows, all_migrant)
    higher = migrant * (all_rows - rows) > (all_migrant - migrant) * rows
    # One row for each origin of a centre's largest zone; ``gain`` is that of the zone that reaches just as far.
    zones = reliable_checkpoint(zones.withColumn("gain", F.when(higher & (gain >= min_gain), gain)))

    clusters = []
    farther = Window.partitionBy("centre").orderBy(F.desc("km")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    while True:
        # The best zone of each centre that holds an origin, and then of all centres.
        zone = F.when(F.col("gain").isNotNull(), F.struct((-F.col("gain")).alias("loss"), "centre", "km"))
        best = zones.withColumn("best", F.min(zone).over(farther)).groupBy("origin").agg(F.min("best").alias("best")).where("best is not null")
        agreed = best.groupBy(F.col("best.centre").alias("centre"), F.col("best.km").alias("km")).agg(F.count(F.lit(1)).alias("origins_agreed"))
        chosen = zones.drop("origin").distinct().join(agreed, ["centre", "km"]).where("size = origins_agreed")
        chosen = reliable_checkpoint(chosen.select("centre", F.col("km").alias("radius_km"), "rows", "migrant", "gain"))
        if chosen.isEmpty():
            break
        members = reliable_checkpoint(zones.select("centre", "origin", "km").join(chosen, "centre").where("km <= radius_km"))
        clusters.append(members.groupBy("centre", "radius_km", "rows", "migrant", "gain").agg(F.array_sort(F.collect_list("origin")).alias("origins")))
        # What is left of a centre's zones ends before the first origin taken.
        taken = zones.join(members.select("origin"), "origin", "left_semi").groupBy("centre").agg(F.min("km").alias("end"))
        zones = reliable_checkpoint(zones.join(taken, "centre", "left").where("end is null or km < end").drop("end"))
    found = chosen.select("centre", "radius_km", "rows", "migrant", "gain", F.array().cast("array<string>").alias("origins"))
    for more in clusters:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.orderBy(F.desc("gain"), "centre"))
    return found.select(rank.alias("cluster_rank"), "centre", "radius_km", "origins", F.col("rows").alias("admissions"), "migrant", "gain")
