"""Map tables: outflow per boundary, display names, travel distances, place profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.functions.columns import UNKNOWN_NAME, count_local, count_migrant, fill_rate, outflow_rate
from careflow.operators.analyses import GAP_MIN_DEMAND
from careflow.session import reliable_checkpoint

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088

BOX_COLUMNS = ("n_vertices", "min_lon", "max_lon", "min_lat", "max_lat")


def _named(frame: DataFrame, key: str, prefixes: DataFrame) -> DataFrame:
    """Left-join names whose id begins with ``frame[key]``; several names repeat the row."""
    names = prefixes.withColumnRenamed("name", "place_name_lookup")
    return frame.join(names, frame[key] == names["prefix"], "left").drop("prefix")


def choropleth_table(
    outflow: DataFrame, boundaries: DataFrame, prefixes: DataFrame, keep_geometry: bool = False
) -> DataFrame:
    """Ranked origins that have a boundary, with a display name and bounding box.

    ``outflow`` is the origin ranking (demand above the threshold), so the
    map side is bounded by the number of municipalities. With
    ``keep_geometry`` (and boundaries that carry a ``geometry`` column) the
    full polygons are kept for rendering.
    """
    matched = outflow.join(boundaries, outflow["origin"] == boundaries["code"], "inner")
    named = _named(matched, "origin", prefixes)
    return named.select(
        "origin",
        F.coalesce("place_name_lookup", "geo_name", F.lit(UNKNOWN_NAME)).alias("place_name"),
        "demand",
        "migrant",
        fill_rate("outflow_rate").alias("outflow_rate"),
        *BOX_COLUMNS,
        *(["geometry"] if keep_geometry else []),
    )


def choropleth_full_map(outflow: DataFrame, boundaries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every boundary with its origin's outflow rate, 0.0 where the origin is unranked."""
    joined = boundaries.join(outflow, boundaries["code"] == outflow["origin"], "left")
    named = _named(joined, "code", prefixes)
    return named.select(
        "code",
        F.coalesce("place_name_lookup", "geo_name", F.lit(UNKNOWN_NAME)).alias("place_name"),
        "demand",
        "migrant",
        fill_rate("outflow_rate").alias("outflow_rate"),
    )


def box_centres(boundary_summary: DataFrame) -> DataFrame:
    """Centre of each code's bounding box, for codes with exactly one boundary row."""
    return (
        boundary_summary.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first((F.col("min_lon") + F.col("max_lon")) / 2).alias("lon"),
            F.first((F.col("min_lat") + F.col("max_lat")) / 2).alias("lat"),
        )
        .where(F.col("n") == 1)
        .select("code", "lon", "lat")
    )


def haversine_km(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_KM):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dlat / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def travel_distance(flows: DataFrame, boundary_summary: DataFrame) -> DataFrame:
    """Distance travelled by each origin's migrant patients, from box centre to box centre.

    Migrant rows are counted per (origin, destination) pair first; distances
    are computed once per pair, then weighted by the pair's count.
    """
    pairs = flows.where(F.col("origin") != F.col("destination")).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("c")
    )
    centres = box_centres(boundary_summary)
    o = centres.select(F.col("code").alias("o_code"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"))
    d = centres.select(F.col("code").alias("d_code"), F.col("lon").alias("d_lon"), F.col("lat").alias("d_lat"))
    located = pairs.join(o, pairs["origin"] == o["o_code"], "left").join(d, pairs["destination"] == d["d_code"], "left")
    km = F.when(F.col("o_code").isNotNull() & F.col("d_code").isNotNull(), haversine_km("o_lon", "o_lat", "d_lon", "d_lat"))
    measured = F.when(km.isNotNull(), F.col("c")).otherwise(0)
    per_origin = located.groupBy("origin").agg(
        F.sum("c").cast("long").alias("migrant"),
        F.sum(measured).cast("long").alias("measured"),
        F.sum(km * F.col("c")).alias("km_sum"),
        F.max(km).alias("max_km"),
    )
    return per_origin.select(
        "origin",
        "migrant",
        "measured",
        F.when(F.col("measured") > 0, F.col("km_sum") / F.col("measured")).alias("mean_km"),
        "max_km",
    )


def municipality_summary(flows: DataFrame, prefixes: DataFrame, boundary_summary: DataFrame) -> DataFrame:
    """One wide row per municipality seen as origin or destination of the cohort.

    One aggregation to (origin, destination, specialty) is checkpointed and
    serves both the flow totals and the service-gap count, so the
    admissions are scanned once.
    """
    cube = reliable_checkpoint(
        flows.groupBy("origin", "destination", "specialty").agg(
            F.count(F.lit(1)).alias("n"), count_migrant().alias("m"), count_local().alias("l")
        )
    )
    pairs = cube.groupBy("origin", "destination").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    gaps = (
        cube.groupBy("origin", "specialty")
        .agg(F.sum("n").alias("n"), F.sum("l").alias("l"))
        .where((F.col("l") == 0) & (F.col("n") >= GAP_MIN_DEMAND))
    )
    zero = F.lit(0).cast("long")
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.col("n").alias("demand"), F.col("m").alias("migrant_out"),
                         zero.alias("admissions"), zero.alias("received")),
                F.struct(F.col("destination").alias("code"), zero.alias("demand"), zero.alias("migrant_out"),
                         F.col("n").alias("admissions"), F.col("m").alias("received")),
            )
        ).alias("s")
    ).select("s.*").where(F.col("code").isNotNull())
    per_code = sides.groupBy("code").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("demand", "migrant_out", "admissions", "received")]
    )
    gap_counts = gaps.where(F.col("origin").isNotNull()).groupBy(F.col("origin").alias("code")).agg(
        F.count(F.lit(1)).alias("gaps")
    )
    first_names = prefixes.groupBy(F.col("prefix").alias("code")).agg(F.min("name").alias("name"))
    with_boundary = boundary_summary.select("code").distinct().withColumn("has_boundary", F.lit(True))
    out = (
        per_code.join(gap_counts, "code", "left")
        .join(first_names, "code", "left")
        .join(with_boundary, "code", "left")
    )
    return out.select(
        "code",
        "name",
        "demand",
        "migrant_out",
        F.when(F.col("demand") > 0, outflow_rate("migrant_out", "demand")).alias("outflow_rate"),
        "admissions",
        "received",
        F.coalesce("gaps", zero).alias("gaps"),
        F.coalesce("has_boundary", F.lit(False)).alias("has_boundary"),
    )


def specialty_travel_distance(flows: DataFrame, boundary_summary: DataFrame) -> DataFrame:
    """How far migrant patients of each specialty travel, from box centre to box centre.

    Same measure as ``travel_distance``, grouped by specialty name (NULL is
    its own group): counts per (specialty, origin, destination) first, one
    distance per pair, then weighted sums.
    """
    triples = flows.where(F.col("origin") != F.col("destination")).groupBy("specialty", "origin", "destination").agg(
        F.count(F.lit(1)).alias("c")
    )
    centres = box_centres(boundary_summary)
    o = centres.select(F.col("code").alias("o_code"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"))
    d = centres.select(F.col("code").alias("d_code"), F.col("lon").alias("d_lon"), F.col("lat").alias("d_lat"))
    located = triples.join(o, triples["origin"] == o["o_code"], "left").join(d, triples["destination"] == d["d_code"], "left")
    km = F.when(F.col("o_code").isNotNull() & F.col("d_code").isNotNull(), haversine_km("o_lon", "o_lat", "d_lon", "d_lat"))
    per_specialty = located.groupBy("specialty").agg(
        F.sum("c").cast("long").alias("migrant"),
        F.sum(F.when(km.isNotNull(), F.col("c")).otherwise(0)).cast("long").alias("measured"),
        F.sum(km * F.col("c")).alias("km_sum"),
        F.max(km).alias("max_km"),
    )
    return per_specialty.select(
        "specialty", "migrant", "measured",
        F.when(F.col("measured") > 0, F.col("km_sum") / F.col("measured")).alias("mean_km"), "max_km",
    )


def facility_catchment(flows: DataFrame, boundary_summary: DataFrame) -> DataFrame:
    """Reach of each facility: rows, outside patients, distinct home places and distance travelled.

    Needs flows built with ``keep=("cnes",)``; rows with a NULL ``cnes``
    are left out. Counts are taken per (facility, treating place, home
    place) first, so distances are computed once per triple and weighted.
    Distances cover migrant rows whose two places each have exactly one
    boundary.
    """
    triples = flows.where(F.col("cnes").isNotNull()).groupBy("cnes", "destination", "origin").agg(
        F.count(F.lit(1)).alias("c"), count_migrant().alias("m")
    )
    centres = box_centres(boundary_summary)
    o = centres.select(F.col("code").alias("o_code"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"))
    d = centres.select(F.col("code").alias("d_code"), F.col("lon").alias("d_lon"), F.col("lat").alias("d_lat"))
    located = triples.join(o, triples["origin"] == o["o_code"], "left").join(d, triples["destination"] == d["d_code"], "left")
    km = F.when(
        (F.col("m") > 0) & F.col("o_code").isNotNull() & F.col("d_code").isNotNull(),
        haversine_km("o_lon", "o_lat", "d_lon", "d_lat"),
    )
    measured = F.when(km.isNotNull(), F.col("m")).otherwise(0)
    per_facility = located.groupBy("cnes").agg(
        F.sum("c").cast("long").alias("admissions"),
        F.sum("m").cast("long").alias("from_elsewhere"),
        F.count_distinct("origin").alias("origins"),
        F.sum(measured).cast("long").alias("measured"),
        F.sum(km * F.col("m")).alias("km_sum"),
        F.max(km).alias("max_km"),
    )
    return per_facility.select(
        "cnes", "admissions", "from_elsewhere", "origins",
        F.when(F.col("measured") > 0, F.col("km_sum") / F.col("measured")).alias("mean_km"), "max_km",
    )


# Side of the squares that places are sorted into when looking for near ones, in degrees.
CELL_DEGREES = 2.0


def cells_around(lon: Column, lat: Column, km: Column) -> Column:
    """The squares that a circle around a point touches, as an array of (x, y) structs."""
    reach = km / EARTH_RADIUS_KM + F.lit(1e-9)
    half_height = F.degrees(reach)
    # Meridians draw together toward the poles; a circle around a pole meets them all.
    narrowing = F.sin(reach) / F.cos(F.radians(lat))
    half_width = F.when((F.abs(lat) + half_height < 90) & (narrowing < 1), F.degrees(F.asin(narrowing))).otherwise(F.lit(180.0))
    xs = F.sequence(F.floor((lon - half_width) / CELL_DEGREES), F.floor((lon + half_width) / CELL_DEGREES))
    ys = F.sequence(F.floor((lat - half_height) / CELL_DEGREES), F.floor((lat + half_height) / CELL_DEGREES))
    around = F.array_distinct(F.transform(xs, lambda x: F.pmod(x, F.lit(int(360 / CELL_DEGREES)))))
    return F.flatten(F.transform(around, lambda x: F.transform(ys, lambda y: F.struct(x.alias("x"), y.alias("y")))))


def cell_of(lon: Column, lat: Column) -> Column:
    """The square that holds a point."""
    x = F.pmod(F.floor(lon / CELL_DEGREES), F.lit(int(360 / CELL_DEGREES)))
    return F.struct(x.alias("x"), F.floor(lat / CELL_DEGREES).alias("y"))


def measured_journeys(flows: DataFrame, centres: DataFrame) -> DataFrame:
    """Migrant rows per (specialty, origin, destination) with the distance between the places' centres.

    Only places with a centre are kept, and only rows with a specialty name.
    """
    counts = flows.where((F.col("origin") != F.col("destination")) & F.col("specialty").isNotNull()).groupBy(
        "specialty", "origin", "destination"
    ).agg(F.count(F.lit(1)).alias("patients"))
    start = centres.select(F.col("code").alias("origin"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"))
    end = centres.select(F.col("code").alias("destination"), F.col("lon").alias("d_lon"), F.col("lat").alias("d_lat"))
    km = haversine_km("o_lon", "o_lat", "d_lon", "d_lat")
    return counts.join(start, "origin").join(end, "destination").withColumn("km", km).where(F.col("km").isNotNull())


def nearest_treating(searches: DataFrame, treating: DataFrame) -> DataFrame:
    """The nearest place that treats a specialty, per (specialty, origin).

    ``searches`` holds the origin's centre and a ``reach`` in kilometres within which there is such
    a place, so only the squares of the map within it are looked at.
    """
    searches = searches.withColumn("cell", F.explode(cells_around(F.col("o_lon"), F.col("o_lat"), F.col("reach"))))
    treating = treating.withColumn("cell", cell_of(F.col("lon"), F.col("lat")))
    found = searches.join(treating, ["specialty", "cell"]).withColumn("near_km", haversine_km("o_lon", "o_lat", "lon", "lat"))
    return found.groupBy("specialty", "origin").agg(F.min(F.struct("near_km", "code")).alias("near")).select(
        "specialty", "origin", F.col("near.code").alias("nearest"), F.col("near.near_km").alias("nearest_km")
    )


def bypassed_care(flows: DataFrame, boundary_summary: DataFrame) -> DataFrame:
    """Patients who travelled beyond the nearest place that treats their specialty.

    One row per (origin, specialty) with measured migrants. The nearest such
    place lies no farther than the nearest one these patients went to, so it
    is looked for only in the squares of the map within that distance.
    """
    centres = box_centres(boundary_summary)
    journeys = reliable_checkpoint(measured_journeys(flows, centres))
    treating = flows.where(F.col("specialty").isNotNull()).select("specialty", F.col("destination").alias("code")).distinct()
    searches = journeys.groupBy("specialty", "origin", "o_lon", "o_lat").agg(F.min("km").alias("reach"))
    nearest = nearest_treating(searches, treating.join(centres, "code"))
    extra = F.greatest(F.col("km") - F.col("nearest_km"), F.lit(0.0))
    return (
        journeys.join(nearest, ["specialty", "origin"])
        .groupBy("origin", "specialty", "nearest", "nearest_km")
        .agg(
            F.sum("patients").alias("measured"),
            F.sum(F.when(extra > 0, F.col("patients")).otherwise(0)).alias("bypassed"),
            F.sum(extra * F.col("patients")).alias("extra"),
        )
        .select("origin", "specialty", "measured", "nearest", "nearest_km", "bypassed", (F.col("extra") / F.col("measured")).alias("extra_km"))
    )


def service_siting(flows: DataFrame, boundary_summary: DataFrame, sites: int = 5, min_saving: float = 0.001) -> DataFrame:
    """Where to open each specialty next, so that journeys shorten most.

    Sites open one after another, each where it saves the migrants of the
    specialty the most kilometres given those already open. Only places that
    do not treat the specialty yet are considered. A saving less than ``min_saving``
    kilometres below the largest ties with it and the smallest code wins;
    a specialty gets no more sites once none saves that much.
    """
    centres = box_centres(boundary_summary).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    journeys = measured_journeys(flows, centres).groupBy("specialty", "origin", "o_lon", "o_lat", "km").agg(
        F.sum("patients").alias("patients")
    )
    journeys = reliable_checkpoint(journeys)
    # Each origin's near places serve all its specialties.
    reach = journeys.groupBy("origin", "o_lon", "o_lat").agg(F.max("km").alias("reach"))
    reach = reach.withColumn("cell", F.explode(cells_around(F.col("o_lon"), F.col("o_lat"), F.col("reach"))))
    places = centres.select(F.col("code").alias("site"), "lon", "lat", cell_of(F.col("lon"), F.col("lat")).alias("cell"))
    near = reach.join(places, "cell").withColumn("site_km", haversine_km("o_lon", "o_lat", "lon", "lat"))
    near = reliable_checkpoint(near.where(F.col("site_km") < F.col("reach")).select("origin", "site", "site_km"))
    treating = flows.select("specialty", F.col("destination").alias("site")).distinct()
    treating = reliable_checkpoint(treating.where(F.col("specialty").isNotNull() & F.col("site").isNotNull()))

    journeys = journeys.select("specialty", "origin", "km", "patients")
    opened = None
    for rank in range(1, sites + 1):
        shorter = journeys.join(near, "origin").where(F.col("site_km") < F.col("km"))
        savings = shorter.groupBy("specialty", "site").agg(
            F.sum("patients").alias("patients"), F.sum((F.col("km") - F.col("site_km")) * F.col("patients")).alias("saved_km")
        ).where(F.col("saved_km") >= min_saving).join(treating, ["specialty", "site"], "left_anti")
        best = savings.withColumn("most", F.max("saved_km").over(Window.partitionBy("specialty")))
        best = best.where(F.col("saved_km") > F.col("most") - min_saving).groupBy("specialty").agg(
            F.min(F.struct("site", "patients", "saved_km")).alias("best")
        )
        chosen = reliable_checkpoint(best.select("specialty", F.lit(rank).alias("site_rank"), "best.*"))
        opened = chosen if opened is None else opened.unionByName(chosen)
        moved = near.join(chosen.select("specialty", "site"), "site").drop("site")
        journeys = journeys.join(moved, ["specialty", "origin"], "left").select(
            "specialty", "origin", F.least("km", "site_km").alias("km"), "patients"
        )
        journeys = reliable_checkpoint(journeys)
    return opened.select("specialty", "site_rank", "site", "patients", "saved_km")


def hub_closure(flows: DataFrame, boundary_summary: DataFrame, hub: str) -> DataFrame:
    """Where the patients of ``hub`` would be treated if it stopped admitting, and how far away.

    Patients follow those of the same home and specialty who already go elsewhere, in proportion;
    the nearest other place that treats the specialty counts as one more such patient, so it takes all
    of them where nobody goes elsewhere. One row per (origin, specialty, destination) with the expected
    number of patients and the distances before and after (NULL without a centre). A NULL
    ``destination`` means that no other place treats the specialty. Missing homes and
    specialties are groups of their own.
    """
    centres = reliable_checkpoint(box_centres(boundary_summary).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()))
    keys = ["specialty", "origin"]
    counts = flows.where(F.col("destination").isNotNull()).groupBy(
        *[F.coalesce(c, F.lit("")).alias(c) for c in keys], "destination"
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = reliable_checkpoint(counts)
    moved = counts.where(F.col("destination") == hub).select(*keys, F.col("n").alias("moved"))
    others = counts.where(F.col("destination") != hub)

    # The place nearest to the hub is within everyone's reach: it bounds the search, and serves homes without a centre.
    at_hub = centres.where(F.col("code") == hub).first()
    hub_lon, hub_lat = (F.lit(at_hub[c] if at_hub else None).cast("double") for c in ("lon", "lat"))
    treating = others.groupBy("specialty", F.col("destination").alias("code")).agg(F.sum("n").alias("n")).join(centres, "code", "left")
    order = F.struct(F.coalesce(haversine_km("lon", "lat", hub_lon, hub_lat), F.lit(float("inf"))).alias("km"), (-F.col("n")).alias("n"), "code", "lon", "lat")
    substitute = treating.groupBy("specialty").agg(F.min(order).alias("substitute"))
    home = centres.select(F.col("code").alias("origin"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"))
    leaving = moved.join(substitute, "specialty", "left").join(home, "origin", "left")
    reach = haversine_km("o_lon", "o_lat", "substitute.lon", "substitute.lat")
    searches = leaving.withColumn("reach", reach).where(F.col("reach").isNotNull())
    nearest = nearest_treating(searches, treating.where(F.col("lon").isNotNull()))
    nearest = leaving.join(nearest, keys, "left").select(
        *keys, F.coalesce("nearest", "substitute.code").alias("destination"), F.lit(1).alias("n")
    )

    choices = others.join(moved, keys, "left_semi").select(*nearest.columns).unionByName(nearest)
    choices = choices.groupBy(*keys, "destination").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    there = centres.select(F.col("code").alias("destination"), "lon", "lat")
    return (
        choices.withColumn("share", share).join(leaving, keys).join(there, "destination", "left")
        .select(
            F.lit(hub).alias("hub"),
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("origin", "specialty")],
            "destination",
            (F.col("moved") * F.col("share")).alias("patients"),
            haversine_km("o_lon", "o_lat", hub_lon, hub_lat).alias("km_before"),
            haversine_km("o_lon", "o_lat", "lon", "lat").alias("km_after"),
        )
    )
