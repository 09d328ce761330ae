"""Jobs that load names and boundaries and build map tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import analyses as A
from careflow.operators import clusters, gravity, zoom
from careflow.operators import geo as G
from careflow.plans.analyses import default_cohort
from careflow.session import reliable_checkpoint
from careflow.sources.boundaries import boundary_summary, parse_geometry, read_boundary_table, to_wgs84, summarise_geometry
from careflow.sources.places import names_by_prefix, read_place_names, read_place_rows
from careflow.sources.sinks import work_dir
from careflow.sources.tables import table_path

SUMMARY_COLUMNS = ("code", "geo_name", "geom_type", "n_polygons", "n_vertices", "min_lon", "max_lon", "min_lat", "max_lat")


def load_place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name lookup (code, name), one row per name row."""
    return read_place_names(spark, table_path(base_dir, "municipios"))


def boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_boundary_table(spark, table_path(base_dir, "malha_municipal"))


def write_boundaries(frame: DataFrame, path: str) -> str:
    """Keep the full parsed geometry with its summary in a boundary table."""
    frame.select("*", *[v.alias(k) for k, v in summarise_geometry(F.col("geometry")).items()]).write.mode(
        "overwrite"
    ).parquet(path)
    return path


def load_boundaries(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse every boundary feature, write the full table, return its summary columns."""
    out_path = out_path or f"{work_dir(spark, 'boundaries')}/boundaries"
    write_boundaries(boundaries(spark, base_dir), out_path)
    return spark.read.parquet(out_path).select(*SUMMARY_COLUMNS)


def _summary(spark, base_dir) -> DataFrame:
    return boundary_summary(boundaries(spark, base_dir))


def _summary_with_geometry(spark, base_dir) -> DataFrame:
    return boundaries(spark, base_dir).select(
        "*", *[v.alias(k) for k, v in summarise_geometry(F.col("geometry")).items()]
    )


def _prefixes(spark, base_dir) -> DataFrame:
    return names_by_prefix(read_place_rows(spark, table_path(base_dir, "municipios")))


def choropleth_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Outflow of every ranked origin that has a boundary, with display name and box.

    The whole layer is written with its geometry, ready for rendering; the table is read from it.
    """
    path = out_path or f"{work_dir(spark, 'map')}/layer"
    choropleth_map_layer(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("geometry")


def choropleth_map_layer(spark, base_dir):
    """The map table with each origin's full geometry, ready for rendering."""
    outflow = A.outflow_by_origin(default_cohort(spark, base_dir))
    return G.choropleth_table(outflow, _summary_with_geometry(spark, base_dir), _prefixes(spark, base_dir), keep_geometry=True)


def write_geojson(layer: DataFrame, path: str) -> str:
    """Write a map layer as text, with one GeoJSON feature per line."""
    properties = F.struct(
        F.col("origin").alias("code"), F.col("place_name").alias("name"), "demand", "migrant", F.col("outflow_rate").alias("rate")
    )
    shape = F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), properties.alias("properties"), shape.alias("geometry"))
    layer.select(F.to_json(feature, {"ignoreNullFields": "false"})).write.mode("overwrite").text(path)
    return path


def outflow_map_layer(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Outflow and full boundary of every ranked origin, also written as GeoJSON features."""
    layer = choropleth_map_layer(spark, base_dir).drop(*G.BOX_COLUMNS)
    layer = reliable_checkpoint(layer)
    write_geojson(layer, out_path or f"{work_dir(spark, 'map')}/features")
    return layer


def map_zoom_layers(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Lighter boundaries for three zoom levels, also written as one folder of GeoJSON features per level."""
    table = spark.read.parquet(table_path(base_dir, "malha_municipal"))
    stored = table.select("codarea", parse_geometry(F.col("geom_type"), F.col("coordinates")).alias("geometry"))
    layers = reliable_checkpoint(zoom.zoom_layers(stored))
    shape = F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates"))
    properties = F.struct(F.col("codarea").alias("code"))
    feature = F.struct(F.lit("Feature").alias("type"), properties.alias("properties"), shape.alias("geometry"))
    features = layers.select("zoom", F.to_json(feature).alias("value"))
    features.write.mode("overwrite").partitionBy("zoom").text(out_path or f"{work_dir(spark, 'map')}/zoom-layers")
    return layers


def choropleth_full_map(spark, base_dir):
    """Every boundary with its origin's outflow rate, 0.0 where unranked."""
    outflow = A.outflow_by_origin(default_cohort(spark, base_dir))
    return G.choropleth_full_map(outflow, _summary(spark, base_dir), _prefixes(spark, base_dir))


def travel_distance(spark, base_dir):
    """Distance travelled by each home municipality's migrant patients."""
    return G.travel_distance(default_cohort(spark, base_dir), _summary(spark, base_dir))


def municipality_summary(spark, base_dir):
    """One profile row per municipality of the cohort."""
    return G.municipality_summary(default_cohort(spark, base_dir), _prefixes(spark, base_dir), _summary(spark, base_dir))


def boundaries_to_wgs84(source: DataFrame, source_epsg: int) -> DataFrame:
    """Convert parsed boundaries (code, geometry) to longitude/latitude and summarise them."""
    converted = source.select("code", to_wgs84(F.col("geometry"), source_epsg).alias("geometry"))
    s = summarise_geometry(F.col("geometry"))
    return converted.select("code", *[s[k].alias(k) for k in ("n_vertices", "min_lon", "max_lon", "min_lat", "max_lat")])


def specialty_travel_distance(spark, base_dir):
    """Distance travelled by migrant patients of each specialty."""
    return G.specialty_travel_distance(default_cohort(spark, base_dir), _summary(spark, base_dir))


def facility_catchment(spark, base_dir):
    """Reach of each facility: outside patients, distinct home places, distance travelled."""
    return G.facility_catchment(default_cohort(spark, base_dir, keep=("cnes",)), _summary(spark, base_dir))


def bypassed_care(spark, base_dir):
    """Migrant patients treated farther away than the nearest place with their specialty."""
    return G.bypassed_care(default_cohort(spark, base_dir), _summary(spark, base_dir))


def service_siting(spark, base_dir):
    """The five places per specialty where a new service would shorten journeys most."""
    return G.service_siting(default_cohort(spark, base_dir), _summary(spark, base_dir))


def expected_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows between municipalities beside what their size and distance lead one to expect."""
    return gravity.expected_flows(default_cohort(spark, base_dir), _summary(spark, base_dir))


def outflow_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas that together send away clearly more patients than the rest of the country."""
    return clusters.outflow_clusters(default_cohort(spark, base_dir), _summary(spark, base_dir))


def hub_closure_scenario(spark: SparkSession, base_dir: str, hub: str | None = None) -> DataFrame:
    """Where patients would go, and how far, if ``hub`` stopped admitting.

    Without a code, the hub is the one that receives the most patients from elsewhere.
    """
    flows = default_cohort(spark, base_dir)
    if hub is None:
        ranking = A.receiving_hubs(flows).where(F.col("destination").isNotNull())
        top = ranking.orderBy(F.desc("received"), "destination").first()
        hub = top["destination"] if top else ""
    return G.hub_closure(flows, _summary(spark, base_dir), hub)
