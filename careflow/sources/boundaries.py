"""Municipal boundaries: features with a code and a Polygon or MultiPolygon geometry.

Two inputs are accepted:

* a table with one row per feature (``codarea``/``id``/``CD_MUN``, ``name``,
  ``geom_type``, ``coordinates`` as GeoJSON text), and
* GeoJSON FeatureCollection files, read as multi-line JSON.

Polygons and MultiPolygons nest to different depths, so the coordinate text
is parsed after wrapping a Polygon in one more list: every geometry becomes
``array<array<array<array<double>>>>`` (polygons, rings, points, [lon, lat]).
Parsing and summarising use Spark's JSON functions and higher-order array
functions, so they run inside the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

from careflow.functions.columns import place_code6

GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))

# Candidate names of the code column, in order of preference.
KEY_CANDIDATES = ("codarea", "id", "CD_MUN")
# Code given to every feature when the source has no code column.
MISSING_CODE = "000000"

GEOJSON_SCHEMA = StructType(
    [
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("id", StringType()),
                        StructField("properties", MapType(StringType(), StringType())),
                        StructField(
                            "geometry",
                            StructType(
                                [StructField("type", StringType()), StructField("coordinates", StringType())]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def parse_geometry(geom_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinate text of a Polygon or MultiPolygon as four nested arrays."""
    text = F.when(geom_type == F.lit("Polygon"), F.concat(F.lit("["), coordinates, F.lit("]"))).otherwise(
        coordinates
    )
    return F.from_json(text, GEOMETRY_TYPE)


def geometry_points(geometry: Column) -> Column:
    """All [lon, lat] pairs of a geometry, over every polygon and ring."""
    return F.flatten(F.flatten(geometry))


def summarise_geometry(geometry: Column) -> dict[str, Column]:
    points = geometry_points(geometry)
    lons = F.transform(points, lambda p: p[0])
    lats = F.transform(points, lambda p: p[1])
    return {
        "n_polygons": F.size(geometry).cast("int"),
        "n_vertices": F.size(points).cast("long"),
        "min_lon": F.array_min(lons),
        "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }


def _key_column(columns: list[str]) -> str | None:
    by_lower = {c.lower(): c for c in columns}
    for candidate in KEY_CANDIDATES:
        if candidate.lower() in by_lower:
            return by_lower[candidate.lower()]
    return None


def boundaries_from_rows(rows: DataFrame) -> DataFrame:
    """Boundary features from a one-row-per-feature table.

    The key column is chosen once for the whole source: the first of
    ``codarea``, ``id``, ``CD_MUN`` that exists.
    """
    key = _key_column(rows.columns)
    by_lower = {c.lower(): c for c in rows.columns}
    code = place_code6(F.col(key)) if key else F.lit(MISSING_CODE)
    geo_name = F.col(by_lower["name"]).cast("string") if "name" in by_lower else F.lit(None).cast("string")
    geom_type = F.col(by_lower.get("geom_type", "geom_type"))
    return rows.select(
        code.alias("code"),
        geo_name.alias("geo_name"),
        geom_type.alias("geom_type"),
        parse_geometry(geom_type, F.col(by_lower.get("coordinates", "coordinates"))).alias("geometry"),
    )


def read_boundary_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return boundaries_from_rows(spark.read.format(fmt).load(path))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Boundary features from GeoJSON FeatureCollection files (one or many).

    The key is looked up in the feature properties (and the feature id); the
    first candidate present in any feature is used for all of them.
    """
    collections = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)
    features = collections.select(F.explode("features").alias("f")).select(
        F.col("f.id").alias("feature_id"),
        F.col("f.properties").alias("props"),
        F.col("f.geometry.type").alias("geom_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
    present = features.select(
        *[
            F.max(F.map_contains_key("props", k) | (F.lit(k == "id") & F.col("feature_id").isNotNull())).alias(k)
            for k in KEY_CANDIDATES
        ]
    ).first()
    key = next((k for k in KEY_CANDIDATES if present is not None and present[k]), None)
    if key is None:
        code = F.lit(MISSING_CODE)
    elif key == "id":
        code = place_code6(F.coalesce(F.col("props")["id"], F.col("feature_id")))
    else:
        code = place_code6(F.col("props")[key])
    return features.select(
        code.alias("code"),
        F.col("props")["name"].alias("geo_name"),
        "geom_type",
        parse_geometry(F.col("geom_type"), F.col("coordinates")).alias("geometry"),
    )


def boundary_summary(boundaries: DataFrame) -> DataFrame:
    """One row per feature: code, name, type, polygon and vertex counts, bounding box."""
    return boundaries.select("code", "geo_name", "geom_type", *[v.alias(k) for k, v in summarise_geometry(F.col("geometry")).items()])


# Radius of the spherical Web Mercator projection, in metres.
WEB_MERCATOR_RADIUS = 6378137.0


def to_wgs84(geometry: Column, source_epsg: int) -> Column:
    """Coordinates in longitude and latitude (EPSG:4326).

    EPSG:4326 passes unchanged; EPSG:3857 (Web Mercator metres) is inverted
    exactly; any other coordinate system is rejected.
    """
    if source_epsg == 4326:
        return geometry
    if source_epsg != 3857:
        raise ValueError(f"unsupported coordinate system EPSG:{source_epsg}; expected 4326 or 3857")
    r = F.lit(WEB_MERCATOR_RADIUS)

    def point(p):
        return F.array(
            F.degrees(p[0] / r),
            F.degrees(F.lit(2.0) * F.atan(F.exp(p[1] / r)) - F.lit(math.pi / 2)),
        )

    return F.transform(geometry, lambda poly: F.transform(poly, lambda ring: F.transform(ring, point)))
