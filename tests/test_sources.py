"""Readers and writers: GeoJSON variants, JSON names, CSV exports, coordinate conversion."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from careflow.sources.boundaries import boundary_summary, read_geojson, to_wgs84
from careflow.sources.places import read_place_names
from careflow.sources.sinks import CSV_OPTIONS, read_csv, write_ranking_csv, write_report_set

SQUARE = [[[-50.0, -10.0], [-49.0, -10.0], [-49.0, -9.0], [-50.0, -9.0], [-50.0, -10.0]]]
TWO = [SQUARE, [[[-48.0, -8.0], [-47.5, -8.0], [-47.5, -7.5], [-48.0, -8.0]]]]


def write_collection(folder, key):
    features = []
    for i, (kind, coords) in enumerate((("Polygon", SQUARE), ("MultiPolygon", TWO))):
        props = {"name": f"Place {i}"}
        if key:
            props[key] = f"11000{i}7"
        features.append({"type": "Feature", "properties": props, "geometry": {"type": kind, "coordinates": coords}})
    path = os.path.join(folder, f"areas_{key or 'none'}.geojson")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=1)
    return path


@pytest.mark.parametrize("key", ["codarea", "CD_MUN", None])
def test_geojson_keys_and_mixed_geometries(spark, scratch, key):
    path = write_collection(scratch, key)
    rows = {r["geo_name"]: r for r in boundary_summary(read_geojson(spark, path)).collect()}
    expected_codes = ("110000", "110001") if key else ("000000", "000000")
    assert rows["Place 0"]["code"] == expected_codes[0] and rows["Place 1"]["code"] == expected_codes[1]
    assert rows["Place 0"]["n_polygons"] == 1 and rows["Place 0"]["n_vertices"] == 5
    assert rows["Place 1"]["n_polygons"] == 2 and rows["Place 1"]["n_vertices"] == 9
    assert rows["Place 1"]["min_lon"] == -50.0 and rows["Place 1"]["max_lat"] == -7.5


def test_web_mercator_round_trip(spark, scratch):
    geo = read_geojson(spark, write_collection(scratch, "codarea"))
    r = 6378137.0
    fwd = F.transform(
        "geometry",
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda p: F.array(F.lit(r) * F.radians(p[0]), F.lit(r) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(p[1]) / 2)))
            ),
        ),
    )
    back = geo.select("code", to_wgs84(fwd, 3857).alias("geometry"))
    a = {x["code"]: x for x in boundary_summary(geo.withColumn("geo_name", F.lit(None)).withColumn("geom_type", F.lit(None))).collect()}
    for row in boundary_summary(back.withColumn("geo_name", F.lit(None)).withColumn("geom_type", F.lit(None))).collect():
        for k in ("min_lon", "max_lon", "min_lat", "max_lat"):
            assert abs(row[k] - a[row["code"]][k]) < 1e-9
    with pytest.raises(ValueError):
        to_wgs84(F.col("geometry"), 31983)


def test_place_names_from_json_array(spark, scratch):
    path = os.path.join(scratch, "names.json")
    # Made-up municipality names for the test.
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"id": 3550308, "nome": "São Paulo "}, {"id": 3304557, "nome": "RIO"}], fh, indent=2)
    got = sorted(tuple(r) for r in read_place_names(spark, path, fmt="json").collect())
    assert got == [("330455", "RIO"), ("355030", "São Paulo ")]
    with pytest.raises(Exception):
        read_place_names(spark, os.path.join(scratch, "missing.json"), fmt="json").collect()


def test_csv_export_round_trip(spark, scratch):
    rows = [("110001 - Alfa", 64, 31, "48.44%"), ("350001 - São Beta, \"Sul\"", 64, 2, "3.12%"), (None, 51, 0, "0.00%")]
    frame = spark.createDataFrame(rows, "place string, demand long, migrant long, outflow_pct string")
    headers = ["Mun. Origem", "Demanda Total", "Volume Exportado", "Taxa de Evasão"]
    path = write_ranking_csv(frame.toDF(*headers), scratch, (2019, 2023))
    assert path.endswith("evasoes_2019_2023")
    back = read_csv(spark, path, "place string, demand long, migrant long, outflow_pct string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(headers)
    root = write_report_set({"Evasoes": frame, "Polos Receptores": frame}, scratch, (2019, 2023))
    assert root.endswith("relatorio_sih_2019_2023")
    assert sorted(os.listdir(root)) == ["Evasoes", "Polos Receptores"]
    assert CSV_OPTIONS["header"] == "true"
