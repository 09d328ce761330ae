"""Municipality names: a list of (id, nome) where id is the six-digit code plus a check digit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.columns import place_code6
from careflow.sources.tables import PLACE_NAMES_SCHEMA, conform


def read_place_names(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Name lookup ``(code, name)`` keyed by the first six characters of ``id``.

    ``fmt="json"`` reads a JSON array of objects (one file may span many
    lines). Reading fails on a missing or malformed source instead of
    returning an empty lookup. Nothing is de-duplicated.
    """
    if fmt == "json":
        raw = spark.read.schema(PLACE_NAMES_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)
    else:
        raw = spark.read.format(fmt).load(path)
    names = conform(raw, PLACE_NAMES_SCHEMA)
    return names.select(place_code6("id").alias("code"), F.col("nome").alias("name"))


def names_by_prefix(spark_names_raw: DataFrame) -> DataFrame:
    """Every leading prefix of each id's text, with the row's name.

    Turns "id begins with code" into an equality join: the lookup is a
    fixed-size dimension of short ids, and a few prefixes per row keep it so.
    """
    ids = spark_names_raw.select(F.col("id").cast("string").alias("id_text"), F.col("nome").alias("name"))
    return ids.select(
        F.explode(F.sequence(F.lit(1), F.length("id_text"))).alias("n"),
        "id_text",
        "name",
    ).select(F.expr("substring(id_text, 1, n)").alias("prefix"), "name")


def read_place_rows(spark: SparkSession, path: str) -> DataFrame:
    """The raw (id, nome) rows, conformed to the declared schema."""
    return conform(spark.read.parquet(path), PLACE_NAMES_SCHEMA)
