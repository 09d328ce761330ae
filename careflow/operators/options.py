"""Domains offered by the filter panel and the choices derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.columns import place_label, state_prefix
from careflow.functions.states import states_frame
from careflow.sources.tables import Admissions


def filter_options(admissions: Admissions, specialties: DataFrame, window: DataFrame) -> DataFrame:
    """(facet, value) rows: specialty names, sex codes, origin states and the default years.

    ``window`` is the one-row (year_min, year_max) frame. Sex codes and state
    prefixes come from one scan of the admissions: each row is unpivoted into
    its (facet, value) pairs, and the distinct pairs are combined on each
    executor before the shuffle. The sex facet is empty when the source has
    no sex column.
    """
    adm = admissions.frame
    pairs = [F.struct(F.lit("state").alias("facet"), state_prefix("munic_res").alias("value"))]
    if admissions.has_sex:
        pairs.insert(0, F.struct(F.lit("sex").alias("facet"), F.col("sexo").alias("value")))
    from_admissions = (
        adm.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    )
    specialty = specialties.where(F.col("descricao").isNotNull()).select(
        F.lit("specialty").alias("facet"), F.col("descricao").alias("value")
    ).distinct()
    years = window.select(
        F.explode(
            F.array(
                F.struct(F.lit("year_min").alias("facet"), F.col("year_min").cast("string").alias("value")),
                F.struct(F.lit("year_max").alias("facet"), F.col("year_max").cast("string").alias("value")),
            )
        ).alias("y")
    ).select("y.*")
    return specialty.unionByName(from_admissions).unionByName(years)


def known_states(spark: SparkSession, admissions: DataFrame) -> DataFrame:
    """Origin state prefixes present in the data that are real state codes."""
    prefixes = admissions.where(F.col("munic_res").isNotNull()).select(
        state_prefix("munic_res").alias("state_code")
    ).distinct()
    return prefixes.join(F.broadcast(states_frame(spark)), "state_code", "inner").select("state_code", "state")


def place_options(place_names: DataFrame, states=()) -> DataFrame:
    """``code - name`` labels of municipalities in the chosen states (all if none chosen)."""
    names = place_names
    if states:
        test = None
        for s in states:
            t = F.col("code").startswith(s)
            test = t if test is None else test | t
        names = names.where(test)
    return names.select("code", place_label("code", "name").alias("label"))


def labels_for_codes(place_names: DataFrame, codes: list[str]) -> DataFrame:
    return place_options(place_names).where(F.col("code").isin(codes))

