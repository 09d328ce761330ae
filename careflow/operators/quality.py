"""Validation, de-duplication and profiling of raw admission records.

Admission files arrive monthly: a row may be delivered twice (a file loaded
again), or resubmitted in a later processing month with corrections. These
operators validate rows, pick the current version of each admission and
describe what is wrong with the raw data.

All of them aggregate before they join: per-key winners are chosen with a
``max`` over a struct (even a key holding a third of all rows is reduced
before the shuffle, see ``per_number``), and dimension lookups are joined to
small per-code counts, not to raw rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.functions.columns import code_digits, month_of, place_code6, state_prefix, year_of
from careflow.functions.states import STATE_ABBREVIATIONS
from careflow.sources.tables import ADMISSIONS_SCHEMA

ADMISSION_COLUMNS = tuple(f.name for f in ADMISSIONS_SCHEMA.fields)

# Valid age range for ingestion; the analyses use 0-120 as their default.
INGEST_AGE_RANGE = (0, 130)

# About the most rows that one task sorts to group them by admission number.
ROWS_PER_TASK = 2_000_000
# Rows are counted per group of numbers, which takes far less memory than per number.
NUMBER_GROUPS = 65_536


def rejection_reason(age_range: tuple[int, int] = INGEST_AGE_RANGE) -> Column:
    """The first failed check of an admission row, or NULL for a valid row."""
    lo, hi = age_range
    return (
        F.when(~code_digits("n_aih", 13), F.lit("no_number"))
        .when(F.col("dt_inter").isNull(), F.lit("no_date"))
        .when(~code_digits("munic_res", 6), F.lit("bad_origin"))
        .when(~code_digits("cnes", 7), F.lit("bad_facility"))
        .when(F.col("espec").isNull(), F.lit("no_specialty"))
        .when(F.col("idade").isNotNull() & ~F.col("idade").between(lo, hi), F.lit("bad_age"))
    )


def validate_admissions(admissions: DataFrame) -> DataFrame:
    """Every input row, unchanged, plus ``reason`` (NULL when valid)."""
    return admissions.select(*ADMISSION_COLUMNS, rejection_reason().alias("reason"))


def version_order() -> Column:
    """Ordering of versions of one admission: later load, then later month, then column values.

    Struct comparison puts NULL first, so NULL is the smallest value.
    """
    rest = [c for c in ADMISSION_COLUMNS if c not in ("n_aih", "competencia", "loaded_at")]
    return F.struct("loaded_at", "competencia", *rest)


def per_number(admissions: DataFrame, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summarize(admissions)``, for a function that groups by ``n_aih``, in tasks of bounded size.

    Spark would group the rows in the tasks that read them first, and sort them for that. Rows compress well, so such a
    task can hold many millions, and nearly all numbers come once. So rows are dealt out by number before any sorting, to
    as many tasks as their count needs. Only numbers with a large part of a task's rows are combined where they are read.
    """
    group = F.pmod(F.hash("n_aih"), F.lit(NUMBER_GROUPS))
    counts = admissions.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    frequent = F.collect_list(F.when(F.col("n") > ROWS_PER_TASK // 4, F.col("group")))
    total, frequent = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), frequent).first()
    tasks = max(admissions.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK))
    if not frequent:
        return summarize(admissions.repartition(tasks, "n_aih"))
    is_frequent = group.isin(frequent)
    rare = summarize(admissions.where(~is_frequent).repartition(tasks, "n_aih"))
    return rare.unionByName(summarize(admissions.where(is_frequent)))


def latest_versions(admissions: DataFrame) -> DataFrame:
    """One row per ``n_aih``: its latest version; exact copies collapse."""
    winners = per_number(admissions, lambda rows: rows.groupBy("n_aih").agg(F.max(version_order()).alias("v")))
    return winners.select(*[F.col(c) if c == "n_aih" else F.col(f"v.{c}").alias(c) for c in ADMISSION_COLUMNS])


def version_changes(admissions: DataFrame) -> DataFrame:
    """When each version of an admission starts and stops to count, as processing months arrive in order.

    The columns of an admission with ``as_of``, the processing month of the change, and
    ``change``: 1 where the version becomes the latest of its number, -1 where a later month
    replaces it. The sum of the changes up to a month gives the table of ``latest_versions`` then.
    """
    arrival = Window.partitionBy("n_aih").orderBy("as_of")

    def latest_by_month(rows: DataFrame) -> DataFrame:
        monthly = rows.groupBy("n_aih", F.col("competencia").alias("as_of")).agg(F.max(version_order()).alias("v"))
        latest = monthly.withColumn("latest", F.max("v").over(arrival)).where(F.col("v").eqNullSafe(F.col("latest")))
        return latest.withColumn("until", F.lead("as_of").over(arrival))

    replaced = per_number(admissions, latest_by_month)
    changes = F.array(
        F.struct("as_of", F.lit(1).alias("change")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("change"))
    )
    return replaced.select("n_aih", "v", F.inline(changes)).where(F.col("as_of").isNotNull()).select(
        *[F.col(c) if c == "n_aih" else F.col(f"v.{c}").alias(c) for c in ADMISSION_COLUMNS], "as_of", "change"
    )


def resubmission_changes(admissions: DataFrame) -> DataFrame:
    """Numbers delivered more than once, with the fields that changed from first to last version."""
    # Few numbers repeat, so only their rows are shuffled whole.
    repeated = admissions.groupBy("n_aih").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("n_aih")
    distinct_rows = admissions.join(repeated, "n_aih", "left_semi").groupBy(*ADMISSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_number = distinct_rows.groupBy("n_aih").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min(version_order()).alias("first"),
        F.max(version_order()).alias("last"),
    )
    compared = [c for c in ADMISSION_COLUMNS if c not in ("n_aih", "competencia", "loaded_at")]
    flags = F.array(
        *[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in compared]
    )
    return per_number.where(F.col("copies") > 1).select(
        "n_aih", "copies", "versions", F.filter(flags, lambda x: x.isNotNull()).alias("changed")
    )


def _month_index_of_competencia(c: Column) -> Column:
    return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 5, 2).try_cast("int")


def late_arrivals(admissions: DataFrame) -> DataFrame:
    """Rows per processing month by delay since the admission month."""
    lag = _month_index_of_competencia(F.col("competencia")) - (
        F.year("dt_inter") * 12 + F.month("dt_inter")
    )
    bucket = (
        F.when(F.col("dt_inter").isNull(), F.lit("no_date"))
        .when(lag < 0, F.lit("early"))
        .when(lag <= 1, F.lit("on_time"))
        .when(lag <= 6, F.lit("late"))
        .when(lag > 6, F.lit("very_late"))
    )
    return admissions.groupBy("competencia", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def data_quality_profile(admissions: DataFrame, specialties: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and malformed values of every admission column.

    One scan: each row is unpivoted into (column, value-as-text) pairs and
    counted per distinct value (combined on each executor first); the
    per-column profile is then a small aggregation over those counts. The
    text forms are one-to-one for every column type, so distinct counts are
    exact.
    """
    # Dates and timestamps travel as their day and microsecond numbers:
    # one-to-one like their text, and much cheaper to produce.
    as_text = {
        "dt_inter": F.unix_date("dt_inter").cast("string"),
        "loaded_at": F.unix_micros("loaded_at").cast("string"),
    }
    pairs = admissions.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), as_text.get(c, F.col(c).cast("string")).alias("value"))
                    for c in ADMISSION_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known_specialties = specialties.where(F.col("espec").isNotNull()).select(F.col("espec").alias("known_espec")).distinct()
    per_value = per_value.join(
        known_specialties,
        (F.col("column_name") == F.lit("espec")) & (F.col("value") == F.col("known_espec")),
        "left",
    )
    v = F.col("value")
    age = v.try_cast("int")
    bad = (
        F.when(F.col("column_name") == "n_aih", ~code_digits(v, 13))
        .when(F.col("column_name") == "munic_res", ~code_digits(v, 6))
        .when(F.col("column_name") == "cnes", ~code_digits(v, 7))
        .when(F.col("column_name") == "espec", F.col("known_espec").isNull())
        .when(F.col("column_name") == "idade", ~F.coalesce(age.between(0, 120), F.lit(False)))
        .when(F.col("column_name") == "sexo", ~v.isin("1", "3"))
        .when(F.col("column_name") == "competencia", ~F.coalesce(v.rlike("^[0-9]{4}(0[1-9]|1[0-2])\\z"), F.lit(False)))
        .otherwise(F.lit(False))
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.count(v).alias("distinct_values"),
        F.sum(F.when(v.isNotNull() & bad, F.col("n")).otherwise(0)).cast("long").alias("invalid"),
    )
    # Every column has its row, also in the profile of an empty table.
    columns = admissions.sparkSession.createDataFrame(list(enumerate(ADMISSION_COLUMNS)), "pos int, column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values", "invalid")]
    return columns.join(profile, "column_name", "left").orderBy("pos").select("column_name", *counts)


def unmatched_codes(
    admissions: DataFrame,
    facilities: DataFrame,
    specialties: DataFrame,
    place_names: DataFrame,
    boundaries: DataFrame,
) -> DataFrame:
    """Admission codes that match no facility, specialty, place name or boundary.

    Codes are counted first (one row per distinct code), then anti-joined
    with the reference codes, which come from fixed-size dimension tables.
    """
    counted = (
        admissions.select(
            F.explode(
                F.array(
                    F.struct(F.lit("facility").alias("kind"), F.col("cnes").alias("code")),
                    F.struct(F.lit("specialty").alias("kind"), F.col("espec").alias("code")),
                    F.struct(F.lit("place").alias("kind"), F.col("munic_res").alias("code")),
                )
            ).alias("k")
        )
        .select("k.*")
        .where(F.col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    by_kind = counted.select(
        F.explode(
            F.when(F.col("kind") == "place", F.array(F.lit("name"), F.lit("boundary"))).otherwise(
                F.array(F.col("kind"))
            )
        ).alias("kind"),
        "code",
        "rows",
    )
    references = (
        facilities.select(F.lit("facility").alias("kind"), F.col("cnes").alias("code"))
        .unionByName(specialties.select(F.lit("specialty").alias("kind"), F.col("espec").alias("code")))
        .unionByName(place_names.select(F.lit("name").alias("kind"), F.col("code")))
        .unionByName(boundaries.select(F.lit("boundary").alias("kind"), F.col("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return by_kind.join(references, ["kind", "code"], "left_anti").select(
        "kind", "code", "rows"
    )


def hospital_conflicts(facilities: DataFrame, admissions: DataFrame) -> DataFrame:
    """Facility codes listed more than once and the admission rows they add."""
    listed = facilities.groupBy("cnes").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("munic_mov").alias("municipalities")
    ).where(F.col("listings") > 1)
    per_code = admissions.where(F.col("cnes").isNotNull()).groupBy("cnes").agg(
        F.count(F.lit(1)).alias("admissions")
    )
    joined = listed.join(per_code, "cnes", "left").withColumn(
        "admissions", F.coalesce(F.col("admissions"), F.lit(0).cast("long"))
    )
    return joined.select(
        "cnes",
        "listings",
        "municipalities",
        "admissions",
        (F.col("admissions") * (F.col("listings") - 1)).alias("extra_rows"),
    )


def specialty_name_merges(specialties: DataFrame, admissions: DataFrame) -> DataFrame:
    """Specialty names held by more than one code, and the admissions they merge."""
    shared = (
        specialties.where(F.col("descricao").isNotNull())
        .groupBy("descricao")
        .agg(F.array_sort(F.collect_set("espec")).alias("codes"))
        .where(F.size("codes") > 1)
    )
    code_rows = shared.select("descricao", "codes", F.explode("codes").alias("espec"))
    per_code = admissions.groupBy("espec").agg(F.count(F.lit(1)).alias("rows"))
    return (
        code_rows.join(per_code, "espec", "left")
        .groupBy(F.col("descricao").alias("specialty"))
        .agg(F.first("codes").alias("codes"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("admissions"))
    )


def place_codes(place_names_raw: DataFrame) -> DataFrame:
    return place_names_raw.select(place_code6("id").alias("code"), F.col("nome").alias("name"))


def corrected_flows(
    current: DataFrame, facilities: DataFrame, specialties: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Flows with repaired codes, one row per row of ``current`` (the latest version of each admission).

    Spaces around codes go, a municipality's seventh (check) digit goes, and a
    one-digit specialty gets its leading zero back. What is still malformed,
    or names no state or specialty, becomes NULL. A facility listed in
    several municipalities has no known destination. ``keep`` passes extra columns through.
    """
    described = specialties.groupBy(F.col("espec").alias("specialty_code")).agg(F.min("descricao").alias("specialty"))
    # The spellings of each code: itself, and without its zero unless that is another code.
    bare = described.where(F.col("specialty_code").rlike("^0[0-9]\\z")).withColumn("spelling", F.substring("specialty_code", 2, 1))
    bare = bare.join(described.select(F.col("specialty_code").alias("spelling")), "spelling", "left_anti")
    spellings = described.withColumn("spelling", F.col("specialty_code")).unionByName(bare)
    located = facilities.groupBy("cnes").agg(F.min("munic_mov").alias("destination"), F.max("munic_mov").alias("_other"))
    located = located.where(F.col("destination") == F.col("_other")).drop("_other")

    place = F.trim("munic_res")
    place = F.when(code_digits(place, 7), F.substring(place, 1, 6)).otherwise(place)
    known_place = code_digits(place, 6) & state_prefix(place).isin(list(STATE_ABBREVIATIONS))
    facility = F.trim("cnes")
    repaired = current.select(
        F.col("n_aih").alias("admission_id"),
        F.col("dt_inter").alias("admitted_on"),
        year_of("dt_inter").alias("year"),
        month_of("dt_inter").alias("month"),
        F.when(known_place, place).alias("origin"),
        F.when(code_digits(facility, 7), facility).alias("cnes"),
        F.trim("espec").alias("spelling"),
        F.when(F.col("idade").between(0, 120), F.col("idade")).alias("age"),
        F.when(F.col("sexo").isin("1", "3"), F.col("sexo")).alias("sex"),
        *keep,
    )
    return repaired.join(located, "cnes", "left").join(spellings, "spelling", "left").select(
        "admission_id", "admitted_on", "year", "month", "origin", "destination", "specialty_code", "specialty", "age", "sex", *keep
    )
