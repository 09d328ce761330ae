"""Labelled rankings, display formatting and the long-form analysis bundle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.functions.columns import (
    format_count,
    format_percent,
    is_local,
    is_migrant,
    outflow_rate,
    period_label,
    place_label,
    share_pct,
    state_prefix,
)
from careflow.functions.states import STATE_ABBREVIATIONS, state_abbreviation, state_code
from careflow.operators.analyses import GAP_MIN_DEMAND, OUTFLOW_MIN_DEMAND, flow_counts
from careflow.session import reliable_checkpoint

# Rows kept in the exported rankings.
REPORT_TOP = 20

# Column headers of the exported reports, in order.
OUTFLOW_HEADERS = ("Mun. Origem", "Demanda Total", "Volume Exportado", "Taxa de Evasão")
HUB_HEADERS = ("Mun. Destino", "Admissões Totais", "Pacientes de Fora")
GAP_HEADERS = ("Municipio", "Especialidade", "Volume Deslocado")
# Sheet names of the report set.
OUTFLOW_SHEET = "Evasoes"
HUB_SHEET = "Polos Receptores"
GAP_SHEET = "Vazios Assistenciais"


def label_places(frame: DataFrame, key: str, place_names: DataFrame) -> DataFrame:
    """Add ``place`` = ``code - name`` for ``frame[key]``; a code with several names repeats."""
    names = place_names.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    joined = frame.join(names, frame[key] == names["_code"], "left")
    return joined.withColumn("place", place_label(F.col(key), F.col("_name"))).drop("_code", "_name")


def _outflow_ranked(outflow: DataFrame, place_names: DataFrame, k: int) -> DataFrame:
    top = outflow.orderBy(F.desc("outflow_rate"), F.asc_nulls_last("origin")).limit(k)
    return label_places(top, "origin", place_names).withColumns(
        {"_m": -F.col("outflow_rate"), "_k": F.col("origin")}
    )


def _hubs_ranked(hubs: DataFrame, place_names: DataFrame, k: int) -> DataFrame:
    top = hubs.orderBy(F.desc("received"), F.asc_nulls_last("destination")).limit(k)
    return label_places(top, "destination", place_names).withColumns(
        {"_m": -F.col("received").cast("double"), "_k": F.col("destination")}
    )


def _rank_order():
    return (F.asc("_m"), F.asc_nulls_last("_k"), F.asc_nulls_last("place"))


def outflow_report(outflow: DataFrame, place_names: DataFrame, k: int = REPORT_TOP) -> DataFrame:
    """Top ``k`` exporting origins, labelled, with the rate as text, in ranking order."""
    ranked = _outflow_ranked(outflow, place_names, k)
    return ranked.orderBy(*_rank_order()).select(
        "place", "demand", "migrant", format_percent("outflow_rate").alias("outflow_pct")
    )


def hub_report(hubs: DataFrame, place_names: DataFrame, k: int = REPORT_TOP) -> DataFrame:
    """Top ``k`` receiving municipalities, labelled, in ranking order."""
    return _hubs_ranked(hubs, place_names, k).orderBy(*_rank_order()).select("place", "admissions", "received")


def gap_report(gaps: DataFrame, place_names: DataFrame) -> DataFrame:
    """Every service gap, labelled; no limit."""
    labelled = label_places(gaps, "origin", place_names)
    return labelled.select("place", "specialty", "displaced").orderBy(
        F.desc("displaced"), F.asc_nulls_last("place"), F.asc_nulls_last("specialty")
    )


def report_bundle(outflow: DataFrame, hubs: DataFrame, place_names: DataFrame, k: int = REPORT_TOP) -> DataFrame:
    """Both labelled rankings as one report set, sheet by sheet in ranking order."""
    a = _outflow_ranked(outflow, place_names, k).select(
        F.lit(OUTFLOW_SHEET).alias("sheet"), "place", F.col("demand").alias("total"), "migrant",
        format_percent("outflow_rate").alias("outflow_pct"), F.lit(0).alias("_s"), "_m", "_k",
    )
    b = _hubs_ranked(hubs, place_names, k).select(
        F.lit(HUB_SHEET).alias("sheet"), "place", F.col("admissions").alias("total"),
        F.col("received").alias("migrant"), F.lit(None).cast("string").alias("outflow_pct"),
        F.lit(1).alias("_s"), "_m", "_k",
    )
    return a.unionByName(b).orderBy("_s", *_rank_order()).drop("_s", "_m", "_k")


def kpi_display(kpi: DataFrame) -> DataFrame:
    return kpi.select(
        format_count("total").alias("total_text"),
        format_count("migrant").alias("migrant_text"),
        format_percent("migrant_pct").alias("migrant_pct_text"),
    )


def with_headers(frame: DataFrame, headers) -> DataFrame:
    """Rename a report's columns to its display headers, in order."""
    return frame.toDF(*headers)


def _metrics(section: str, k1: Column, k2: Column, **values: Column) -> Column:
    """An array of (section, k1, k2, metric, value) structs, one per value."""
    return F.array(
        *[
            F.struct(
                F.lit(section).alias("section"),
                k1.cast("string").alias("k1"),
                k2.cast("string").alias("k2"),
                F.lit(name).alias("metric"),
                value.cast("double").alias("value"),
            )
            for name, value in values.items()
        ]
    )


# What the sections of the bundle count by, and the flags that tell their groups apart.
BUNDLE_KEYS = ("year", "month", "origin", "specialty", "destination")
BUNDLE_GROUPS = ((), ("year", "month"), ("origin",), ("origin", "specialty"), ("destination",))
BUNDLE_FLAGS = ("all_year", "all_origin", "all_specialty", "all_destination")


def bundle_counts(flows: DataFrame, admissions: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Total, local and migrant admissions in every group that ``analysis_bundle`` reports on.

    ``admissions`` is how many admissions a row of ``flows`` stands for (one by default); negative
    numbers take back admissions of other rows. With ``by``, other columns of ``flows``, each of
    their values has counts of its own, which add up.

    Grouping sets count the rows for all sections in one scan and one shuffle.
    """
    n = F.lit(1) if admissions is None else admissions
    counted = flows.select(
        *by,
        *BUNDLE_KEYS,
        n.alias("n"),
        F.when(is_local(), n).otherwise(0).alias("l"),
        F.when(is_migrant(), n).otherwise(0).alias("m"),
    )
    if not by:
        counted = counted.unionByName(_nothing(counted, l=0, m=0, n=0))
    groups = [[F.col(c) for c in (*by, *group)] for group in BUNDLE_GROUPS]
    return counted.groupingSets(groups, *by, *BUNDLE_KEYS).agg(
        F.sum("n").alias("total"), F.sum("l").alias("local"), F.sum("m").alias("migrant"),
        *[F.grouping(flag.removeprefix("all_")).cast("int").alias(flag) for flag in BUNDLE_FLAGS],
    )


def _nothing(frame: DataFrame, **numbers: int) -> DataFrame:
    """A row for ``frame`` that counts nothing: an empty cohort has totals too."""
    return frame.sparkSession.range(1).select(
        *[F.lit(None).cast(frame.schema[c].dataType).alias(c) for c in BUNDLE_KEYS],
        *[F.lit(number).cast(frame.schema[c].dataType).alias(c) for c, number in numbers.items()],
    )


def add_up_counts(counts: DataFrame) -> DataFrame:
    """Rows of ``bundle_counts`` with several counts of a group, added up to one for each."""
    nothing = _nothing(counts, total=0, local=0, migrant=0, **dict.fromkeys(BUNDLE_FLAGS, 1))
    return counts.select(nothing.columns).unionByName(nothing).groupBy(*BUNDLE_KEYS, *BUNDLE_FLAGS).agg(
        *[F.sum(c).alias(c) for c in ("total", "local", "migrant")]
    )


def bundle_of_counts(groups: DataFrame, year_min: int, year_max: int) -> DataFrame:
    """The sections of ``analysis_bundle`` from the counts of its groups."""
    year, _, origin, specialty, destination = (F.col(c) for c in BUNDLE_KEYS)
    total, local, migrant, none = F.col("total"), F.col("local"), F.col("migrant"), F.lit(None)
    rows = (
        F.when((F.col("all_year") == 0) & year.isNotNull() & (total > 0),
               _metrics("monthly", period_label(), none, local=local, migrant=migrant))
        .when((F.col("all_specialty") == 0) & (local == 0) & (total >= GAP_MIN_DEMAND),
              _metrics("gaps", origin, specialty, displaced=total))
        .when((F.col("all_origin") == 0) & (F.col("all_specialty") == 1) & (total > OUTFLOW_MIN_DEMAND),
              _metrics("outflow", origin, none, demand=total, migrant=migrant, outflow_rate=outflow_rate("migrant", "total")))
        .when((F.col("all_destination") == 0) & (total > 0),
              _metrics("hubs", destination, none, admissions=total, received=migrant))
        .when(F.expr("all_year + all_origin + all_specialty + all_destination = 4"),
              _metrics("kpi", none, none, total=total, migrant=migrant, migrant_pct=share_pct("migrant", "total")))
    )
    years = groups.sparkSession.range(1).select(
        F.inline(_metrics("years", none, none, year_min=F.lit(year_min), year_max=F.lit(year_max)))
    )
    return years.unionByName(groups.select(F.inline(rows)))


def analysis_bundle(flows: DataFrame, year_min: int, year_max: int) -> DataFrame:
    """Year window plus the five analyses of one filter, as (section, k1, k2, metric, value)."""
    return bundle_of_counts(bundle_counts(flows), year_min, year_max)


def state_report_sets(flows: DataFrame, place_names: DataFrame, states: tuple[str, ...] = (), k: int = REPORT_TOP) -> DataFrame:
    """The three labelled reports for each home state and, with ``state`` NULL, the country.

    A state's reports cover its residents: which of its municipalities they
    leave, where they are treated, and which services they lack at home. With
    ``states`` (codes or abbreviations), only those sets. ``position`` orders the rows of a sheet.
    """
    abbreviation = state_abbreviation(state_prefix("origin"))
    wanted = F.array(F.lit(None).cast("string"), abbreviation)
    if states:
        chosen = [STATE_ABBREVIATIONS[state_code(s)] for s in states]
        flows = flows.where(abbreviation.isin(chosen))
        wanted = F.array(abbreviation)
    # Residents of no known state are in the country's set alone.
    member = F.explode(F.when(abbreviation.isNotNull(), wanted).otherwise(F.array(F.lit(None).cast("string")))).alias("state")
    cube = reliable_checkpoint(flow_counts(flows, "origin", "destination", "specialty"))
    sums = [F.sum(c).alias(c) for c in ("total", "local", "migrant")]

    outflow = cube.groupBy("origin").agg(*sums).where(F.col("total") > OUTFLOW_MIN_DEMAND).select(
        "*", member, outflow_rate("migrant", "total").alias("rate")
    )
    hubs = cube.select("*", member).groupBy("state", "destination").agg(*sums)
    gaps = cube.groupBy("origin", "specialty").agg(*sums).where((F.col("local") == 0) & (F.col("total") >= GAP_MIN_DEMAND))

    def sheet(name: str, rows: DataFrame, place: str, order: Column, limit: int | None, **columns: Column) -> DataFrame:
        in_set = Window.partitionBy("state").orderBy(F.desc(order), F.asc_nulls_last(place))
        if limit is not None:
            rows = rows.withColumn("rank", F.row_number().over(in_set)).where(F.col("rank") <= limit)
        values = {"specialty": F.lit(None), "migrant": F.lit(None), "outflow_pct": F.lit(None), **columns}
        types = {"specialty": "string", "migrant": "long", "outflow_pct": "string"}
        labelled = label_places(rows, place, place_names).select(
            "state", F.lit(name).alias("sheet"), "place", "total", order.cast("double").alias("_order"),
            (F.col(place) if limit is not None else F.lit(None).cast("string")).alias("_code"),
            *[values[c].cast(t).alias(c) for c, t in types.items()],
        )
        ranking = Window.partitionBy("state").orderBy(
            F.desc("_order"), F.asc_nulls_last("_code"), F.asc_nulls_last("place"), F.asc_nulls_last("specialty")
        )
        return labelled.select(
            "state", "sheet", "place", "specialty", "total", "migrant", "outflow_pct", F.row_number().over(ranking).alias("position")
        )

    migrant = F.col("migrant")
    return (
        sheet(OUTFLOW_SHEET, outflow, "origin", F.col("rate"), k, migrant=migrant, outflow_pct=format_percent("rate"))
        .unionByName(sheet(HUB_SHEET, hubs, "destination", migrant, k, migrant=migrant))
        .unionByName(sheet(GAP_SHEET, gaps.select("*", member), "origin", F.col("total"), None, specialty=F.col("specialty")))
    )


# The columns and headers of each sheet of a state's report set.
STATE_SHEETS = {
    OUTFLOW_SHEET: (("place", "total", "migrant", "outflow_pct"), OUTFLOW_HEADERS),
    HUB_SHEET: (("place", "total", "migrant"), HUB_HEADERS),
    GAP_SHEET: (("place", "specialty", "total"), GAP_HEADERS),
}
