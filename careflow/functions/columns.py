"""Scalar column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "UNKNOWN_NAME",
    "col_or",
    "is_local",
    "is_migrant",
    "count_local",
    "count_migrant",
    "year_of",
    "month_of",
    "period_label",
    "state_prefix",
    "place_code6",
    "place_label",
    "outflow_rate",
    "share_pct",
    "ratio",
    "format_percent",
    "format_count",
    "month_start",
    "name_fallback",
    "fill_rate",
    "code_digits",
]

# Display text for a place whose name is not known.
UNKNOWN_NAME = "Desconhecido"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_local(origin: Column | str = "origin", destination: Column | str = "destination") -> Column:
    """True when treated in the home municipality; NULL if either side is unknown."""
    return col_or(origin) == col_or(destination)


def is_migrant(origin: Column | str = "origin", destination: Column | str = "destination") -> Column:
    """True when treated elsewhere; NULL if either side is unknown.

    Never derived as total minus local: rows with an unknown side are neither.
    """
    return col_or(origin) != col_or(destination)


def count_local(origin="origin", destination="destination") -> Column:
    return F.count_if(is_local(origin, destination))


def count_migrant(origin="origin", destination="destination") -> Column:
    return F.count_if(is_migrant(origin, destination))


def year_of(d: Column | str) -> Column:
    return F.year(col_or(d)).cast("long")


def month_of(d: Column | str) -> Column:
    return F.month(col_or(d)).cast("long")


def period_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """``YYYY-MM``; NULL when either part is NULL."""
    return F.concat(
        col_or(year).cast("string"), F.lit("-"), F.lpad(col_or(month).cast("string"), 2, "0")
    )


def state_prefix(code: Column | str) -> Column:
    """First two characters of a municipality code: its state."""
    return F.substring(col_or(code).cast("string"), 1, 2)


def place_code6(place_id: Column | str) -> Column:
    """First six characters of a lookup id written in decimal."""
    return F.substring(col_or(place_id).cast("string"), 1, 6)


def place_label(code: Column | str, name: Column | str, unknown: str = UNKNOWN_NAME) -> Column:
    """``code - name`` with a fallback name; NULL when the code is NULL."""
    code = col_or(code)
    return F.when(code.isNotNull(), F.concat(code, F.lit(" - "), F.coalesce(col_or(name), F.lit(unknown))))


def outflow_rate(migrant: Column | str = "migrant", demand: Column | str = "demand") -> Column:
    """Percentage of demand treated elsewhere: multiplies by 100 first, then divides."""
    return F.try_divide(col_or(migrant) * F.lit(100.0), col_or(demand))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """Percentage that divides first, then multiplies by 100; 0.0 for an empty whole."""
    return F.coalesce(F.try_divide(col_or(part).cast("double"), col_or(whole)) * F.lit(100.0), F.lit(0.0))


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Plain fraction, NULL when the whole is zero."""
    return F.try_divide(col_or(part).cast("double"), col_or(whole))


def format_percent(rate: Column | str) -> Column:
    """Two decimals, half to even on the stored double, and a percent sign."""
    return F.concat(F.format_number(col_or(rate), 2), F.lit("%"))


def format_count(n: Column | str) -> Column:
    """Whole number with ``.`` between groups of three digits."""
    return F.translate(F.format_number(col_or(n), 0), ",", ".")


def month_start(year: Column | str = "year", month: Column | str = "month") -> Column:
    """First day of the month; NULL when the year or month is NULL."""
    return F.make_date(col_or(year).cast("int"), col_or(month).cast("int"), F.lit(1))


def name_fallback(*names: Column | str, unknown: str = UNKNOWN_NAME) -> Column:
    return F.coalesce(*[col_or(n) for n in names], F.lit(unknown))


def fill_rate(rate: Column | str) -> Column:
    return F.coalesce(col_or(rate), F.lit(0.0))


def code_digits(code: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits (no spaces, no signs)."""
    return F.coalesce(col_or(code).rlike(f"^[0-9]{{{n}}}\\z"), F.lit(False))
