"""Brazilian state codes and their abbreviations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 27 two-digit state codes of municipality codes and their abbreviations.
STATE_ABBREVIATIONS = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA", "31": "MG", "32": "ES", "33": "RJ", "35": "SP", "41": "PR",
    "42": "SC", "43": "RS", "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}


def state_abbreviation(code: Column) -> Column:
    """Abbreviation of a two-digit state code; NULL for an unknown code."""
    pairs = [F.lit(x) for kv in STATE_ABBREVIATIONS.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), code)


def state_code(state: str) -> str:
    """Two-digit code of a state given by code or abbreviation; an unknown state is an error."""
    codes = {abbreviation: code for code, abbreviation in STATE_ABBREVIATIONS.items()}
    code = codes.get(state.upper(), state)
    if code not in STATE_ABBREVIATIONS:
        raise ValueError(f"unknown state: {state}")
    return code


def states_frame(spark: SparkSession) -> DataFrame:
    """The state lookup as a 27-row DataFrame (state_code, state)."""
    return spark.createDataFrame(
        sorted(STATE_ABBREVIATIONS.items()), "state_code string, state string"
    )
