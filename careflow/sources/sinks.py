"""Report sinks: CSV rankings and named report sets.

Reports are top-k tables or gap lists with one row per place, so each is
written as a single file part (``coalesce(1)``) for people to open directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from careflow.session import checkpoint_root

# Options that make Spark's CSV match common spreadsheet CSV: quoted with
# double quotes, empty strings kept empty, padding kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

OUTFLOW_EXPORT_NAME = "evasoes"
REPORT_SET_NAME = "relatorio_sih"


def export_name(prefix: str, years: tuple[int, int]) -> str:
    return f"{prefix}_{years[0]}_{years[1]}"


def write_csv(frame: DataFrame, path: str, mode: str = "overwrite") -> str:
    frame.coalesce(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_ranking_csv(frame: DataFrame, out_dir: str, years: tuple[int, int], prefix: str = OUTFLOW_EXPORT_NAME) -> str:
    """Write a report as CSV under ``out_dir/<prefix>_<year_min>_<year_max>``."""
    return write_csv(frame, f"{out_dir.rstrip('/')}/{export_name(prefix, years)}")


def write_report_set(
    sheets: dict[str, DataFrame], out_dir: str, years: tuple[int, int], fmt: str = "csv", prefix: str = REPORT_SET_NAME
) -> str:
    """Write several named reports as one set: one dataset per sheet under one folder."""
    root = f"{out_dir.rstrip('/')}/{export_name(prefix, years)}"
    for sheet, frame in sheets.items():
        target = f"{root}/{sheet}"
        if fmt == "csv":
            write_csv(frame, target)
        else:
            frame.coalesce(1).write.mode("overwrite").format(fmt).save(target)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, inside the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/careflow-runs/{name}-{uuid.uuid4().hex}"
