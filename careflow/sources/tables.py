"""Declared schemas and readers for the admission tables.

Sources are read with the schemas below, never inferred. Parquet files carry
their own physical schema, so for Parquet the declared schema is applied by a
conforming projection: columns are matched whatever their name case, codes
stored as integers (or as whole floats) become their decimal text, and an
optional column that is absent becomes a typed NULL. Text formats (CSV,
JSON) get the declared schema directly on the reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DecimalType,
    ByteType,
    ShortType,
)

ADMISSIONS_SCHEMA = StructType(
    [
        StructField("n_aih", StringType()),
        StructField("dt_inter", DateType()),
        StructField("munic_res", StringType()),
        StructField("cnes", StringType()),
        StructField("espec", StringType()),
        StructField("idade", IntegerType()),
        StructField("sexo", StringType()),
        StructField("competencia", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
# Age and sex are optional in admission sources; the processing month and
# load time are only present in delivered monthly files.
ADMISSIONS_OPTIONAL = ("idade", "sexo", "competencia", "loaded_at")

FACILITIES_SCHEMA = StructType(
    [
        StructField("cnes", StringType()),
        StructField("munic_mov", StringType()),
        StructField("nome_fantasia", StringType()),
    ]
)
FACILITIES_OPTIONAL = ("nome_fantasia",)

SPECIALTIES_SCHEMA = StructType(
    [StructField("espec", StringType()), StructField("descricao", StringType())]
)

PLACE_NAMES_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("nome", StringType())]
)

BOUNDARY_ROWS_SCHEMA = StructType(
    [
        StructField("codarea", StringType()),
        StructField("name", StringType()),
        StructField("geom_type", StringType()),
        StructField("coordinates", StringType()),
    ]
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def as_code_text(column: Column, source_type) -> Column:
    """Cast a code column to its decimal text.

    Integer codes become their digits; whole floating-point codes go through
    ``long`` first so that 355030.0 becomes ``355030`` and not ``355030.0``.
    """
    if isinstance(source_type, StringType):
        return column
    if isinstance(source_type, _INTEGRAL):
        return column.cast("long").cast("string")
    if isinstance(source_type, _FRACTIONAL):
        return F.when(column == F.floor(column), column.cast("long").cast("string")).otherwise(
            column.cast("string")
        )
    return column.cast("string")


def _conform_column(frame: DataFrame, name: str, field: StructField) -> Column:
    source_type = frame.schema[name].dataType
    column = F.col(f"`{name}`")
    target = field.dataType
    if isinstance(target, StringType):
        out = as_code_text(column, source_type)
    elif isinstance(target, DateType) and not isinstance(source_type, DateType):
        out = F.to_date(column)
    elif isinstance(target, LongType) and isinstance(source_type, StringType):
        out = column.cast("decimal(38,0)").cast("long")
    else:
        out = column.cast(target)
    return out.alias(field.name)


def present_columns(frame: DataFrame) -> set[str]:
    """Lower-cased names of the columns a source actually has."""
    return {c.lower() for c in frame.columns}


def conform(
    frame: DataFrame, schema: StructType, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Project ``frame`` onto ``schema``.

    Names match case-insensitively. A missing column listed in ``optional``
    becomes a typed NULL; any other missing column is an error, because a
    silently empty key would make every join miss.
    """
    by_lower = {c.lower(): c for c in frame.columns}
    columns = []
    for field in schema.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            if field.name not in optional:
                raise ValueError(
                    f"source lacks required column {field.name!r}; has {frame.columns}"
                )
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            columns.append(_conform_column(frame, actual, field))
    return frame.select(*columns)


def read_source(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """Read ``path`` in ``fmt`` without schema inference.

    Parquet and ORC carry their physical schema in the files; every other
    format gets ``schema`` on the reader.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt not in ("parquet", "orc", "delta"):
        reader = reader.schema(schema)
    return reader.load(path)


@dataclass(frozen=True)
class Admissions:
    """Admission rows in the declared schema, and which optional columns exist.

    ``has_age`` and ``has_sex`` are recorded before the conforming projection
    adds NULL columns, so that the age filter is skipped for a source without
    ages instead of dropping every row.
    """

    frame: DataFrame
    has_age: bool
    has_sex: bool


def admissions_from(frame: DataFrame) -> Admissions:
    present = present_columns(frame)
    return Admissions(
        conform(frame, ADMISSIONS_SCHEMA, ADMISSIONS_OPTIONAL),
        has_age="idade" in present,
        has_sex="sexo" in present,
    )


def read_admissions(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> Admissions:
    return admissions_from(read_source(spark, path, ADMISSIONS_SCHEMA, fmt, **options))


def read_facilities(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return conform(
        read_source(spark, path, FACILITIES_SCHEMA, fmt, **options),
        FACILITIES_SCHEMA,
        FACILITIES_OPTIONAL,
    )


def read_specialties(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return conform(read_source(spark, path, SPECIALTIES_SCHEMA, fmt, **options), SPECIALTIES_SCHEMA)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet dataset per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class FlowInputs:
    admissions: Admissions
    facilities: DataFrame
    specialties: DataFrame


def read_flow_inputs(spark: SparkSession, base_dir: str) -> FlowInputs:
    """The three tables behind the flows view, from a folder of Parquet tables."""
    return FlowInputs(
        read_admissions(spark, table_path(base_dir, "internacoes")),
        read_facilities(spark, table_path(base_dir, "hospital")),
        read_specialties(spark, table_path(base_dir, "especialidade")),
    )
