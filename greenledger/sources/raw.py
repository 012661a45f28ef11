"""Readers for the raw registers: `<input_dir>/<table>.parquet` or `<table>.csv`, each a file or a directory."""

from collections.abc import Iterable
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StringType, StructType

from greenledger.session import run_concurrently
from greenledger.sources.csv_files import csv_scan
from greenledger.sources.locations import Location
from greenledger.sources.schemas import EMPTY_MEANS_NULL, RAW_SCHEMAS

# Spark config key for a comma-separated list of CSV tables that have no multiline fields.
SINGLE_LINE_SETTING = "spark.greenledger.singleLineTables"


class InputError(ValueError):
    """Raised when a raw table is missing or does not match its declared schema."""


def locate_raw(spark: SparkSession, input_dir: str, table: str) -> Location:
    """Return the location of a raw table, preferring Parquet over CSV."""
    for suffix in ("parquet", "csv"):
        location = Location(spark, str(input_dir)) / f"{table}.{suffix}"
        if location.exists():
            return location
    raise InputError(
        f"{table}: neither {table}.parquet nor {table}.csv is in {input_dir}"
    )


def read_raw(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Validate a raw table's columns and read it with its declared schema.

    Each CSV file is read by a single task unless its table is listed in `SINGLE_LINE_SETTING`.
    """
    location = locate_raw(spark, input_dir, table)
    _check_columns(location, table, location.modified_ms())
    if location.path.endswith(".csv"):
        empty_to_null = {
            name: nullif(name, lit("")) for name in EMPTY_MEANS_NULL.get(table, ())
        }
        multiline = table not in map(
            str.strip, spark.conf.get(SINGLE_LINE_SETTING, "").split(",")
        )
        return csv_scan(
            spark, location.path, RAW_SCHEMAS[table], multiline
        ).withColumns(empty_to_null)
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(location.path)


def check_raw(spark: SparkSession, input_dir: str, tables: Iterable[str]) -> None:
    """Raise a single `InputError` listing every table that is missing or lacks a declared column."""

    def validate(table: str) -> str | None:
        try:
            read_raw(spark, input_dir, table)
        except InputError as error:
            return str(error)
        return None

    errors = [
        error
        for error in run_concurrently(
            spark, *(partial(validate, table) for table in tables)
        )
        if error
    ]
    if errors:
        raise InputError("; ".join(errors))


@lru_cache(maxsize=256)
def _check_columns(location: Location, table: str, _version: int) -> None:
    """Check for missing columns, which a Parquet read would silently fill with nulls. Cached per version."""

    def get_specs(schema: StructType) -> list[tuple[str, bool]]:
        return [
            (field.name.lower(), is_csv or isinstance(field.dataType, StringType))
            for field in schema
        ]

    reader = location.spark.read
    is_csv = location.path.endswith(".csv")
    expected = RAW_SCHEMAS[table]
    actual = get_specs(
        (
            reader.csv(location.path, header=True)
            if is_csv
            else reader.parquet(location.path)
        ).schema
    )
    missing = [
        field.simpleString()
        for field, spec in zip(expected, get_specs(expected))
        if spec not in actual
    ]
    if missing:
        raise InputError(f"{table}: lacks {', '.join(missing)}")
