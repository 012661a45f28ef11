"""CSV I/O in a standard dialect: UTF-8, a header row, comma delimiters, doubled quotes and no whitespace trimming."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory, preserving column order. Both null and '' become empty fields."""
    df.write.options(**_DIALECT, emptyValue="", lineSep="\n").csv(path)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with `schema`, or as strings by default. Empty fields are '' in string columns and null otherwise.

    A header that does not match the schema, or a malformed row, fails the job. Disabling `multiline`
    lets Spark split large files, but fields must then contain no line breaks. In a file with CRLF
    line endings, CRLF inside a field is read as LF.
    """
    return _reader(spark, multiline).csv(path, schema=schema).fillna("")


def csv_scan_inferred(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with the schema inferred from all rows. Empty fields are read as null.

    To prevent schema drift between exports, `text_columns` (such as codes with leading zeros) are
    always read as strings. Any other column that is numeric or entirely null is read as a double.
    """
    inferred_df = _reader(spark, multiline).option("inferSchema", True).csv(path)

    def coerce_type(field: StructField) -> StructField:
        if field.name in text_columns:
            return StructField(field.name, StringType())
        is_all_null = (
            field.dataType == StringType()
            and inferred_df.filter(col(field.name).isNotNull()).isEmpty()
        )
        if isinstance(field.dataType, NumericType) or is_all_null:
            return StructField(field.name, DoubleType())
        return field

    return (
        _reader(spark, multiline)
        .schema(StructType([coerce_type(field) for field in inferred_df.schema]))
        .csv(path)
    )


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )
