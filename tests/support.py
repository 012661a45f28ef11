"""Helpers for building small raw tables and comparing results."""

import importlib
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from greenledger.catalog import JOBS
from greenledger.sources.schemas import RAW_SCHEMAS


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed to read it."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_raw_table(table_name: str, rows) -> pa.Table:
    """Build a raw table from dicts or tuples of its leading columns. Omitted columns are null."""
    schema = RAW_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_raw_tables(output_dir: Path, **tables) -> str:
    """Write all raw tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in RAW_SCHEMAS:
        pq.write_table(
            make_raw_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table_name in RAW_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that rows match, including duplicates and ignoring order. Floats may differ by `tolerance`."""
    actual, expected = collect_rows(actual), collect_rows(expected)

    def get_exact_key(row: tuple) -> str:
        return repr(
            [
                (
                    float
                    if isinstance(value, float)
                    else str(value) if value is not None else None
                )
                for value in row
            ]
        )

    def get_floats(row: tuple) -> list[float]:
        return [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    actual_counts = Counter(map(get_exact_key, actual))
    expected_counts = Counter(map(get_exact_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"
    sorted_results = (
        sorted(rows, key=lambda row: (get_exact_key(row), get_floats(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        pairs = zip(get_floats(actual_row), get_floats(expected_row))
        assert all(
            math.isclose(a, b, rel_tol=1e-8, abs_tol=tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, input_dir: str, tolerance: float = 1e-7
) -> int:
    """Assert that the result matches the SQL query's columns, types and rows, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql, input_dir)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected, tolerance)
    return actual.num_rows


def brute_force_components(nodes, edges) -> list[tuple]:
    """Return (node, smallest node in its connected component, component size) for each distinct node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]
