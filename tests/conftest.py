"""Shared fixtures for Spark sessions and raw input tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from greenledger.session import SHARED_FOLDER_SETTING, build_session
from greenledger.sources.schemas import RAW_SCHEMAS
from greenledger.sources.workspace import Scratch
from tests.odd_rows import EDGE_CASE_ROWS
from tests.scrambling import scrambled
from tests.support import make_raw_table, write_raw_tables

# Tuned for tiny tables, where startup and memory allocation dominate the runtime.
_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", _TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session that mimics large-scale query plans by disabling auto-broadcast and partition coalescing.

    The time zone is set far from UTC to check that results do not depend on it either.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def dirty_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables with handwritten edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("dirty")
    for table_name in RAW_SCHEMAS:
        edge_cases = make_raw_table(table_name, EDGE_CASE_ROWS[table_name])
        sample = pq.read_table(Path(sample_dir, f"{table_name}.parquet")).cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def scrambled_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables with skewed keys and invalid values, each split into three files."""
    output_dir = tmp_path_factory.mktemp("scrambled")
    for table_name in RAW_SCHEMAS:
        table = scrambled(
            table_name, pq.read_table(Path(sample_dir, f"{table_name}.parquet"))
        )
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], output_dir / f"{table_name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory with an empty copy of every raw table."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each scratch table as the test writes it."""
    original_store, row_counts = Scratch.store, []

    def store_and_count(scratch: Scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in stored_df.inputFiles())
        )
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_count)
    return row_counts
