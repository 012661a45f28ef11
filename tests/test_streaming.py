"""Check that streaming jobs produce the same tables regardless of arrival order or restarts."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from greenledger.catalog import JOBS
from greenledger.plans.sql_fragments import blank
from greenledger.plans.threats.sql import IMPACT_REJECTS
from greenledger.sources.locations import Location
from greenledger.sources.raw import InputError
from greenledger.sources.schemas import RAW_SCHEMAS
from greenledger.streaming.feeds import StreamSource
from greenledger.streaming.sinks import RETENTION_CONFIG_KEY, AppendTable, MergeTable
from tests.odd_rows import make_release_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_raw_table,
    get_reference_sql,
)

STREAMED_TABLES = {
    "impact_clean_stream": "site_impacts",
    "site_threat_counts_stream": "site_impacts",
    "release_monthly_stream": "pollutant_releases",
    "release_dedup_stream": "pollutant_releases",
    "release_latest_upsert": "pollutant_releases",
    "taxa_refresh_stream": "tree_pages",
    "pressure_index_stream": "site_overlays",
}
QUARANTINE_QUERIES = {
    "impact_clean_stream": IMPACT_REJECTS,
    "release_latest_upsert": "FROM pollutant_releases WHERE "
    + " OR ".join(map(blank, ["icp", "nazev_typu_uniku", "nazev_latky"])),
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_restart_and_late_data(
    spark, dirty_dir, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    streamed_table = STREAMED_TABLES[name]
    landing_dir = input_dir / f"{streamed_table}.parquet"
    landing_dir.mkdir(parents=True)
    for table_name in RAW_SCHEMAS.keys() - {streamed_table}:
        (input_dir / f"{table_name}.parquet").write_bytes(
            Path(dirty_dir, f"{table_name}.parquet").read_bytes()
        )
    rows = pq.read_table(Path(dirty_dir, f"{streamed_table}.parquet"))

    def write_input_file(file_index: int) -> None:
        """Write every third row, so a row's duplicates and updates arrive in different micro-batches."""
        pq.write_table(rows[file_index::3], landing_dir / f"{file_index}.parquet")

    original_append = AppendTable.append

    def append_then_fail(table, batch_df, batch_id):
        original_append(table, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    write_input_file(2)
    write_input_file(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(AppendTable, "append", append_then_fail)
        JOBS[name](spark, str(input_dir), output_dir)

    write_input_file(1)
    assert_matches_sql(
        JOBS[name](spark, str(input_dir), output_dir),
        get_reference_sql(name),
        dirty_dir,
    )
    if name in QUARANTINE_QUERIES:
        quarantine_df = spark.read.parquet(f"{output_dir}/{name}/quarantine").drop(
            "batch", "part"
        )
        assert (
            assert_matches_sql(quarantine_df, QUARANTINE_QUERIES[name], dirty_dir) > 0
        )


def test_single_file_export_is_processed_in_batches_exactly_once(
    spark, sample_dir, dirty_dir, tmp_path
):
    for _ in range(2):
        pressure_index_df = JOBS["pressure_index_stream"](
            spark, sample_dir, str(tmp_path)
        )
        assert_matches_sql(
            pressure_index_df, get_reference_sql("pressure_index_stream"), sample_dir
        )
        assert (
            len(
                list(
                    (tmp_path / "pressure_index_stream/progress/commits").glob("[0-9]*")
                )
            )
            == 3
        )
    with pytest.raises(InputError, match="has changed since it was streamed"):
        JOBS["pressure_index_stream"](spark, dirty_dir, str(tmp_path))


def test_merge_table_upserts_each_batch_idempotently(spark, tmp_path):
    schema = "key string, value double"
    table = MergeTable(
        Location(spark, str(tmp_path)), create_df(spark, schema, []).schema, ["key"]
    )
    expected = {}
    assert_same_rows(table.read(), [])
    for batch_id, updates in enumerate(
        [{"a": 1.0, None: 2.0}, {"a": None, "b": 3.0}, {None: math.inf}, {}, {"a": 5.0}]
    ):
        for _ in range(2):
            table.merge(create_df(spark, schema, updates.items()), batch_id)
        expected |= updates
        assert_same_rows(table.read(), expected.items())


def test_small_batch_does_not_rewrite_large_table(spark, tmp_path):
    large_df, small_df = (
        spark.range(0, row_count, 1, 1).selectExpr("id", f"id * {row_count} AS value")
        for row_count in (50_000, 2)
    )
    table = MergeTable(Location(spark, str(tmp_path)), large_df.schema, ["id"])
    for batch_id, batch_df in enumerate([large_df, small_df, small_df, small_df]):
        table.merge(batch_df, batch_id)
    assert not (tmp_path / "snapshots").exists()
    assert_same_rows(table.read().filter("id < 3"), [(0, 0), (1, 2), (2, 100_000)])


@pytest.mark.parametrize(
    ("name", "own"),
    [("release_dedup_stream", "201403"), ("release_latest_upsert", "2013")],
)
def test_small_late_batch_reads_only_affected_partition(
    spark, tmp_path, monkeypatch, name, own
):
    def write_input_file(file_index: int, years) -> None:
        reports = [
            make_release_row(
                "P", "1", year=year, filed=datetime(year + 1, 3, 1, tzinfo=UTC)
            )
            for year in years
        ]
        pq.write_table(
            make_raw_table("pollutant_releases", reports),
            landing_dir / f"{file_index}.parquet",
        )

    def run_job():
        return JOBS[name](spark, str(tmp_path / "in"), str(tmp_path / "out"))

    (landing_dir := tmp_path / "in" / "pollutant_releases.parquet").mkdir(parents=True)
    write_input_file(0, range(2010, 2020))
    write_input_file(1, [2013])
    run_job()

    original_drain = StreamSource.drain
    original_read = AppendTable.read
    scanned_partitions = set()

    def spy_read(table, parts):
        df = original_read(table, parts)
        scanned_partitions.update(Path(file).parent.name for file in df.inputFiles())
        return df

    def drain_with_read_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "read", spy_read)
            original_drain(*args)

    monkeypatch.setattr(StreamSource, "drain", drain_with_read_spy)
    write_input_file(2, [2013])
    assert run_job().count() == 10
    assert scanned_partitions == {f"part={own}"}


@pytest.mark.parametrize(("retained", "oldest_kept"), [(0, 4), (2, 2), (10, 0)])
def test_superseded_batches_are_deleted_after_retention(
    spark, tmp_path, retained, oldest_kept
):
    session = spark.newSession()
    session.conf.set(RETENTION_CONFIG_KEY, str(retained))
    batch_dfs = [
        create_df(session, "key long, value long", [(batch_id % 2, batch_id)])
        for batch_id in range(7)
    ]
    table = MergeTable(Location(session, str(tmp_path)), batch_dfs[0].schema, ["key"])
    for batch_id in [*range(7), 6]:
        table.merge(batch_dfs[batch_id], batch_id)
    assert_same_rows(table.read(), [(0, 6), (1, 5)])
    assert (
        min(
            int(batch_dir.name.removeprefix("batch="))
            for batch_dir in tmp_path.glob("*/batch=*")
        )
        == oldest_kept
    )
