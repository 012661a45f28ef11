"""Streaming sink tables are opened from a few manifests, which stay consistent with the directories on disk."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from greenledger.sources.locations import Location
from greenledger.streaming import manifests
from greenledger.streaming.sinks import RETENTION_CONFIG_KEY, AppendTable, MergeTable
from tests.support import assert_same_rows, create_df

SCHEMA = "key long, value long"


@pytest.fixture(autouse=True)
def frequent_full_manifests(monkeypatch):
    monkeypatch.setattr(manifests, "FULL_MANIFEST_EVERY", 3)


def open_table(spark, table_dir: Path) -> AppendTable:
    return AppendTable(
        Location(spark, str(table_dir)), create_df(spark, SCHEMA, []).schema, col("key")
    )


def scan_table_contents(table_dir: Path) -> manifests.Contents:
    def get_partition_value(path: Path) -> str:
        return path.name.partition("=")[2]

    def get_partition_sizes(batch_dir: Path) -> dict[str, int]:
        return {
            get_partition_value(part): sum(
                file.stat().st_size for file in part.glob("*.parquet")
            )
            for part in batch_dir.glob("part=*")
        }

    return {
        int(get_partition_value(batch_dir)): get_partition_sizes(batch_dir)
        for batch_dir in table_dir.glob("batch=*")
    }


def test_opening_table_does_not_scan_old_batches(spark, tmp_path, monkeypatch):
    writer = open_table(spark, tmp_path)
    rows = [(batch_id % 3 - 1, batch_id) for batch_id in range(8)]
    for batch_id, row in enumerate(rows):
        writer.append(create_df(spark, SCHEMA, [row]), batch_id)
    accessed_paths = []
    original_resolve = Location._resolve
    monkeypatch.setattr(
        Location,
        "_resolve",
        lambda location: accessed_paths.append(location.path)
        or original_resolve(location),
    )

    assert len(writer.parts()) == 8 and not accessed_paths
    assert open_table(spark, tmp_path).parts() == writer.parts()
    assert {Path(path).relative_to(tmp_path).parts[0] for path in accessed_paths} == {
        "batch=*",
        "batch=7",
        "batch=6",
    }
    assert_same_rows(writer.read(writer.parts(["-1"], before=6)), [(-1, 0), (-1, 3)])
    assert writer.parts([]) == []


def test_reader_stays_consistent_when_restarted_writer_replays_last_batch(
    spark, tmp_path
):
    reader, expected = open_table(spark, tmp_path), []
    for batch_id, rows in enumerate([[(1, 1)], [], [(None, 2)], [(3, 3), (4, 4)]]):
        open_table(spark, tmp_path).append(create_df(spark, SCHEMA, [(9, 9)]), batch_id)
        open_table(spark, tmp_path).append(create_df(spark, SCHEMA, rows), batch_id)
        expected += rows
        assert_same_rows(reader.read(), expected)
        assert manifests.read_contents(
            Location(spark, str(tmp_path))
        ) == scan_table_contents(tmp_path)


def test_read_includes_batch_without_manifest_and_skips_incomplete_batch(
    spark, tmp_path
):
    legacy_df = create_df(spark, SCHEMA, [(5, 0)]).selectExpr("*", "key AS part")
    legacy_df.write.partitionBy("part").parquet(str(tmp_path / "batch=0"))
    (tmp_path / "batch=1" / "part=5").mkdir(parents=True)
    # Simulate a truncated file left by an interrupted copy.
    (tmp_path / "batch=1" / "part=5" / "half.parquet").write_bytes(b"PAR1")
    assert_same_rows(open_table(spark, tmp_path).read(), [(5, 0)])


def test_batch_that_fails_before_commit_is_not_recorded(spark, tmp_path, monkeypatch):
    def fail_move(*_):
        raise OSError("The store is away")

    table = open_table(spark, tmp_path)
    table.append(create_df(spark, SCHEMA, [(1, 0)]), 0)
    monkeypatch.setattr(Location, "_move_to", fail_move)
    with pytest.raises(OSError, match="away"):
        table.append(create_df(spark, SCHEMA, [(2, 1)]), 1)
    assert table.parts() == open_table(spark, tmp_path).parts()
    assert_same_rows(table.read(), [(1, 0)])


def test_batches_superseded_by_snapshot_are_removed_from_manifest(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(RETENTION_CONFIG_KEY, "0")
    root = Location(session, str(tmp_path))
    schema = create_df(session, SCHEMA, []).schema
    table = MergeTable(root, schema, ["key"])
    for batch_id in range(7):
        table.merge(create_df(session, SCHEMA, [(batch_id % 2, batch_id)]), batch_id)
        for subdir in ("changes", "snapshots"):
            assert manifests.read_contents(root / subdir) == scan_table_contents(
                tmp_path / subdir
            )
    assert 0 not in scan_table_contents(tmp_path / "changes")
    assert_same_rows(MergeTable(root, schema, ["key"]).read(), [(0, 6), (1, 5)])
