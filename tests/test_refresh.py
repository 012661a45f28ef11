"""Tests for interrupting and resuming a full refresh."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from greenledger.plans.refresh import ResumableStore, full_refresh
from greenledger.plans.sql import FULL_REFRESH
from greenledger.plans.trees.sql import TREES_CLEAN
from greenledger.sources.locations import Location
from greenledger.sources.raw import InputError
from greenledger.sources.store import OutputStore
from tests.support import assert_matches_sql, make_raw_table, write_raw_tables


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_interrupted_refresh_resumes_without_rewriting_completed_outputs(
    spark, tmp_path, monkeypatch
):
    raw_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    original_write = OutputStore._write

    def write_partial_file(path: str):
        (Location(spark, path) / "part-torn.parquet").write_text("half a file")
        raise InterruptedError

    def write_with_interrupt(store, folder, write_fn):
        original_write(
            store, folder, write_partial_file if folder == "taxa_clean" else write_fn
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputStore, "_write", write_with_interrupt)
        full_refresh(spark, raw_dir, str(tmp_path))
    completed_files = list_part_files(tmp_path / "taxa_full.csv") | list_part_files(
        tmp_path / "impact_clean"
    )
    assert completed_files and not (tmp_path / "trees_clean").exists()

    assert (
        assert_matches_sql(
            full_refresh(spark, raw_dir, str(tmp_path)), FULL_REFRESH, raw_dir
        )
        == 15
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "trees_clean")), TREES_CLEAN, raw_dir
    )
    assert completed_files <= list_part_files(tmp_path)


def test_resumes_only_unfinished_run_with_same_input_fingerprint(spark, tmp_path):
    def run(fingerprint: str, num_rows: int) -> tuple[ResumableStore, int]:
        store = ResumableStore(Location(spark, str(tmp_path)), fingerprint)
        return store, store.save_table("numbers", spark.range(num_rows)).count()

    assert run("old", 1)[1] == 1
    assert run("old", 2)[1] == 1
    store, row_count = run("new", 3)
    assert row_count == 3
    store.finish()
    assert run("new", 4)[1] == 4


def test_refresh_writes_nothing_when_input_column_is_missing(spark, tmp_path):
    raw_dir = write_raw_tables(tmp_path / "in")
    pq.write_table(
        make_raw_table("facilities", []).drop_columns(["jtsky"]),
        tmp_path / "in" / "facilities.parquet",
    )
    with pytest.raises(InputError, match="facilities: lacks jtsky"):
        full_refresh(spark, raw_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
