"""Tests for CSV I/O, raw inputs, the output store and the shared checkpoint directory."""

import csv
import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from greenledger.session import checkpoint_folder
from greenledger.sources.csv_files import csv_scan, csv_scan_inferred, csv_sink
from greenledger.sources.locations import Location
from greenledger.sources.raw import SINGLE_LINE_SETTING, InputError, check_raw, read_raw
from greenledger.sources.schemas import text_schema
from greenledger.sources.store import OutputStore
from greenledger.sources.workspace import Scratch, materialize, ship_library
from tests.support import assert_same_rows, create_df, collect_rows, write_raw_tables

SPECIAL_CHARACTER_TEXTS = [
    *(
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        " ",
        "\t",
        "\\",
        '\\"',
        '"',
        '""',
        ' "a" ',
        "a,b",
        "#x",
        "\ufeffa",
        "a\x00",
    ),
    *("Šumava Ωμέγα Рила", "007", "1.50", "null", "first", "", "dlouhý text " * 5000),
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [(text, text) for text in SPECIAL_CHARACTER_TEXTS] + [("first", "second")]
    df = create_df(spark, "first string, second string", [*rows, (None, None)])
    csv_sink(df, str(tmp_path / "out"))
    assert_same_rows(
        csv_scan(spark, str(tmp_path / "out"), df.schema), [*rows, ("", "")]
    )

    stdlib_rows = []
    for part in (tmp_path / "out").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += list(csv.reader(csv_file))[1:]
    assert_same_rows(stdlib_rows, [*rows, ("", "")])


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "country_areas.csv").write_bytes(
        '\ufeffgeo,landuse,OBS_VALUE\r\nCZ:Česko,"a\r\nb",\r\n'.encode()
    )
    check_raw(spark, str(tmp_path), ["country_areas"])
    assert_same_rows(
        read_raw(spark, str(tmp_path), "country_areas"), [("CZ:Česko", "a\nb", "")]
    )


def test_csv_in_single_line_mode_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "tree_centroids.csv").write_text(
        "kod\n" + "".join(f"{number}\n" for number in range(3000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    for tables, num_partitions in (
        ("facilities", 1),
        ("facilities, tree_centroids", 4),
    ):
        session.conf.set(SINGLE_LINE_SETTING, tables)
        rows = collect_rows(
            read_raw(session, str(tmp_path), "tree_centroids").selectExpr(
                "kod", "spark_partition_id()"
            )
        )
        assert (
            len(rows),
            len(dict(rows)),
            len({partition_id for _, partition_id in rows}),
        ) == (3000, 3000, num_partitions)


def test_failed_fetch_is_read_from_csv_with_null_html(spark, tmp_path):
    (tmp_path / "tree_pages.csv").write_text(
        "fetch_id,page_kind,page_ref,fetched_at,html\n1,detail,,2025-09-01,\n"
    )
    assert_same_rows(
        read_raw(spark, str(tmp_path), "tree_pages").drop("fetched_at"),
        [(1, "detail", "", None)],
    )


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,c\n1,2\n", "a\n1\n", "a,b\n1,2,3\n"]
)
def test_csv_scan_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        csv_scan(spark, str(tmp_path / "in.csv"), text_schema("a b")).collect()


def test_csv_types_are_inferred_from_all_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "code,area,note,gap\n" + "007,1,2,\n" * 3000 + "008,2.5,late text,\n"
    )
    df = csv_scan_inferred(spark, str(tmp_path / "in.csv"), text_columns=["code"])
    assert [dtype for _, dtype in df.dtypes] == ["string", "double", "string", "double"]
    assert_same_rows(
        df.distinct(), [("007", 1.0, "2", None), ("008", 2.5, "late text", None)]
    )


def test_check_raw_reports_all_errors(spark, tmp_path):
    create_df(spark, "geo string, obs_value int", [("CZ", 1)]).write.parquet(
        str(tmp_path / "country_areas.parquet")
    )
    with pytest.raises(
        InputError, match="lacks landuse:string, obs_value:string; facilities: neither"
    ):
        check_raw(spark, str(tmp_path), ["country_areas", "facilities"])


def test_store_overwrites_unless_replace_is_false(spark, tmp_path):
    store = OutputStore.for_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    store.save_table("numbers", spark.range(1))
    store.save_table("numbers", spark.range(2))
    with pytest.raises(FileExistsError, match="already exists"):
        store.save_table("numbers", spark.range(3), replace=False)
    assert_same_rows(OutputStore(store.root).table("numbers"), [(0,), (1,)])


def test_store_preserves_previous_table_version(spark, tmp_path):
    store = OutputStore.for_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    store.save_table("numbers", spark.range(1))
    with pytest.raises(Exception, match="broken on purpose"):
        store.save_table(
            "numbers",
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('broken on purpose')) AS id"
            ),
        )
    assert_same_rows(store.table("numbers"), [(0,)])

    assert_same_rows(
        store.save_table("numbers", store.table("numbers").selectExpr("id + 5 AS id")),
        [(5,)],
    )
    (backup_dir,) = (tmp_path / "out" / "_replaced").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), [(0,)])


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_overwrite_interrupted_at_any_step_leaves_readable_table(
    spark, tmp_path, monkeypatch, moves_done
):
    store = OutputStore.for_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for num_rows in (1, 2):
        store.save_table("numbers", spark.range(num_rows))
    original_move = Location._move_to
    completed_moves = []

    def move_with_interrupt(source, target):
        if len(completed_moves) < moves_done:
            completed_moves.append(original_move(source, target))
        if len(completed_moves) == moves_done:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "_move_to", move_with_interrupt)
        store.save_table("numbers", spark.range(3))
    assert OutputStore(store.root).table("numbers").count() == (
        3 if moves_done == 2 else 2
    )
    with pytest.raises(FileExistsError, match="already exists"):
        store.save_table("numbers", spark.range(4), replace=False)
    assert store.save_table("numbers", spark.range(5)).count() == 5


def test_store_rejects_partially_written_table(spark, tmp_path):
    write_raw_tables(tmp_path / "out" / "numbers")
    with pytest.raises(FileNotFoundError, match="not written to the end"):
        OutputStore.for_job(spark, str(tmp_path / "in"), str(tmp_path / "out")).table(
            "numbers"
        )


@pytest.mark.parametrize(
    "output", ["data/in", "data/in/out", "data", "data/other/../in/"]
)
def test_store_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    with pytest.raises(ValueError, match="apart from the input"):
        OutputStore.for_job(spark, f"{tmp_path}/data/in", f"file:{tmp_path}/{output}")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        Path(checkpoint_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(session)


def test_scratch_deletes_only_its_own_tables(spark):
    def files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    materialized_df = materialize(spark.range(3))
    with Scratch() as scratch:
        first = scratch.store(materialized_df)
        second = scratch.store(materialized_df)
        scratch.free(first, materialized_df)
        assert [files_exist(df) for df in (first, second, materialized_df)] == [
            False,
            True,
            True,
        ]
    assert [files_exist(df) for df in (second, materialized_df)] == [False, True]


def test_ship_library_is_idempotent_and_includes_subpackages(spark):
    def list_shipped_modules(batches):
        (archive,) = (
            entry for entry in sys.path if entry.endswith("greenledger-library.zip")
        )
        yield pa.record_batch({"name": zipfile.ZipFile(archive).namelist()})

    for _ in range(2):
        ship_library(spark)
    assert ("greenledger/sources/workspace.py",) in collect_rows(
        spark.range(0, 1, 1, 1).mapInArrow(list_shipped_modules, "name string")
    )
