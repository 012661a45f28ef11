"""Scratch space in the checkpoint directory shared by all executors."""

import io
import uuid
import zipfile
from collections.abc import Callable
from importlib.resources import files
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from greenledger.session import checkpoint_folder
from greenledger.sources.locations import Location

_LIBRARY_ARCHIVE = "greenledger-library.zip"


def new_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the shared checkpoint directory."""
    return (
        Location(spark, checkpoint_folder(spark))
        / f"greenledger-{label}-{uuid.uuid4().hex}"
    )


class Scratch:
    """Context manager that tracks a computation's temporary tables and deletes any that remain on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, Callable[[], None]]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.free(*(table for table, _ in self._tables))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary Parquet table and read it back."""
        spark = df.sparkSession
        temp_dir = new_folder(spark, "scratch")
        cleanup = temp_dir.make_temporary_folder()
        path = (temp_dir / "rows").path
        df.write.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, cleanup))
        return table

    def free(self, *dfs: DataFrame) -> None:
        """Delete tables returned by `store`, which must not be read again. Other DataFrames are ignored."""
        for table, cleanup in list(self._tables):
            if any(table is df for df in dfs):
                cleanup()
                self._tables.remove((table, cleanup))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared storage for the lifetime of the application.

    The table survives executor loss, truncates the lineage and gives downstream joins accurate size statistics.
    """
    return Scratch().store(df)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that Python tasks can import it."""
    sc = spark.sparkContext
    if any(file.endswith(_LIBRARY_ARCHIVE) for file in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    dir_queue = [("greenledger", files("greenledger"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for prefix, directory in dir_queue:
            for entry in directory.iterdir():
                if entry.is_dir():
                    dir_queue.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    temp_dir = new_folder(spark, "library")
    temp_dir.make_temporary_folder()
    (temp_dir / _LIBRARY_ARCHIVE).write_bytes(zip_buffer.getvalue())
    sc.addPyFile((temp_dir / _LIBRARY_ARCHIVE).uri())
