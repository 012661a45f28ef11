"""Storage for a job's output tables, CSV exports and data quality findings."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from greenledger.sources.csv_files import csv_scan, csv_sink
from greenledger.sources.locations import Location
from greenledger.sources.workspace import new_folder

log = logging.getLogger(__name__)


class DataCheckError(RuntimeError):
    """Raised when a job's output fails a data quality check."""


def output_location(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Location:
    """Resolve the output directory, defaulting to a new one in shared storage. It must not overlap the input."""
    if output_dir is None:
        return new_folder(spark, "output")
    source = Location(spark, str(input_dir))
    target = Location(spark, str(output_dir))
    if source.contains(target) or target.contains(source):
        raise ValueError(
            f"The output folder {output_dir} must lie apart from the input {input_dir}"
        )
    return target


class OutputStore:
    """Named outputs under one root directory: Parquet tables as `<name>`, CSV exports as `<name>.csv`."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, input_dir: str, output_dir: "OutputTarget"
    ) -> "OutputStore":
        """Return the output store for a job that reads the raw tables in `input_dir`."""
        if isinstance(output_dir, OutputStore):
            return output_dir
        return cls(output_location(spark, input_dir, output_dir))

    def save_table(self, name: str, df: DataFrame, replace: bool = True) -> DataFrame:
        """Write a table and read it back. If `replace` is false, raise when the table already exists."""
        if not replace and (
            (self.root / name).exists() or (self.root / name).published()
        ):
            raise FileExistsError(
                f"The table {name} already exists in {self.root.path}"
            )
        self._write(name, df.write.parquet)
        self._schemas[name] = df.schema
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a stored table; one that was not written to the end is refused."""
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(self._committed(name))

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write or overwrite a CSV export and read it back. Null strings are returned as ''."""
        self._write(f"{name}.csv", partial(csv_sink, df))
        self._schemas[f"{name}.csv"] = df.schema
        return self.csv(name)

    def csv(self, name: str) -> DataFrame:
        """Read a CSV export with its original schema if this store wrote it, otherwise as strings."""
        return csv_scan(
            self.spark, self.csv_path(name), self._schemas.get(f"{name}.csv")
        )

    def csv_path(self, name: str) -> str:
        """Return the directory of a committed CSV export."""
        return self._committed(f"{name}.csv")

    def save_geojson(self, name: str, features_df: DataFrame) -> DataFrame:
        """Write newline-delimited GeoJSON features to `<name>.geojsonl` and read them back."""
        self._write(
            f"{name}.geojsonl", features_df.write.option("ignoreNullFields", False).json
        )
        return self.spark.read.json(
            self._committed(f"{name}.geojsonl"), features_df.schema, mode="FAILFAST"
        )

    def report(self, name: str, findings_df: DataFrame) -> None:
        """Write rows that need manual review under `findings/` and log the row count."""
        count = self.save_table(f"findings/{name}", findings_df).count()
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d rows in %s/findings",
            name,
            count,
            self.root.path,
        )

    def record_metrics(self, name: str, metrics: Mapping[str, object]) -> None:
        """Write run metrics to `metrics/<name>.json` and log them."""
        metrics_json = json.dumps(dict(metrics))
        (self.root / f"metrics/{name}.json").write_text(metrics_json + "\n")
        log.info("%s: %s", name, metrics_json)

    def _write(self, dir_name: str, write_fn: Callable[[str], None]) -> None:
        (self.root / dir_name).publish(write_fn)

    def _committed(self, dir_name: str) -> str:
        if committed_dir := (self.root / dir_name).published():
            return committed_dir.path
        raise FileNotFoundError(
            f"{(self.root / dir_name).path} is absent or was not written to the end"
        )


# A job's output destination: a directory path, a store shared with other jobs, or None for a new directory.
OutputTarget = str | OutputStore | None
