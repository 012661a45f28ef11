"""File-based streaming sources for the raw tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from greenledger.sources.locations import SUCCESS_MARKER, Location
from greenledger.sources.raw import InputError, check_raw, locate_raw, read_raw
from greenledger.sources.schemas import RAW_SCHEMAS, empty_dataframe
from greenledger.sources.store import output_location

# Process a backlog in at least this many micro-batches, or more if the per-batch file limit requires it.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000


class StreamSource:
    """A raw table as a streaming DataFrame (`rows`), plus the job's output and checkpoint directory (`folder`).

    A Parquet directory is streamed directly as new files land. A static export (a single file or any CSV)
    is split into Parquet files on the first run and must not change afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        table: str,
        output_dir: str | None,
        job_name: str,
    ):
        self.folder = output_location(spark, input_dir, output_dir) / job_name
        source = locate_raw(spark, input_dir, table)
        if not (source.path.endswith(".parquet") and source.is_folder()):
            source = self._cut_into_deliveries(
                read_raw(spark, input_dir, table), source
            )

        schema = RAW_SCHEMAS[table]
        num_files = len(spark.read.schema(schema).parquet(source.path).inputFiles())
        if num_files:
            check_raw(spark, input_dir, [table])
        files_per_batch = min(MAX_FILES_PER_BATCH, max(1, num_files // MIN_BATCHES))
        self.rows = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source.path)
        )
        self.empty_batch = empty_dataframe(spark, schema)

    def drain(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` on each micro-batch of new or updated rows until all available data is processed.

        On restart, an uncommitted batch is replayed with the same batch ID and rows.
        """
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _cut_into_deliveries(self, export_df: DataFrame, source: Location) -> Location:
        version = source.version()
        splits_dir = self.folder / "deliveries"
        committed_versions = splits_dir.folders_with(SUCCESS_MARKER)
        if not committed_versions:
            rows_per_file = math.ceil(export_df.count() / MIN_BATCHES)
            (splits_dir / version).publish(
                export_df.write.option("maxRecordsPerFile", rows_per_file).parquet
            )
        elif committed_versions != [version]:
            raise InputError(
                f"{source.path} has changed since it was streamed; deliver new rows as files in a folder"
            )
        return splits_dir / version
