"""Parquet table sinks with exactly-once semantics for micro-batches.

Each batch is published atomically to a directory named after its batch ID. A batch replayed after
a restart overwrites its previous directory, so no rows are lost or duplicated.
As with a streaming query, a table has one writer at a time and only the last batch may be replayed.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import LongType, StructType

from greenledger.operators.ranking import latest_per_key
from greenledger.sources.locations import Location
from greenledger.sources.schemas import empty_dataframe
from greenledger.streaming.manifests import (
    Contents,
    get_batch_location,
    read_contents,
    write_manifest,
)

# Session config: how many batches a MergeTable retains files superseded by a snapshot, for in-flight readers.
RETENTION_CONFIG_KEY = "spark.greenledger.retainedBatches"
DEFAULT_RETAINED_BATCHES = 10


class Part(NamedTuple):
    """The output of one batch for one partition, with its size in bytes."""

    batch: int
    partition: str
    folder: Location
    size: int


class AppendTable:
    """An append-only table, partitioned by batch ID and then by the integer expression `partition`."""

    def __init__(
        self, root: Location, schema: StructType, partition: Column | None = None
    ):
        self._root = root
        self._schema = schema
        self._partition = lit(0) if partition is None else coalesce(partition, lit(0))
        self._written: dict[int, Callable[[], None]] = {}
        self._own_record: Contents | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit the rows of one batch."""
        writer = df.select(
            *self._schema.names, self._partition.alias("part")
        ).write.partitionBy("part")
        contents = {
            existing_id: sizes
            for existing_id, sizes in self._contents().items()
            if existing_id != batch_id
        }

        def write_batch(path: str) -> None:
            writer.parquet(path)
            contents[batch_id] = write_manifest(
                Location(self._root.spark, path), batch_id, contents
            )

        self._written[batch_id] = get_batch_location(self._root, batch_id).publish(
            write_batch
        )
        self._own_record = contents

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            str(value) for (value,) in df.select(self._partition).distinct().collect()
        ]

    def parts(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> list[Part]:
        """List committed parts, oldest first, optionally limited to `partitions` and batch IDs below `before`."""
        return [
            Part(
                batch_id,
                partition,
                get_batch_location(self._root, batch_id) / f"part={partition}",
                size,
            )
            for batch_id, sizes in sorted(self._contents().items())
            if before is None or batch_id < before
            for partition, size in sorted(sizes.items())
            if partitions is None or partition in partitions
        ]

    def read(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        spark = self._root.spark
        paths = [
            part.folder.path for part in (self.parts() if parts is None else parts)
        ]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self._schema)
        )

    def drop_unused(self, live_parts: Collection[Part], before: int) -> None:
        """Delete batches written by this instance that precede `before` and contain none of `live_parts`."""
        live_ids = {
            part.batch
            for part in live_parts
            if part.folder.path.startswith(self._root.path)
        }
        for batch_id in [
            batch_id
            for batch_id in self._written
            if batch_id < before and batch_id not in live_ids
        ]:
            del self._own_record[batch_id]
            self._written.pop(batch_id)()

    def _contents(self) -> Contents:
        """Return the table metadata. The writer caches it, while readers reload the manifests on every call."""
        return (
            read_contents(self._root) if self._own_record is None else self._own_record
        )


class MergeTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    For each key, the row with the highest `order_by` values is kept; by default, the one from the latest batch.
    Each batch writes only a delta, and reads apply the deltas on top of the latest snapshot of their
    `partition`, which must be derived from the key. When a batch updates a partition whose deltas total at least half
    its snapshot size, only that partition is compacted. Partitions without deltas are read without a shuffle.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str] = ("version",),
        partition: Column | None = None,
    ):
        versioned_schema = StructType(list(schema)).add("version", LongType())
        self._snapshots = AppendTable(root / "snapshots", versioned_schema, partition)
        self._changes = AppendTable(root / "changes", versioned_schema, partition)
        self._keys = list(keys)
        self._newest = list(order_by)
        self._retained = max(
            0,
            int(
                root.spark.conf.get(RETENTION_CONFIG_KEY, str(DEFAULT_RETAINED_BATCHES))
            ),
        )

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, which must contain at most one row per key."""
        self._changes.append(
            df.withColumn("version", lit(batch_id).cast("long")), batch_id
        )
        parts_to_compact = [
            part
            for base, *deltas in self._layers(batch_id).values()
            if len(deltas) > 1 and deltas[-1].batch == batch_id
            if 2 * sum(delta.size for delta in deltas) >= base.size
            for part in (base, *deltas)
        ]
        if parts_to_compact:
            self._snapshots.append(self._latest(parts_to_compact), batch_id)
            retention_cutoff = batch_id - self._retained
            live_parts = [
                part
                for layers in self._layers(retention_cutoff).values()
                for part in layers
            ]
            for table in (self._snapshots, self._changes):
                table.drop_unused(live_parts, retention_cutoff)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        partitions = self._layers().values()
        compacted_df = self._changes.read(
            layers[0] for layers in partitions if len(layers) == 1
        )
        merged_df = self._latest(
            [part for layers in partitions if len(layers) > 1 for part in layers]
        )
        return compacted_df.unionByName(merged_df).drop("version")

    def _latest(self, parts: Sequence[Part]) -> DataFrame:
        return latest_per_key(self._changes.read(parts), self._keys, self._newest)

    def _layers(self, before: int | None = None) -> dict[str, list[Part]]:
        """Map each partition to its latest snapshot prior to batch `before`, if any, and all later deltas."""
        layers = defaultdict(
            list,
            {part.partition: [part] for part in self._snapshots.parts(before=before)},
        )
        for part in self._changes.parts():
            if (
                not layers[part.partition]
                or part.batch > layers[part.partition][0].batch
            ):
                layers[part.partition].append(part)
        return layers
