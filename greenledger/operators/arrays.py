"""Executor-side helpers for slicing Arrow batches and handling variable-length runs stored in flat arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from greenledger.sources.workspace import ship_library

SLICE_ROWS = 2048

_MEMBERS_PER_BATCH = 16_384


def map_batches(
    df: DataFrame,
    work: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply `work` with `df.mapInArrow`."""

    def run_and_release_memory(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        # Python workers are reused across tasks, and their allocators would otherwise retain freed memory while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def slice_batches_by_weight(
    batches: Iterable[pa.RecordBatch],
    weight_func: Callable[[pa.RecordBatch], np.ndarray],
    max_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a total weight of at most `max_weight`. A heavier row gets its own slice."""
    for batch in batches:
        cumulative_weights = sizes_to_offsets(weight_func(batch))
        start = 0
        while start < batch.num_rows:
            max_rows = (
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] + max_weight,
                    side="right",
                )
                - 1
                - start
            )
            n_rows = int(np.clip(max_rows, 1, SLICE_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows


def as_lists(values: np.ndarray | pa.Array, sizes) -> pa.ListArray:
    """Split a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return lists.value_lengths().to_numpy().astype(np.int64)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run sizes to start offsets in a flat array, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, for consecutive runs of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_range_members(
    range_starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ranges with the given starts and sizes, yielding (range indices, values) in bounded batches."""
    offsets = sizes_to_offsets(sizes)
    for start in range(0, offsets[-1], _MEMBERS_PER_BATCH):
        range_indices = np.repeat(
            np.arange(len(sizes)),
            np.diff(offsets.clip(start, start + _MEMBERS_PER_BATCH)),
        )
        yield range_indices, (range_starts - offsets[:-1])[range_indices] + np.arange(
            start, start + len(range_indices)
        )
