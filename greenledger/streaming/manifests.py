"""Manifests that record each batch's output, so readers do not have to list every batch directory.

Each batch directory is committed together with a manifest of the bytes written to each partition. Periodically, a
full manifest also lists all earlier batches. Opening a table therefore takes one listing of its root directory and
a few small reads, regardless of the number of batches and partitions.
"""

import json
from collections import Counter

from greenledger.sources.locations import Location

MANIFEST = "_manifest.json"
# Interval, in batches, between full manifests, which cover the entire table.
FULL_MANIFEST_EVERY = 16

# Batch ID -> partition -> bytes written.
type Contents = dict[int, dict[str, int]]


def get_batch_location(table_dir: Location, batch: int) -> Location:
    """Return the directory that a batch is published to."""
    return table_dir / f"batch={batch}"


def write_manifest(
    staging_dir: Location, batch: int, contents: Contents
) -> dict[str, int]:
    """Write a staged batch's manifest and return its partition sizes. Full manifests include earlier `contents`."""
    partition_sizes = _get_partition_sizes(staging_dir)
    is_full = (
        batch % FULL_MANIFEST_EVERY == 0 or len(contents) % FULL_MANIFEST_EVERY == 0
    )
    previous = (
        {batch_id: sizes for batch_id, sizes in contents.items() if batch_id < batch}
        if is_full
        else {}
    )
    (staging_dir / MANIFEST).write_text(
        json.dumps({"full": is_full, "batches": previous | {batch: partition_sizes}})
    )
    return partition_sizes


def read_contents(table_dir: Location) -> Contents:
    """Return the partition sizes of committed batches, reading manifests from the newest back to the last full one.

    Deleted batches are skipped. For a batch without a manifest, sizes are computed by listing its files.
    """
    batch_ids = {
        int(name.removeprefix("batch=")) for (name,) in table_dir.matching("batch=*")
    }
    contents: Contents = {}
    for batch_id in sorted(batch_ids, reverse=True):
        batch_dir = get_batch_location(table_dir, batch_id)
        if not batch_dir.is_complete():
            continue
        if not (batch_dir / MANIFEST).exists():
            contents[batch_id] = _get_partition_sizes(batch_dir)
            continue
        manifest = json.loads((batch_dir / MANIFEST).read_text())
        contents |= {
            int(key): sizes
            for key, sizes in manifest["batches"].items()
            if int(key) in batch_ids
        }
        if manifest["full"]:
            break
    return contents


def _get_partition_sizes(batch_dir: Location) -> dict[str, int]:
    sizes = Counter()
    for (partition, _), size in batch_dir.file_sizes("part=*/*.parquet").items():
        sizes[partition.removeprefix("part=")] += size
    return dict(sizes)
