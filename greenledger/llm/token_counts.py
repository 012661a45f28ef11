"""Per-document token counts from flat, unindexed token files.

Each file contains fixed-width token IDs, with a separator ID after each document. Files are split into blocks that
tasks read and scan independently. A document may span any number of blocks, so a prefix scan then gives each block
the number of documents that ended before it and the end offset of the last one.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
)

from greenledger.llm.scans import prefix_scan
from greenledger.operators.arrays import map_batches
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import materialize

BLOCK_TOKENS = 1 << 21
BLOCKS_PER_SPAN = 1024


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files under `path`, which must be readable by both PyArrow and Spark.

    The columns are `file`, `doc_index` (zero-based within the file), `start` (token offset), `n_tokens` (excluding the
    separator) and `terminated`. Consecutive separators produce an empty document. Tokens after a file's last
    separator form a document with `terminated` set to false, and trailing bytes shorter than one token ID are
    ignored. Empty files produce no rows.
    """
    token_bytes = np.dtype(dtype).itemsize
    limits = np.iinfo(dtype)
    if not limits.min <= separator <= limits.max or block_tokens < 1:
        raise ValueError(
            f"The separator must fit {dtype}, and a block must hold at least one token"
        )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    blocks = (
        files.select(
            col("_metadata.file_path").alias("file"),
            floor(col("length") / token_bytes).alias("file_tokens"),
        )
        .filter(col("file_tokens") > 0)
        .withColumn(
            "first",
            explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))),
        )
    )
    doc_ends = materialize(
        _search(spread(blocks, "file", "first"), separator, dtype, block_tokens)
    )

    prefix_stats = prefix_scan(
        doc_ends.drop("ends", "cut_off").withColumn(
            "span", floor(col("first") / block_tokens / BLOCKS_PER_SPAN)
        ),
        by=["file"],
        span="span",
        order=["first"],
        sums={"docs_before": col("docs")},
        maxima={"end_before": col("last_end")},
    )
    index_in_block, end = col("place"), col("end")
    start = coalesce(get("ends", index_in_block - 1), "end_before", lit(-1)) + 1
    return (
        doc_ends.join(
            prefix_stats.select("file", "first", "docs_before", "end_before"),
            ["file", "first"],
        )
        .select("*", posexplode("ends").alias("place", "end"))
        .select(
            "file",
            (col("docs_before") + index_in_block).alias("doc_index"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~col("cut_off") | (end < col("last_end"))).alias("terminated"),
        )
    )


def _search(
    blocks: DataFrame, separator: int, dtype: str, block_tokens: int
) -> DataFrame:
    """Find the document end offsets in each block.

    If a file has no trailing separator, its last block is flagged `cut_off` and the last offset is the end of the file.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_doc_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            start = block["first"]
            stop = min(block["first"] + block_tokens, block["file_tokens"])
            file_system, file_path = FileSystem.from_uri(block["file"])
            with file_system.open_input_file(file_path) as f:
                ids = np.frombuffer(
                    f.read_at((stop - start) * token_bytes, start * token_bytes),
                    dtype,
                    stop - start,
                )
            ends = start + np.flatnonzero(ids == separator)
            truncated = bool(stop == block["file_tokens"] and ids[-1] != separator)
            ends = pa.array(
                [np.append(ends, stop) if truncated else ends], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "first": [start],
                    "ends": ends,
                    "cut_off": [truncated],
                }
            )

    doc_ends = map_batches(
        blocks,
        find_doc_ends,
        "file string, first long, ends array<long>, cut_off boolean",
    )
    return doc_ends.withColumns({"docs": size("ends"), "last_end": array_max("ends")})
