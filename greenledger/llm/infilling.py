"""Fill-in-the-middle (FIM): move a document's middle to its end, so that a left-to-right model learns infilling.

The PSM and SPM orders follow Bavarian et al., "Efficient training of language models to fill in the middle" (2022).
All randomness is derived from a hash of the document key, so task retries are deterministic. No shuffle is needed.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from greenledger.llm.batches import slice_batches_by_bytes
from greenledger.llm.chunking import ChunkCache, UnitIndex, content_defined_chunks
from greenledger.llm.columns import text_or_empty
from greenledger.operators.arrays import map_batches

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_LENGTH_FIELDS = dict.fromkeys(("prefix_chars", "middle_chars"), pa.int64())
_RESULT_TYPE = pa.struct(
    {"n": pa.int64(), "form": pa.string(), **_LENGTH_FIELDS, "output": pa.binary()}
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and rearranging documents.

    Splits occur after the `separator` character, so between lines by default. `percent` of the documents are
    rearranged, and `suffix_first_percent` of those start with their suffix. `sentinels` mark the start of the prefix,
    suffix and middle.
    """

    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    separator: str = "\n"
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if len(self.separator) != 1:
            raise ValueError("The separator must be one character")
        has_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            b.startswith(a[start:]) for a, b in pairs for start in range(1, len(a))
        ):
            raise ValueError(
                "Sentinels that can overlap would make the output ambiguous"
            )


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply FIM to each row, returning `doc_id`, unit count `n`, `form`, `prefix_chars`, `middle_chars` and `output`.

    The SHA-256 of "<seed>:<key>" provides four 32-bit random values. The first two, modulo `n + 1`, select the units
    after which the prefix and the middle end; if they are equal, the middle is empty. The third decides whether the
    text is rearranged and the fourth selects the order. A text that is empty, null or contains a sentinel stays
    `plain`, with null lengths.

    Texts are never truncated. A null key is hashed as an empty string, duplicate rows are preserved and get the same
    split points, empty input gives an empty result, and other columns are dropped. Invalid UTF-8 bytes are preserved
    and count as one character each.
    """
    key_hash = unhex(
        sha2(concat_ws("", lit(f"{config.seed}:"), col(key).cast("string")), 256)
    )
    input_df = docs.select(key, key_hash, text_or_empty(text).cast("binary")).toDF(
        "doc_id", "draws", "text"
    )

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(config.separator)
        for batch in slice_batches_by_bytes(batches, "text"):
            texts = batch["text"].to_pylist()
            documents = zip(
                texts, content_defined_chunks(texts), batch["draws"].to_pylist()
            )
            results = [
                _rearrange(content, UnitIndex(chunks, cache), digest, config)
                for content, chunks, digest in documents
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, _RESULT_TYPE)
            ).add_column(0, "doc_id", batch["doc_id"])

    schema = StructType(
        [input_df.schema["doc_id"], *from_arrow_schema(pa.schema(_RESULT_TYPE))]
    )
    return map_batches(input_df, transform, schema).withColumn(
        "output", col("output").cast("string")
    )


def restore_text(
    config: InfillingConfig = InfillingConfig(),
    output: str = "output",
    form: str = "form",
) -> Column:
    """Reconstruct the input text of `fill_in_middle` from only its output and form columns."""
    prefix, suffix, middle = config.sentinels

    def between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    middle_text = substring_index(output, middle, -1)
    return (
        when(
            col(form) == PREFIX_FIRST,
            concat(between(prefix, suffix), middle_text, between(suffix, middle)),
        )
        .when(
            col(form) == SUFFIX_FIRST,
            concat(between(prefix, middle), middle_text, between(suffix, prefix)),
        )
        .otherwise(col(output))
    )


def _rearrange(
    text: bytes, units: UnitIndex, digest: bytes, config: InfillingConfig
) -> tuple:
    *split_draws, apply_draw, order_draw = struct.unpack_from(">4I", digest)
    sentinels = [sentinel.encode() for sentinel in config.sentinels]
    if (
        not text
        or apply_draw % 100 >= config.percent
        or any(sentinel in text for sentinel in sentinels)
    ):
        return units.count, PLAIN, None, None, text
    (start_char, start), (end_char, end) = sorted(
        units.end_of(draw % (units.count + 1)) for draw in split_draws
    )
    prefix, suffix, middle = (
        marker + part
        for marker, part in zip(sentinels, (text[:start], text[end:], text[start:end]))
    )
    if order_draw % 100 < config.suffix_first_percent:
        return (
            units.count,
            SUFFIX_FIRST,
            start_char,
            end_char - start_char,
            suffix + prefix + middle,
        )
    return (
        units.count,
        PREFIX_FIRST,
        start_char,
        end_char - start_char,
        prefix + suffix + middle,
    )
