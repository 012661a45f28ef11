"""Turn raw documents into training sequences: quality filtering, near-deduplication, source mixing and packing.

Each stage takes a Spark session, the previous stage's output and the directory of corpus tables. All stages except the
last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from greenledger.llm.jobs import (
    SEQUENCE_COLUMNS,
    checksummed_pieces,
    quality_rules,
    read_table,
)
from greenledger.llm.mixing import mix_sources
from greenledger.llm.near_duplicates import drop_near_duplicates
from greenledger.llm.packing import bucket_by_length
from greenledger.llm.quality import filter_quality
from greenledger.sources.workspace import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the labelled documents in `sf_dir`.

    Null and empty texts are dropped as too short. The filter depends only on each row's full text, so duplicate rows
    get the same result and other columns, null or not, have no effect. Empty input gives empty output.
    """
    return filter_quality(docs, quality_rules(spark, sf_dir))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts are compared without truncation, and null and empty texts form one cluster. Rows are deduplicated by id, or
    by text when the id is null. Extra columns pass through unchanged. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight; upsampled copies keep their `doc_id`.

    A null source is treated as its own source, a null text has zero words, and long texts are never truncated.
    Duplicate rows each count and are sampled identically. Extra columns pass through unchanged. Empty input gives
    empty output.
    """
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token `ids` encoded as little-endian uint32.

    A null or empty text yields only the end-of-document token, and long texts span multiple sequences. Duplicate rows
    are each packed, null ids are preserved, and extra columns are dropped. Empty input gives no sequences.
    """
    return bucket_by_length(checksummed_pieces(docs)).select(*SEQUENCE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch()
    for _, stage in STAGES:
        docs, previous_docs = scratch.store(stage(spark, docs, sf_dir)), docs
        scratch.free(previous_docs)
    return docs
