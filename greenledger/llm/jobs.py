"""Jobs that run the corpus operators on a directory of Parquet tables: `documents`, `labels`, `pages` and `messages`."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from greenledger.llm.collocations import mine_collocations
from greenledger.llm.conversations import link_conversations
from greenledger.llm.decision_lists import Rule
from greenledger.llm.fingerprints import fingerprint
from greenledger.llm.html_extraction import extract_main_text
from greenledger.llm.infilling import fill_in_middle, restore_text
from greenledger.llm.licenses import scan_licenses
from greenledger.llm.mixing import allocate_copies
from greenledger.llm.near_duplicates import near_duplicate_classes
from greenledger.llm.packing import bucket_by_length, split_into_pieces
from greenledger.llm.quality import evaluate_quality, learn_quality_rules
from greenledger.llm.sharding import SHARD_BYTES, assign_shards, write_shards
from greenledger.llm.simhash import simhash_components
from greenledger.llm.token_counts import count_tokens
from greenledger.llm.tokenizing import Vocabulary, tokenize
from greenledger.sources.store import output_location

END_OF_DOCUMENT = 2
SEQUENCE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "bucket",
    "batch",
)


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read `<input_dir>/<table>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{table}.parquet")


def quality_rules(spark: SparkSession, input_dir: str) -> Sequence[Rule]:
    """Learn quality rules from the labelled documents in `input_dir`."""
    return learn_quality_rules(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the learned rule that rejected it, if any."""
    verdicts = evaluate_quality(
        read_table(spark, input_dir, "documents"), quality_rules(spark, input_dir)
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "rejected_by")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into pieces of power-of-two lengths, each with a CRC-32 of its token ids."""
    pieces = split_into_pieces(
        tokenize(docs, Vocabulary.word_bpe(tokenizer_dir), END_OF_DOCUMENT)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_index(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document piece to its training sequence, with a checksum of its token ids."""
    pieces = checksummed_pieces(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return bucket_by_length(pieces.drop("ids")).select(*SEQUENCE_COLUMNS)


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a fingerprint for each document, for comparison with `fingerprints.estimate_jaccard`."""
    return fingerprint(read_table(spark, input_dir, "documents"))


def token_file_counts(
    spark: SparkSession, input_dir: str, separator: int = END_OF_DOCUMENT
) -> DataFrame:
    """Count the tokens of each document in the flat files of 16-bit ids under `tokens/`."""
    return count_tokens(spark, f"{str(input_dir).rstrip('/')}/tokens", separator)


def message_threads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Thread messages into conversations based on their quoted text, and strip the quotes."""
    return link_conversations(read_table(spark, input_dir, "messages"))


def document_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents as size-bounded shards under `shards/`, and return each document's shard assignment."""
    assigned = assign_shards(read_table(spark, input_dir, "documents"), max_bytes)
    target = output_location(spark, input_dir, output_dir) / "shards"
    target.publish(partial(write_shards, assigned))
    stored = spark.read.schema(assigned.schema).parquet(target.path)
    return stored.select(
        "doc_id",
        "n_bytes",
        "shard_id",
        "depth",
        "shard_bytes",
        "shard_docs",
        "oversized",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default data mix, including repeats."""
    allocations = allocate_copies(read_table(spark, input_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the license notices found in each document and their positions."""
    return scan_licenses(read_table(spark, input_dir, "documents"))


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_table(spark, input_dir, "documents"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    return extract_main_text(read_table(spark, input_dir, "pages"))


def top_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated phrases of two to four words in each language."""
    return mine_collocations(read_table(spark, input_dir, "documents"))


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components = simhash_components(read_table(spark, input_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def infilling_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply fill-in-the-middle and return each document's split points, with digests of the output and restored text."""
    rearranged = fill_in_middle(read_table(spark, input_dir, "documents"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text(), 256),
    }
    return rearranged.withColumns(digests).drop("output")
