"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """_words _verdict _source _plan _slot _shard _carry _draw row kept size rate copies node group bag
    n_words terms ids shard_id depth matches fingerprint host template tokens lines passages level a.b""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: object, count: int) -> str:
    """Generate `count` synthetic words, twelve per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, count, 12)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "žluťoučký 😀 kůň a b\n\nİ ΟΔΟΣ é \x00",
    LONG_TEXT,
]
# One row per edge-case text, followed by a duplicated row, a null key and a null source.
EDGE_CASE_DOCUMENTS = [
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(10, generate_text("twice", 70), "odd")] * 2,
    (None, generate_text("no key", 70), "odd"),
    (-11, generate_text("no source", 70), None),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]) rows and add conflicting columns."""
    return add_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows).repartition(3)
    )
