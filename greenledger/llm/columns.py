"""Column expressions that the corpus operators share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    regexp_extract_all,
)

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    """A text column with '' in place of null."""
    return coalesce(col(text), lit(""))


def split_words(text: str) -> Column:
    """The words of a text; null has none."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def count_matches(text: str, pattern: str) -> Column:
    """How often a pattern matches in a text; 0 for null."""
    return regexp_count(text_or_empty(text), lit(pattern)).cast("long")


def evaluate_once(value: Column) -> Column:
    """`value` as a generated column, which is computed exactly once for each row.

    The optimizer copies a plain expression into the filters and lambdas that use it, where
    splitting a text would be repeated for each of its words.
    """
    return explode(array(value))


def unused_column_name(df: DataFrame, name: str) -> str:
    """A name for a working column that no column of `df` has."""
    taken = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in taken:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct: str) -> DataFrame:
    """Turn a struct column into one column per field; these replace columns of the same names."""
    return df.withColumns(
        {name: col(struct)[name] for name in df.schema[struct].dataType.names}
    ).drop(struct)
