"""Row-level cleaning operators. Each is a single projection or filter, so chained calls run in one pass."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, when


def normalize_text(
    df: DataFrame, trim_only: Sequence[str] = (), untouched: Sequence[str] = ()
) -> DataFrame:
    """Trim and uppercase string columns. Columns in `trim_only` are only trimmed; those in `untouched` are skipped."""

    def build_select_expr(name: str, dtype: str) -> str:
        if dtype != "string" or name in untouched:
            return f"`{name}`"
        return (
            f"trim(`{name}`) AS `{name}`"
            if name in trim_only
            else f"upper(trim(`{name}`)) AS `{name}`"
        )

    return df.selectExpr(*(build_select_expr(name, dtype) for name, dtype in df.dtypes))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Update columns on matching rows. The condition and all values are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where `condition` is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def sentinel_to_null(df: DataFrame, columns: Iterable[str], sentinel: str) -> DataFrame:
    """Replace a missing-value sentinel with null in each of the given columns."""
    return df.withColumns({name: nullif(name, lit(sentinel)) for name in columns})
