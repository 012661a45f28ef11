"""Two-level prefix scans that avoid processing an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from greenledger.llm.columns import unused_column_name


def prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    span: str,
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` over the preceding rows of each `by` group, starting at 0 and null respectively.

    The `span` column partitions each group into consecutive ranges under `order`. Each span is scanned independently,
    then combined with a scan over the per-span totals. The `by` and `span` columns must not be null, and `df` is
    read twice.
    """
    sums, maxima = sums or {}, maxima or {}
    scans = [(name, F.sum, value) for name, value in sums.items()]
    scans += [(name, F.max, value) for name, value in maxima.items()]
    carry_col = unused_column_name(df, "carry")

    preceding_spans = (
        Window.partitionBy(*by).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy(*by, span).agg(
        struct(*(agg_fn(value).alias(name) for name, agg_fn, value in scans)).alias(
            carry_col
        )
    )
    carry_in = struct(
        *(
            agg_fn(col(carry_col)[name]).over(preceding_spans).alias(name)
            for name, agg_fn, _ in scans
        )
    )

    preceding_rows = (
        Window.partitionBy(*by, span)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    results = {
        name: greatest(F.max(value).over(preceding_rows), col(carry_col)[name])
        for name, value in maxima.items()
    }
    for name, value in sums.items():
        results[name] = coalesce(F.sum(value).over(preceding_rows), lit(0)) + coalesce(
            col(carry_col)[name], lit(0)
        )
    return (
        df.join(totals.withColumn(carry_col, carry_in), [*by, span])
        .withColumns(results)
        .drop(carry_col)
    )
