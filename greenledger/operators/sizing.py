"""Broadcast and partitioning decisions based on the plan statistics shown by `explain("cost")`."""

import re

from pyspark.sql import DataFrame

_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_SIZE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(df: DataFrame, key: str) -> int:
    """Parse a session config value, such as "10m" or "-1", into a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", df.sparkSession.conf.get(key).strip().lower()
    ).groups()
    return int(number) * _SIZE_UNITS[unit]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The estimate does not see the rows that `explode` adds, so store an exploded table first.
    """
    return _estimated_bytes(_query_execution(df).optimizedPlan()) <= get_conf_bytes(
        df, _BROADCAST_LIMIT
    )


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the combined size of all tables that `df` reads is within the broadcast threshold."""
    leaves = _query_execution(df).analyzed().collectLeaves()
    input_bytes = sum(
        _estimated_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return input_bytes <= get_conf_bytes(df, _BROADCAST_LIMIT)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` contains a shuffle."""
    plan = _query_execution(df).executedPlan().toString()
    return any(
        line.lstrip(" :+-").startswith("Exchange ") for line in plan.splitlines()
    )


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that fans out rows.

    Spark sizes tasks by input bytes, which do not reflect the cost of such a step.
    """
    return df.repartition(shuffle_partitions(df), *columns)


def repartition_small_scan(scan: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition a table that is expensive to process but has too few input splits to use all cores.

    A large table already has enough splits and is not shuffled.
    """
    size_bytes = _estimated_bytes(_query_execution(scan).optimizedPlan())
    num_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    num_splits = max(
        len(scan.inputFiles()),
        size_bytes // get_conf_bytes(scan, "spark.sql.files.maxPartitionBytes"),
    )
    return scan.repartition(num_tasks, key) if num_splits < num_tasks else scan


def _query_execution(df: DataFrame):
    """Return the JVM `QueryExecution`, since `explain` can only print the plans."""
    return df._jdf.queryExecution()


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
