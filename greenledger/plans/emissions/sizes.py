"""Size classes for emission sources."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit

from greenledger.functions import ColumnOrName, to_column

# Small, medium and large. Each class's weight is its 1-based index.
SIZE_CLASSES = ("MALE", "STREDNI", "VELKE")
SIZE_WEIGHTS = {name: weight for weight, name in enumerate(SIZE_CLASSES, start=1)}


def size_weight(size: ColumnOrName, thresholds: Sequence[float]) -> Column:
    """Return 1 plus the number of thresholds that `size` meets or exceeds."""
    return sum(
        ((to_column(size) >= threshold).cast("int") for threshold in thresholds),
        start=lit(1),
    )


def size_class(weight: ColumnOrName) -> Column:
    """Return the size class name for `weight`."""
    return element_at(lit(list(SIZE_CLASSES)), to_column(weight))
