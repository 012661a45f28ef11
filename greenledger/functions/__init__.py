"""Column expressions. All use only built-in Spark functions, so they benefit from code generation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
