"""Coordinates on the S-JTSK national grid, in positive metres. X increases southward and Y westward."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_extract_all, replace

from greenledger.functions import ColumnOrName, to_column

# The country's bounding box, in grid metres.
SOUTHING_RANGE = (900_000, 1_300_000)
WESTING_RANGE = (400_000, 950_000)

# The tree register stores each point as a block like "{X:1101234,50, Y:612345,00}".
_BLOCK = r"\{X:[^}]*\}"
_AXIS_VALUE = "{axis}:([0-9]+,[0-9]+)"
EMPTY_BLOCK = "{X:, Y:}"


def extract_coordinate_blocks(text: ColumnOrName) -> Column:
    """Extract all coordinate blocks from a string, in order."""
    return regexp_extract_all(text, lit(_BLOCK), 0)


def parse_coordinate_block(block: ColumnOrName) -> tuple[Column, Column]:
    """Parse X and Y from a block to centimetre precision; each is independently null if missing or malformed."""

    def parse_axis(axis: str) -> Column:
        digits = regexp_extract(block, _AXIS_VALUE.format(axis=axis), 1)
        return (
            replace(digits, lit(","), lit(".")).try_cast("decimal(10,2)").cast("double")
        )

    return parse_axis("X"), parse_axis("Y")


def first_coordinate(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse X and Y from the first block, which represents the whole object even if that block is empty."""
    return parse_coordinate_block(regexp_extract(text, _BLOCK, 0))


def in_grid_range(southing: ColumnOrName, westing: ColumnOrName) -> Column:
    """Check whether a point is within the country's bounding box, bounds inclusive."""
    return to_column(southing).between(*SOUTHING_RANGE) & to_column(westing).between(
        *WESTING_RANGE
    )
