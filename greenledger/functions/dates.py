"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    unix_seconds,
    when,
)

from greenledger.functions import ColumnOrName, to_column

_DAY_MONTH_YEAR = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"
_SECONDS_PER_DAY = 86_400


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in strict `DD.MM.YYYY` format; return null for other formats and invalid dates."""
    text = to_column(text)
    return when(
        text.rlike(_DAY_MONTH_YEAR),
        regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date"),
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
