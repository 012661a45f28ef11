"""Threat taxonomy: code levels, categories and allowed field values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    translate,
    when,
)

from greenledger.functions import ColumnOrName, to_column
from greenledger.functions.numbers import parse_decimal_point

# Top-level categories of the threat taxonomy.
CATEGORY_LABELS = {
    "A": "AGRICULTURE",
    "B": "FORESTRY",
    "C": "MINING, QUARRYING & ENERGY PRODUCTION",
    "D": "TRANSPORTATION & SERVICE INFRASTRUCTURE",
    "E": "URBANISATION, RESIDENTIAL & COMMERCIAL DEVELOPMENT",
    "F": "USE OF LIVING RESOURCES (OTHER THAN AGRICULTURE & FORESTRY)",
    "G": "DISTURBANCES DUE TO HUMAN ACTIVITIES",
    "H": "POLLUTION",
    "I": "INVASIVE AND INTRODUCED SPECIES",
    "J": "MODIFICATION OF NATURAL CONDITIONS",
    "K": "NATURAL PROCESSES (EXCLUDING CATASTROPHES)",
    "L": "GEOLOGICAL EVENTS, NATURAL CATASTROPHES",
    "M": "CLIMATE CHANGE",
    "U": "UNKNOWN THREAT OR PRESSURE",
    "X": "NO PRESSURES OR THREATS",
    "XE": "THREATS AND PRESSURES FROM OUTSIDE THE EU TERRITORY",
    "XO": "THREATS AND PRESSURES FROM OUTSIDE THE MEMBER STATE",
}
POLLUTION_CATEGORY = "H"

INTENSITIES = ("HIGH", "MEDIUM", "LOW")

# The values that the reporting form allows in each field.
ALLOWED_VALUES = {
    "intensity": INTENSITIES,
    "pollutioncode": ("N", "P", "A", "T", "O", "X"),
    "occurrence": ("IN", "OUT", "BOTH"),
    "impact_type": ("N", "P"),
}

# Known placeholders for missing data. Cleaning replaces these values and nulls with UNKNOWN.
UNKNOWN = "UNKNOWN"
PLACEHOLDER_VALUES = {
    "occurrence": ("", "A", "-"),
    "impact_type": ("",),
    "intensity": ("", "A", "O", "X", "C", "E", "I"),
}

# Homoglyphs found in mistyped codes and their replacements: comma and letter O, then Greek, then Cyrillic.
_HOMOGLYPHS = {",O": ".0", "ΑΒΕΗΙΚΜΧ": "ABEHIKMX", "АВСЕНІЈКМХ": "ABCEHIJKMX"}


def country_of(sitecode: ColumnOrName = "sitecode") -> Column:
    """Extract the `country_code` prefix from a normalized site code."""
    return substring(sitecode, 1, 2).alias("country_code")


def is_negative() -> Column:
    """Check whether a normalized record reports a negative impact."""
    return col("impact_type") == "N"


def is_rated_threat_inside() -> Column:
    """Check whether a normalized record reports a negative impact inside the site with a valid intensity."""
    return (
        is_negative()
        & (col("occurrence") == "IN")
        & col("intensity").isin(*INTENSITIES)
    )


def code_level(code: ColumnOrName) -> Column:
    """Derive a code's hierarchy level from its format: `A` is L1, `A01` L2, `A01.02` L3 and `A01.02.03` L4."""
    code = to_column(code)
    dot_count = length(code) - length(replace(code, lit(".")))
    has_numeric_suffix = parse_decimal_point(substr(code, lit(2))).isNotNull()
    return (
        when(dot_count > 1, "L4")
        .when(dot_count == 1, "L3")
        .when(has_numeric_suffix, "L2")
        .otherwise("L1")
    )


def code_stem(code: ColumnOrName) -> Column:
    """Strip trailing dots from a code."""
    return regexp_replace(code, r"\.+\z", "")


def code_skeleton(code: ColumnOrName) -> Column:
    """Normalize a code for typo-tolerant matching: replace homoglyphs and remove spaces and trailing dots."""
    return code_stem(
        translate(code, "".join(_HOMOGLYPHS) + " ", "".join(_HOMOGLYPHS.values()))
    )
