"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, length, lit

from greenledger.functions import dates, geometry, grid, numbers, text
from greenledger.plans.threats.taxonomy import code_level, code_skeleton
from tests.support import create_df, collect_rows

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "1 250,5",
    "1.250,5",
    "<0,1",
    "inf",
    "NaN",
    "1d",
    "0x10",
    "\t1",
    "1\n",
    "1e999",
    "١",
]

CASES = {
    "normalized": (
        text.normalized,
        {" lípa  malá ": "LÍPA  MALÁ", "\u00a0a\t": "\u00a0A\t", "": "", None: None},
    ),
    "is_blank": (
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, " a": False},
    ),
    "is_unlisted": (
        lambda v: text.is_unlisted(v, ["IN"]),
        {" IN": False, "in": True, " ": False, None: False},
    ),
    "is_missing_all": (
        lambda v: text.is_missing([v, lit("inf")], "all", ["inf"]),
        {"inf ": True, None: True, "1": False},
    ),
    "code_and_label": (
        lambda v: array(*text.split_code_label(v)),
        {
            "el:Greece": ["EL", "GREECE"],
            "CZ": ["CZ", ""],
            "a:b:c": ["A", "B"],
            ": x": ["", " X"],
        },
    ),
    "recode": (
        lambda v: text.recode(v, {"EL": "GR"}),
        {"EL": "GR", "EL01": None, None: None},
    ),
    "recode_keeping": (
        lambda v: text.recode(v, {"EL": "GR"}, keep_other=True),
        {"EL": "GR", "EL01": "EL01"},
    ),
    "fill_tokens": (
        lambda v: text.fill_tokens(v, ["", "X"], "?"),
        {"X": "?", "": "?", "Z": "Z", None: None},
    ),
    "fill_null": (
        lambda v: text.fill_tokens(v, [""], "?", fill_null=True),
        {None: "?", " ": " "},
    ),
    "classify": (
        lambda v: text.classify_pattern(v, {"%VELKE%": 3, "%STREDNI%": 2}, 1),
        {"STREDNI_VELKE": 3, "a\nSTREDNI": 2, "velke": 1, None: 1},
    ),
    "decimal_comma": (
        numbers.parse_decimal_comma,
        {"12,5": 12.5, "12.5": 12.5, " -1,2E+03 ": -1200.0, ",5": 0.5, "5,": 5.0}
        | dict.fromkeys(INVALID_NUMBERS),
    ),
    "decimal_point": (
        numbers.parse_decimal_point,
        {"+1.5e1": 15.0, "12,5": None} | dict.fromkeys(INVALID_NUMBERS),
    ),
    "strict_blanks": (
        lambda v: numbers.parse_decimal_comma(v, strict=True),
        {"1,5": 1.5, " ": None, None: None},
    ),
    "whole_number": (
        numbers.parse_int,
        {"07": 7, " -3 ": -3, "1.0": None, str(2**63 - 1): 2**63 - 1, str(2**63): None}
        | dict.fromkeys(INVALID_NUMBERS),
    ),
    "whole_default": (
        lambda v: numbers.parse_int(v, default=0),
        {"dva": 0, None: 0, "2": 2},
    ),
    "try_decimal": (
        lambda v: numbers.try_decimal(v, 6, 4),
        {
            "1.00005": Decimal("1.0001"),
            "-1.00005": Decimal("-1.0001"),
            "1e1": 10,
            "0e99": 0,
            "1e-999999999": 0,
        }
        | dict.fromkeys(["99.99995", "n/a", "1,5"]),
    ),
    "area_units": (
        lambda v: array(*numbers.area_units(numbers.try_decimal(v, 18, 4))),
        {
            "250.5": [Decimal("2.505"), 2_505_000],
            "-99": [Decimal("-0.99"), -990_000],
            "": [None, None],
        },
    ),
    "row_total": (
        lambda v: numbers.row_total([numbers.parse_int(v), lit(2)]),
        {"3": 5, None: 2},
    ),
    "ratio": (
        lambda v: numbers.ratio(lit(3.0), numbers.parse_int(v)),
        {"2": 1.5, "0": None, None: None},
    ),
    "parse_day": (
        dates.parse_day,
        {"29.02.2000": date(2000, 2, 29)}
        | dict.fromkeys(["29.02.1900", "1.1.2000", "1998", "01.01.0000", "01.13.2000"]),
    ),
    "first_coordinate": (
        lambda v: array(*grid.first_coordinate(v)),
        {
            "{X:1101234,50, Y:612345,00} {X:1,00, Y:2,00}": [1101234.5, 612345.0],
            "{X:, Y:} {X:1,00, Y:2,00}": [None, None],
            "{X:1101234, Y:612345,005}": [None, 612345.01],
            "{X:-1,0, Y: 2,0}": [None, None],
            "{x:1,0, y:2,0} {X:3,0, Y:100000000,0}": [3.0, None],
            None: [None, None],
        },
    ),
    "code_level": (
        code_level,
        {
            "A": "L1",
            "XE": "L1",
            "A01": "L2",
            "I 01": "L2",
            "A02.01": "L3",
            "J02.09.": "L4",
            "": "L1",
            None: "L1",
        },
    ),
    "code_skeleton": (
        code_skeleton,
        {"I 01": "I01", "JO2,06,02..": "J02.06.02", "Α04": "A04", "С01": "C01"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, expected = CASES[case]
    input_df = create_df(spark, "value string", [(value,) for value in expected])
    assert (
        dict(
            collect_rows(input_df.select("value", expression("value").alias("result")))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("expression", "message"),
    [
        (
            lambda: numbers.parse_decimal_comma("value", strict=True),
            "Not a number: 1 000,5",
        ),
        (
            lambda: numbers.ratio(lit(1), length("value") - 7, strict=True),
            "Division by zero",
        ),
    ],
)
def test_strict_expressions_raise_on_invalid_input(spark, expression, message):
    with pytest.raises(PySparkException, match=message):
        create_df(spark, "value string", [("1 000,5",)]).select(expression()).collect()


def test_utc_day_ignores_session_time_zone(cluster):
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    ]
    dates_df = create_df(cluster, "at timestamp", [(ts,) for ts in timestamps]).select(
        dates.utc_day("at")
    )
    assert collect_rows(dates_df) == [(ts.date(),) for ts in timestamps]


def test_haversine_distance(spark):
    quarter_circle = geometry.EARTH_RADIUS_M * math.pi / 2
    point_pairs = [
        (0.0, 0.0, 90.0, 17.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 1.0, 1.0, 1.0),
    ]
    distances_df = create_df(
        spark, "a double, b double, c double, d double", point_pairs
    ).select(geometry.haversine_distance(*"abcd"))
    assert [row[0] for row in collect_rows(distances_df)] == pytest.approx(
        [quarter_circle, quarter_circle / 90, 2 * quarter_circle, None]
    )


def test_disc_overlap(spark):
    expected = {
        (1.0, 1.0, 1.0): 2 * math.pi / 3 - math.sqrt(3) / 2,
        (1.0, 1.0, 0.0): math.pi,
        (5.0, 2.0, 3.0): 4 * math.pi,
        (1.0, 2.0, 3.0): 0.0,
        (1.0, 1e7, 1e7): math.pi / 2,
    }
    discs_df = create_df(spark, "a double, b double, d double", expected)
    areas = collect_rows(
        discs_df.select(geometry.disc_overlap_area(discs_df.a, discs_df.b, discs_df.d))
    )
    assert [row[0] for row in areas] == pytest.approx(list(expected.values()))
