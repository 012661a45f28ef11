"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from greenledger.catalog import JOBS
from greenledger.plans.emissions.tables import (
    air_emissions,
    read_releases_and_facilities,
)
from greenledger.plans.threats.tables import clean_impacts, code_list, site_attributes
from greenledger.sources.raw import read_raw
from tests.support import get_physical_plan

# The JVM interprets methods longer than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


def get_executed_plan(df) -> str:
    """Execute `df` and return its final physical plan with expression IDs stripped from column names."""
    df.toArrow()
    return re.sub(
        r"#\d+L?", "", get_physical_plan(df).partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_pressured_sites", "sitecode,impactcode,intensity,occurrence,impact_type"),
        ("cleaning_funnel", "impactcode,description"),
        ("approx_sites_per_threat", "sitecode,impactcode"),
        (
            "top_emitters_per_substance",
            "icp,nazev_typu_uniku,nazev_latky,mnozstvi_celkem",
        ),
        ("trees_by_region", "kod,pocet_skutecny,souradnice,kraj,okres"),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(
    spark, sample_dir, name, columns
):
    assert (
        get_executed_plan(JOBS[name](spark, sample_dir)).count(
            f"FileScan parquet [{columns}]"
        )
        == 1
    )


def test_clean_impacts_avoids_shuffle_with_small_lookups(spark, sample_dir):
    impacts, codes, sites = (
        read_raw(spark, sample_dir, table)
        for table in ("site_impacts", "impact_codes", "protected_sites")
    )
    assert "ShuffleQueryStage" not in get_executed_plan(
        clean_impacts(impacts, code_list(codes), site_attributes(sites))
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, raw_dir: air_emissions(
            *read_releases_and_facilities(spark, raw_dir)
        ),
        JOBS["pressure_from_emitters"],
        JOBS["facility_coordinate_check"],
    ],
    ids=["wide emissions", "disc overlay", "reprojection"],
)
def test_codegen_methods_stay_within_jit_limit(spark, sample_dir, capsys, build):
    result = build(spark, sample_dir)
    result.toArrow()
    result.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_LIMIT_BYTES
    )
