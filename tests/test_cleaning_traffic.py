"""Shuffle behaviour of impact cleaning when the site register is too large to broadcast. All test data is synthetic."""

import pytest

from greenledger.plans.threats.tables import clean_impacts, code_list, site_attributes
from greenledger.sources.raw import read_raw
from greenledger.streaming.jobs import impact_clean_stream
from tests.odd_rows import code, site, make_impact_row
from tests.support import assert_matches_sql, get_reference_sql, write_raw_tables


@pytest.fixture(scope="module")
def session(spark):
    """Return a session whose broadcast threshold fits the code list in `raw`, but not the site register."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    edge_case_sites = [
        site(None),
        site("TWICE"),
        site("TWICE", area="-99"),
        site("BARE", kind=None, area="x", lat=None),
    ]
    edge_case_sites += [
        site("HUGE", area="99999999999999.9999"),
        site("TINY", area="0.0001"),
    ]
    sitecodes = None, "", " twice", "BARE", "HUGE", "TINY", "STRAY"
    edge_case_impacts = [
        make_impact_row(sitecode, impact_code)
        for sitecode in sitecodes
        for impact_code in (" a01", "B02", "C", "Z9", " ", None)
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("threats"),
        impact_codes=[
            code("A01"),
            code("A01"),
            code("a01 ", "mowing"),
            code("B02", None),
            code("C"),
            (None,),
        ],
        protected_sites=[
            *edge_case_sites,
            *(site(f"CZ{n}", area=f"{n}.25") for n in range(5000)),
        ],
        site_impacts=[
            *edge_case_impacts * 2,
            *(
                make_impact_row(f"CZ{n % 2 * n}", "C", intensity=None)
                for n in range(12_000)
            ),
        ],
    )


@pytest.fixture
def shuffles(session, raw, capsys) -> str:
    """Return the Exchange nodes of the formatted physical plan."""
    impacts_df, codes_df, sites_df = (
        read_raw(session, raw, table)
        for table in ("site_impacts", "impact_codes", "protected_sites")
    )
    clean_impacts(impacts_df, code_list(codes_df), site_attributes(sites_df)).explain(
        "formatted"
    )
    return "".join(
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    )


def test_impact_shuffle_excludes_description_columns(shuffles):
    assert "intensity#" in shuffles
    assert "description#" not in shuffles and "l1_meaning#" not in shuffles


def test_site_shuffle_excludes_derived_area_columns(shuffles):
    assert "area_ha#" in shuffles
    assert "area_km2#" not in shuffles and "area_m2#" not in shuffles


def test_null_duplicate_and_skewed_keys_match_reference_sql(session, raw):
    assert (
        assert_matches_sql(
            impact_clean_stream(session, raw),
            get_reference_sql("impact_clean_stream"),
            raw,
        )
        == 12_080
    )
