"""Tests for the data that neighbour searches shuffle and materialize. All locations are synthetic test data."""

import numpy as np
import pytest

from greenledger.operators import proximity
from greenledger.operators.polygons import METRES_PER_DEGREE, read_polygons
from greenledger.plans.pressure.overlay import EmitterZones
from greenledger.plans.sites.tables import site_discs
from greenledger.sources.workspace import materialize
from tests.support import create_df, collect_rows
from tests.test_boundaries import make_ring, scanline_overlap

# Coordinates in metres east and north of longitude 0, latitude 0.
EMITTERS = np.array([(0, 0), (900, 300), (-950, 50)])
SQUARE = np.array([(0, 0), (400, 0), (400, 400), (0, 400)])


@pytest.fixture(scope="module")
def zones(spark) -> EmitterZones:
    schema = (
        "wgs84_x_provozovna double, wgs84_y_provozovna double, celkem_mnozstvi double"
    )
    return EmitterZones(
        create_df(
            spark,
            schema,
            [(*coords, 1.0) for coords in (EMITTERS / METRES_PER_DEGREE).tolist()],
        )
    )


def test_boundaries_are_shuffled_only_by_block(spark, zones, capsys):
    wkt_rows = [
        (code, f"POLYGON ({make_ring(*SQUARE + offset)})")
        for code, offset in (("near", 0), ("far", 500_000))
    ]
    overlay_df = zones.overlay_boundaries(
        materialize(
            read_polygons(create_df(spark, "sitecode string, wkt string", wkt_rows))
        )
    )
    overlay_df.explain("formatted")
    plan = capsys.readouterr().out
    # A join on sitecode would be broadcast for tables this small, but would shuffle every boundary at scale.
    assert "Left keys [1]: [_block#" in plan and "Left keys [1]: [sitecode#" not in plan
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert not [node for node in shuffles if "_rings#" in node or "polygon#" in node]
    assert len([node for node in shuffles if "_block#" in node]) == 1

    expected_ha = (
        sum(scanline_overlap(SQUARE - coords, 1000) for coords in EMITTERS) / 1e4
    )
    ((code, _, count, overlap),) = collect_rows(overlay_df)
    assert (code, count, overlap) == (
        "near",
        len(EMITTERS),
        pytest.approx(expected_ha, rel=1e-4),
    )


def test_shuffled_rows_grow_at_most_linearly_with_density(spark, monkeypatch):
    original_spread = proximity.spread
    shuffled_counts = []
    monkeypatch.setattr(
        proximity,
        "spread",
        lambda df, *keys: shuffled_counts.append(df.count())
        or original_spread(df, *keys),
    )
    for density in (1, 2):
        num_points = 500 * density
        num_queries = 10_000 * spark.sparkContext.defaultParallelism * density
        points = spark.range(num_points).selectExpr(
            f"id / {num_points} AS x", "0D AS y", "1 AS one"
        )
        queries = spark.range(num_queries).selectExpr(
            f"id / {num_queries} AS x", "1D AS y"
        )
        matches = proximity.PointIndex(points, "xy", 100.0).within(queries, ["one"])
        assert matches.groupBy().sum("one").first()[0] == num_points * num_queries
    assert shuffled_counts[1] <= 2 * shuffled_counts[0]


def test_disc_overlay_materializes_no_duplicate_or_unused_values(
    spark, zones, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        proximity,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    schema = "sitecode string, areaha string, latitude string, longitude string"
    discs = site_discs(create_df(spark, schema, [("A", "7", "0.001", "0.0002")]))
    ((code, _, count, _),) = collect_rows(zones.overlay_discs(discs))
    assert (code, count) == ("A", len(EMITTERS))

    (disc_blocks,) = (df for df in materialized if "sitecode" in df.columns)
    float_values = [value for value in disc_blocks.first() if isinstance(value, float)]
    assert (
        len(set(float_values)) == len(float_values)
        and "area_ha" not in disc_blocks.columns
    )
