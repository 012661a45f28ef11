"""Check that disc-polygon overlaps computed with a spatial index match a brute-force cross join."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from greenledger.functions.geometry import to_earth_centred
from greenledger.operators.polygons import bounding_circles, overlap_with_discs
from greenledger.operators.proximity import PointIndex
from tests.odd_rows import box
from tests.support import create_df, collect_rows
from tests.test_boundaries import create_polygons_df


def test_indexed_overlap_matches_cross_join(spark):
    rng = np.random.default_rng(5)
    angles = np.linspace(0, 2 * np.pi, 900, endpoint=False)
    vertices = 15 + 60j + np.exp(1j * angles) * (0.3 + 0.08 * np.sin(7 * angles))
    exterior_ring = ", ".join(f"{vertex.real} {vertex.imag}" for vertex in vertices)
    polygon_rings = [
        f"({exterior_ring}), {box(14.9, 59.95, 15.05, 60.05)}",
        box(15.1, 60.1, 15.103, 60.102),
        box(179.9, 0, 180, 0.1),
    ]
    polygons_df = create_polygons_df(
        spark, [f"POLYGON ({rings})" for rings in polygon_rings]
    )
    stddev_by_centre = {(15, 60): 0.2, (15.1, 60.1): 0.01, (-179.99, 0.05): 0.002}
    coordinates = np.vstack(
        [
            rng.normal(centre, stddev, (2000, 2))
            for centre, stddev in stddev_by_centre.items()
        ]
    )
    points_df = create_df(
        spark,
        "long double, lat double, n long",
        [(*point, 1 + n % 3) for n, point in enumerate(coordinates.tolist())],
    )

    circles_df = (
        bounding_circles(polygons_df, "id")
        .withColumnRenamed("radius", "extent")
        .withColumn("radius", lit(1000.0))
    )
    index = PointIndex(
        points_df.select(*to_earth_centred("lat", "long"), "n"), "xyz", 2000.0
    )
    indexed_df = overlap_with_discs(
        circles_df, polygons_df, "id", centres=index, count="n"
    )
    brute_force_df = overlap_with_discs(
        circles_df.select("id", "radius").crossJoin(points_df), polygons_df, "id"
    )
    totals = (
        df.groupBy("id").agg(F.sum("n"), expr("sum(n * overlap)"))
        for df in (indexed_df, brute_force_df)
    )
    actual, expected = (np.array(sorted(collect_rows(df))) for df in totals)
    assert len(actual) == len(polygon_rings) and actual == pytest.approx(
        expected, rel=1e-9
    )
