"""Exact spatial neighbour searches that handle skewed point density.

A plain grid join pairs every query with every point in the surrounding cells, which becomes quadratic
in dense areas. Here the points are partitioned into blocks of bounded size, finer in dense areas, and each
query is routed to the few blocks within its search radius. The task processing a block prunes or aggregates
whole bounding boxes of points at once. Only queries and points are shuffled or materialized, never their pairs.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from greenledger.operators.arrays import map_batches
from greenledger.operators.joins import skew_join
from greenledger.operators.point_trees import PointTree, offer_nearest, sum_within
from greenledger.operators.sizing import fits_broadcast, spread
from greenledger.sources.workspace import materialize

# A cell with more than CELL_POINTS points is split into SPLIT parts per axis. Its sparse subcells form a block.
CELL_POINTS = 2048
SPLIT = 8
# Maximum number of places that `nearest_broadcast_join` sends to every task.
LISTED_PLACES = 20_000

# A block gets one replica per _QUERIES_PER_COPY queries, capped at _COPIED_PER_QUERY replicated points per query.
_QUERIES_PER_COPY = 2048
_COPIED_PER_QUERY = 4
# Replication also stops once a replica holds at most 1 / _PARTS_PER_CORE of one core's share of the workload.
_PARTS_PER_CORE = 4
# Distances equal to the micrometre count as ties. This is also the minimum cell size.
_DIGITS = 6
_RESOLUTION = 10.0**-_DIGITS

Search = Callable[[PointTree, pa.RecordBatch], Iterator[pa.RecordBatch]]
Completion = Callable[[DataFrame], DataFrame]


class PointIndex:
    """Spatial index over Euclidean points, in metres, tuned for a search radius of about `reach`.

    `points` has one row per distinct position, with finite coordinates in the `axes` columns.
    Queries are distinct rows with the same `axes`; a query with a null coordinate matches nothing.
    If both sides have a `layer` column (1, 2, 3, ...), a query only matches points in its own
    layer, which is tuned for a radius of `layer * reach`.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: Sequence[str],
        reach: float,
        layer: str | None = None,
        cell_points: int = CELL_POINTS,
    ):
        self._points = materialize(points)
        self._axes = list(axes)
        self._reach = reach
        self._layer = [layer] if layer else []
        self._scale = col(layer) if layer else lit(1)
        self._cell_points = cell_points
        # A power of two, so that cells nest exactly.
        self._side = 2.0 ** math.ceil(math.log2(reach))

    def within(self, queries: DataFrame, sums: Sequence[str]) -> DataFrame:
        """Run a radius search, returning the query columns, the `sums`, the matched `point` and its `distance`.

        An optional `reach` column overrides the radius per query. A block's points within the query's `lump_within`
        distance (default: the radius) are merged into one row with their sums and one representative position.
        The other rows are generated lazily, so aggregate them rather than materializing them.
        """
        max_reach = self._widest(queries)
        if "reach" not in queries.columns:
            queries = queries.withColumn("reach", self._reach * self._scale)
        merge_radius = least(
            "lump_within" if "lump_within" in queries.columns else "reach", "reach"
        ).cast("double")
        agg_exprs = [
            *(F.sum(name).alias(name) for name in sums),
            F.min(struct(*self._axes)).alias("point"),
        ]
        blocks = self._placed.groupBy("_home").agg(*agg_exprs)
        join_blocks = partial(self._blocks_near, queries, col("reach"), max_reach)
        is_covered = (col("_span") <= merge_radius) & lit(self._is_crowded)
        candidates = materialize(
            join_blocks().filter(~is_covered).select(*queries.columns, "_block")
        )

        fields = [
            *queries.schema,
            *blocks.drop("_home").schema,
            *StructType().add("distance", "double"),
        ]
        values = [
            col(name).cast(blocks.schema[name].dataType).alias(name) for name in sums
        ]
        matches = self._search(
            candidates, values, partial(sum_within, sums=list(sums)), StructType(fields)
        )
        if not self._is_crowded:
            return matches
        merged = (
            join_blocks(blocks)
            .filter(is_covered)
            .withColumn("distance", _euclidean_norm(self._offsets("point")))
        )
        return matches.union(merged.select(*matches.columns))

    def nearest(self, queries: DataFrame, label: str) -> DataFrame:
        """Add the `label` and `distance` of the nearest point within the search radius, or nulls if there is none.

        Ties are broken by the smallest label.
        """
        reach = self._reach * self._scale
        nearby_blocks = self._blocks_near(queries, reach, self._reach)
        if self._is_crowded:
            # The distance to any block's farthest corner is an upper bound on the nearest-neighbour distance.
            bounds = nearby_blocks.groupBy(*queries.columns).agg(
                (F.min("_span") + _RESOLUTION).alias("_bound")
            )
            nearby_blocks = self._blocks_near(
                materialize(bounds), least("_bound", reach), self._reach
            )
        candidates = materialize(
            nearby_blocks.select(*queries.columns, "_reach", "_block")
        )
        schema = StructType([*queries.schema, self._points.schema[label]]).add(
            "distance", "double"
        )
        matches = self._search(
            candidates,
            [label],
            partial(offer_nearest, label=label, slack=_RESOLUTION),
            schema,
        )

        sort_key = struct(
            rint(col("distance") * 10**_DIGITS).alias("rounded"), label, "distance"
        )
        scored = queries.unionByName(
            matches.select(*queries.columns, sort_key.alias("_offer")),
            allowMissingColumns=True,
        )
        best = scored.groupBy(*queries.columns).agg(F.min("_offer").alias("_offer"))
        return best.select(*queries.columns, f"_offer.{label}", "_offer.distance")

    def measure(
        self,
        queries: DataFrame,
        values: Sequence[str],
        work: Search,
        schema: StructType,
        enrich: Completion,
    ) -> DataFrame:
        """Apply `work` to each block's points, including their `values`, and to batches of nearby queries.

        An optional `reach` column overrides the radius per query. `enrich` adds a query's large columns once per
        block in range, and can read that block's bounding box from `_low` and `_high`. If `routes_in_place` is true,
        the queries may include those columns up front instead.
        """
        reach = (
            col("reach") if "reach" in queries.columns else self._reach * self._scale
        )
        candidates = self._blocks_near(queries, reach, self._widest(queries)).select(
            *queries.columns, "_block"
        )
        return self._search(
            candidates if self.routes_in_place else materialize(candidates),
            values,
            work,
            schema,
            enrich,
        )

    @cached_property
    def routes_in_place(self) -> bool:
        """Whether the block table can be broadcast, so that queries are assigned to blocks without a shuffle."""
        return fits_broadcast(self._blocks)

    @cached_property
    def _levels(self) -> list[tuple[float, DataFrame, DataFrame | None]]:
        """Each grid level's cell size, sparse-cell points and dense-cell points, which form the next level."""
        levels = []
        side = self._side
        points = self._points
        while side > _RESOLUTION:
            counts = points.groupBy(self._cell(side).alias("_cell")).count()
            dense_cells = counts.filter(col("count") > self._cell_points).select(
                "_cell"
            )
            if dense_cells.isEmpty():
                break
            with_cell = points.withColumn("_cell", self._cell(side))
            dense_cells = materialize(dense_cells)
            points = materialize(
                skew_join(with_cell, dense_cells, "_cell", "left_semi").drop("_cell")
            )
            levels.append(
                (
                    side,
                    skew_join(with_cell, dense_cells, "_cell", "left_anti").drop(
                        "_cell"
                    ),
                    points,
                )
            )
            side /= SPLIT
        return [*levels, (side, points, None)]

    @property
    def _is_crowded(self) -> bool:
        """Whether some blocks are so small that the default search radius can contain a large number of them."""
        return len(self._levels) > 2

    @cached_property
    def _placed(self) -> DataFrame:
        """All points with their block key `_home`: the level and parent cell whose sparse subcells form the block."""
        level_dfs = (
            sparse.withColumn(
                "_home",
                struct(
                    lit(level).alias("level"), self._cell(side * SPLIT).alias("cell")
                ),
            )
            for level, (side, sparse, _) in enumerate(self._levels)
        )
        return reduce(DataFrame.unionByName, level_dfs)

    @cached_property
    def _blocks(self) -> DataFrame:
        """One row per `_home`, with its ID (`_block`), point count (`_size`) and bounding box (`_low`, `_high`)."""
        corners = self._per_axis(F.min).alias("_low"), self._per_axis(F.max).alias(
            "_high"
        )
        blocks = self._placed.groupBy("_home", *self._layer).agg(
            *corners, count("*").alias("_size")
        )
        return materialize(blocks.withColumn("_block", monotonically_increasing_id()))

    def _widest(self, queries: DataFrame) -> float:
        """Return the maximum search radius across all queries, normalized to layer 1."""
        if "reach" not in queries.columns:
            return self._reach
        return queries.agg(F.max(col("reach") / self._scale)).first()[0] or 0.0

    def _cell(self, side: float) -> Column:
        return self._per_axis(
            lambda axis: floor(col(axis) / (self._scale * side)), *self._layer
        )

    def _per_axis(self, value: Callable[[str], Column], *extra_cols: str) -> Column:
        return struct(*(value(axis).alias(axis) for axis in self._axes), *extra_cols)

    def _blocks_near(
        self,
        queries: DataFrame,
        reach: Column,
        max_reach: float,
        totals: DataFrame | None = None,
    ) -> DataFrame:
        """Join each query to every `_block` within `_reach`, adding `totals` and the farthest-corner distance `_span`.

        The join key is a cell in the finest of several grids whose cells are at least as wide as the query's radius.
        """
        cell_sizes = [self._side * SPLIT]
        while cell_sizes[-1] < max_reach:
            cell_sizes.append(cell_sizes[-1] * SPLIT)
        radius = col("_reach")
        width = self._scale * col("_side")
        cell_size = coalesce(
            *(when(radius <= self._scale * s, s) for s in cell_sizes[:-1]),
            lit(cell_sizes[-1]),
        )
        query_cells = queries.withColumn("_reach", reach.cast("double")).withColumn(
            "_side", cell_size
        )
        for axis in self._axes:
            first, last = (
                floor((col(axis) + offset) / width) for offset in (-radius, radius)
            )
            query_cells = query_cells.withColumn(
                f"_{axis}", explode(sequence(first, last))
            )
        cell = self._per_axis(lambda axis: col(f"_{axis}"), "_side", *self._layer)
        query_cells = query_cells.select(*queries.columns, radius, cell.alias("_cell"))

        blocks = (
            self._blocks
            if totals is None
            else materialize(self._blocks.join(totals, "_home"))
        )
        cell = self._per_axis(
            lambda axis: floor(col(f"_low.{axis}") / width), "_side", *self._layer
        )
        blocks = blocks.withColumn("_side", explode(lit(cell_sizes))).withColumn(
            "_cell", cell
        )
        bbox_offsets = list(zip(self._offsets("_low"), self._offsets("_high")))
        return (
            skew_join(query_cells, blocks.drop("_home", "_side", *self._layer), "_cell")
            .filter(
                _euclidean_norm(
                    greatest(low, -high, lit(0.0)) for low, high in bbox_offsets
                )
                <= radius
            )
            .withColumn(
                "_span",
                _euclidean_norm(greatest(-low, high) for low, high in bbox_offsets),
            )
        )

    def _search(
        self,
        candidates: DataFrame,
        values: Sequence[Column | str],
        work: Search,
        schema: StructType,
        enrich: Completion = lambda queries: queries,
    ) -> DataFrame:
        """Enrich the queries in `candidates`, co-partition them with the points of their `_block` and apply `work`.

        A task keeps one block's points in memory at a time and streams the queries.
        """
        replicas = self._copies(candidates)
        points = skew_join(
            self._placed, replicas.select("_home", "_block", "_copies"), "_home"
        ).select(
            "_block",
            explode(sequence(lit(0), col("_copies") - 1)).alias("_copy"),
            struct(*self._axes, *values).alias("point"),
        )
        salt = pmod(xxhash64(*candidates.columns), col("_copies")).alias("_copy")
        joined = skew_join(
            candidates, replicas.select("_block", "_copies", "_low", "_high"), "_block"
        )
        queries = enrich(
            joined.select(*candidates.columns, "_low", "_high", salt)
        ).drop("_low", "_high")
        packed = queries.select(
            "_block",
            "_copy",
            struct(*queries.drop("_block", "_copy").columns).alias("query"),
        )
        rows = spread(
            points.unionByName(packed, allowMissingColumns=True), "_block", "_copy"
        )
        ordered = rows.sortWithinPartitions("_block", "_copy", isnull("point"))
        return map_batches(
            ordered, partial(_search_blocks, axes=self._axes, work=work), schema
        )

    def _copies(self, candidates: DataFrame) -> DataFrame:
        """Compute each queried block's replication factor `_copies`, the number of salt buckets for its queries.

        With denser data a block has both more points and more queries, so one replica per fixed number of queries
        would scale quadratically. Replication is capped by the block's share of query-block or query-point pairs.
        """
        stats = materialize(
            candidates.groupBy("_block").count().join(self._blocks, "_block")
        )
        query_count = col("count").cast("double")
        loads = query_count, query_count * col("_size")
        share = greatest(
            *(
                load / (total or 1)
                for load, total in zip(loads, stats.agg(*map(F.sum, loads)).first())
            )
        )
        target_tasks = (
            _PARTS_PER_CORE * candidates.sparkSession.sparkContext.defaultParallelism
        )
        queries_per_replica = greatest(
            lit(_QUERIES_PER_COPY), col("_size") / _COPIED_PER_QUERY
        )
        return stats.withColumn(
            "_copies",
            ceil(least(query_count / queries_per_replica, share * target_tasks)),
        )

    def _offsets(self, position_col: str) -> list[Column]:
        """Return the signed offset from the query to `position_col` along each axis."""
        return [col(f"{position_col}.{axis}") - col(axis) for axis in self._axes]


def nearest_broadcast_join(
    queries: DataFrame, places: DataFrame, axes: Sequence[str], label: str
) -> DataFrame:
    """Add the `label` and `distance` of the nearest place in a fixed lookup table, such as a gazetteer.

    The table is sent to every task, so the queries are not shuffled. Ties are broken by the smallest label.
    Use a `PointIndex` if the number of points grows with the data.
    """
    rows = sorted(places.select(label, *axes).take(LISTED_PLACES + 1))
    if len(rows) > LISTED_PLACES:
        raise ValueError(f"A list of places may have at most {LISTED_PLACES} entries")
    result_schema = (
        StructType()
        .add(label, places.schema[label].dataType)
        .add("distance", DoubleType())
    )
    if not rows:
        return queries.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in result_schema}
        )
    labels = pd.Series([row[0] for row in rows], dtype=object)
    positions = np.array([row[1:] for row in rows])
    digits = _DIGITS

    def find_nearest_indices(chunk: np.ndarray) -> np.ndarray:
        squared_distances = sum(
            np.subtract.outer(query, point) ** 2
            for query, point in zip(chunk.T, positions.T)
        )
        return np.sqrt(squared_distances).round(digits).argmin(axis=1)

    @pandas_udf(result_schema)
    def lookup_nearest(batch: pd.DataFrame) -> pd.DataFrame:
        coords = batch.to_numpy(float)
        # Process in chunks so that the distance matrix fits in the CPU cache.
        indices = np.concatenate(
            [
                find_nearest_indices(chunk)
                for chunk in np.array_split(coords, 1 + len(coords) // 128)
            ]
        )
        distance = np.linalg.norm(coords - positions[indices], axis=1)
        matches = pd.DataFrame({label: labels[indices].array, "distance": distance})
        return matches.where(matches["distance"].notna(), None)

    return queries.withColumn("_found", lookup_nearest(struct(*axes))).select(
        *queries.columns, "_found.*"
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], axes: Sequence[str], work: Search
) -> Iterator[pa.RecordBatch]:
    """Apply `work` to rows sorted so that each block replica's points directly precede its queries."""

    def slice_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            is_query = batch["point"].is_null().to_numpy(zero_copy_only=False)
            keys = np.array(
                [batch["_block"].to_numpy(), batch["_copy"].to_numpy(), is_query]
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1, len(batch)]
            ):
                yield tuple(keys[:, start]), batch.slice(start, end - start)

    for (*_, is_query), slices in groupby(slice_by_key(), key=operator.itemgetter(0)):
        if is_query:
            for _, rows in slices:
                yield from filter(
                    len, work(tree, pa.RecordBatch.from_struct_array(rows["query"]))
                )
        else:
            points = pa.concat_arrays([rows["point"] for _, rows in slices])
            tree = PointTree(pa.RecordBatch.from_struct_array(points), axes)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(
        reduce(operator.add, (component * component for component in components))
    )
