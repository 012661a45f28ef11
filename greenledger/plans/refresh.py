"""Resumable full refresh of all stored outputs from the raw tables."""

import hashlib
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from greenledger.operators.reshape import stack_tables
from greenledger.plans.emissions.jobs import air_emissions_wide
from greenledger.plans.pressure.jobs import (
    bird_area_pressure_index,
    habitat_pressure_index,
)
from greenledger.plans.sites.jobs import sites_clean
from greenledger.plans.threats.jobs import impact_clean
from greenledger.plans.trees import jobs as trees
from greenledger.plans.trees.pages import latest_details, extract_listing, read_pages
from greenledger.plans.trees.tables import (
    clean_trees,
    pack_taxa,
    read_grid_trees,
    unpack_taxa,
)
from greenledger.session import run_concurrently
from greenledger.sources.locations import Location
from greenledger.sources.raw import check_raw, locate_raw
from greenledger.sources.schemas import RAW_SCHEMAS
from greenledger.sources.store import OutputStore, output_location

INPUTS = tuple(
    table for table in RAW_SCHEMAS if table not in ("tree_centroids", "site_boundaries")
)
TABLES = (
    "country_area_inc_fresh",
    "country_area_exc_fresh",
    "sites_clean",
    "ref_codes",
    "impact_clean",
    "trees_sjtsk",
    "municipality_gps",
    "taxa_clean",
    "trees_clean",
    "air_emissions_wide",
    "habitat_pressure_index",
    "bird_area_pressure_index",
)
CSV_EXPORTS = ("tree_listing_extract", "taxa_full", "trees_wgs84")


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_growth: float = math.inf,
) -> DataFrame:
    """Rebuild the twelve tables and three CSV exports, and return the row count of each saved output.

    Nothing is written unless every input has its declared columns. If the last run into `output_dir`
    was interrupted and the inputs are unchanged, only its incomplete outputs are built.
    `max_growth` limits join fan-out as in `trees_clean`; a run that fails this check can also be resumed.
    """
    check_raw(spark, input_dir, INPUTS)
    store = ResumableStore(
        output_location(spark, input_dir, output_dir), _fingerprint(spark, input_dir)
    )
    jobs = (
        partial(_refresh_tree_tables, max_growth=max_growth),
        sites_clean,
        impact_clean,
        air_emissions_wide,
        partial(habitat_pressure_index, replace=True),
        partial(bird_area_pressure_index, replace=True),
    )
    run_concurrently(spark, *(partial(job, spark, input_dir, store) for job in jobs))
    store.finish()

    def count_rows(kind: str, df: DataFrame) -> DataFrame:
        return df.agg(lit(kind).alias("kind"), count("*").alias("row_count"))

    row_counts = {name: count_rows("table", store.table(name)) for name in TABLES}
    row_counts |= {name: count_rows("csv", store.csv(name)) for name in CSV_EXPORTS}
    return stack_tables(row_counts, label="output_name")


class ResumableStore(OutputStore):
    """An output store that records completed outputs in a journal, `runs/<number>/`, and skips them on restart.

    An output is recorded only after it is published. An interrupted write is therefore redone from
    scratch, and the previous version stays in place until it completes.
    """

    _STARTED, _FINISHED = "started", "finished"

    def __init__(self, root: Location, fingerprint: str):
        super().__init__(root)
        runs_dir = root / "runs"
        inputs_marker = f"inputs-{fingerprint}"
        last_run_id = max(map(int, runs_dir.folders_with(self._STARTED)), default=0)
        self._journal = runs_dir / f"{last_run_id:06d}"
        if (self._journal / self._FINISHED).exists() or not (
            self._journal / inputs_marker
        ).exists():
            self._journal = runs_dir / f"{last_run_id + 1:06d}"
            (self._journal / self._STARTED).write_text()
            (self._journal / inputs_marker).write_text()

    def finish(self) -> None:
        """Mark the run as finished so that the next run starts from scratch."""
        (self._journal / self._FINISHED).write_text()

    def _write(self, folder: str, write: Callable[[str], None]) -> None:
        written_marker = self._journal / f"{folder}.written"
        if not (written_marker.exists() and (self.root / folder).is_complete()):
            super()._write(folder, write)
            written_marker.write_text()


def _refresh_tree_tables(
    spark: SparkSession, input_dir: str, store: OutputStore, max_growth: float
) -> None:
    """Rebuild the tree outputs, reading each input once. Intermediate results use Parquet; CSV is export-only."""

    def build_taxa() -> DataFrame:
        pages = read_pages(spark, input_dir)
        listing, details = run_concurrently(
            spark,
            partial(store.save_table, "steps/listing", extract_listing(pages)),
            partial(store.save_table, "steps/details", latest_details(pages)),
        )
        packed_taxa = pack_taxa(listing, details)
        taxa, *_ = run_concurrently(
            spark,
            partial(store.save_table, "taxa_clean", unpack_taxa(packed_taxa)),
            partial(store.save_csv, "tree_listing_extract", listing),
            partial(store.save_csv, "taxa_full", packed_taxa),
        )
        return taxa

    def build_grid_trees() -> DataFrame:
        grid_trees = trees.save_grid(read_grid_trees(spark, input_dir), store)
        trees.export_positions(grid_trees, store)
        return grid_trees

    join_inputs = run_concurrently(
        spark,
        build_grid_trees,
        build_taxa,
        partial(trees.municipality_gps, spark, input_dir, store),
    )
    store.save_table("trees_clean", clean_trees(*join_inputs, max_growth))


def _fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a hash of the input paths, sizes and modification times."""
    locations = (locate_raw(spark, input_dir, table) for table in INPUTS)
    return hashlib.sha256(
        repr([(location.path, location.version()) for location in locations]).encode()
    ).hexdigest()
