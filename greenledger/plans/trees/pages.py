"""Extract objects and species from the stored web pages of the tree register.

A page may have been fetched many times; only the latest successful fetch is used. Fetches are parsed
before deduplication so that only the extracted cells are shuffled, not the full HTML.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    nullif,
    posexplode,
    split_part,
    struct,
    transform,
    try_add,
)

from greenledger.functions.numbers import parse_int
from greenledger.operators.html_tables import TableSelector, extract_table
from greenledger.operators.ranking import latest_per_key
from greenledger.operators.sizing import repartition_small_scan
from greenledger.sources.raw import read_raw

LISTING_TABLE = TableSelector("table-body", width=7)
SPECIES_TABLE = TableSelector(
    "table-body", width=3, form_name="frm_strom_druhy", prefer_body=True
)
FETCH_ORDER = ("fetched_at", "fetch_id")

# Zero-based cell indexes in a listing row, and the prefix of the web id in an object's link.
_LINK_CELL = 1
_CODE_CELL = 2
_NAME_CELL = 3
_COUNT_CELL = 6
_ID_MARK = "ID="

# Stored pages expand about tenfold and are slow to parse, so keep the input size per task small.
_BYTES_PER_TASK = 128 * 1024


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored pages, repartitioning if there are too few files to use all cores."""
    return repartition_small_scan(
        read_raw(spark, input_dir, "tree_pages"), "fetch_id", _BYTES_PER_TASK
    )


def extract_listing(pages_df: DataFrame) -> DataFrame:
    """Extract the code, web id, name and tree count of every listed object, skipping rows without a web id."""
    listing_pages_df = pages_df.filter(
        (col("page_kind") == "listing") & col("html").isNotNull()
    )
    parsed_df = extract_table(
        listing_pages_df.select("page_ref", *FETCH_ORDER, "html"), LISTING_TABLE
    )
    cells = col("cells")
    link = cells[_LINK_CELL]["href"]
    return (
        latest_per_key(parsed_df, ["page_ref"], FETCH_ORDER)
        .select(explode("rows").alias("cells"))
        .filter(link.contains(_ID_MARK))
        .select(
            cells[_CODE_CELL]["text"].alias("kod"),
            split_part(link, lit(_ID_MARK), lit(2)).alias("id"),
            cells[_NAME_CELL]["text"].alias("nazev"),
            nullif(cells[_COUNT_CELL]["text"], lit("")).alias("pocet_skutecny"),
        )
    )


def detail_fetches(pages_df: DataFrame) -> DataFrame:
    """Return every detail page fetch attempt with its `id`, `succeeded` flag and `species` in page order."""
    details_df = pages_df.filter(col("page_kind") == "detail").select(
        col("page_ref").alias("id"),
        *FETCH_ORDER,
        col("html").isNotNull().alias("succeeded"),
        "html"
    )

    def parse_species(cells: Column) -> Column:
        local_name, latin_name, count = (
            cells[index]["text"] for index in range(SPECIES_TABLE.width)
        )
        return struct(
            local_name.alias("cz"),
            latin_name.alias("lat"),
            parse_int(count, default=0).alias("cnt"),
        )

    named_species = F.filter(
        transform("rows", parse_species),
        lambda row: (row["cz"] != "") | (row["lat"] != ""),
    )
    return (
        extract_table(details_df, SPECIES_TABLE)
        .withColumn("species", named_species)
        .drop("rows")
    )


def latest_details(pages_df: DataFrame) -> DataFrame:
    """Return the latest successful detail page fetch for each `id`."""
    fetches_df = detail_fetches(pages_df.filter(col("html").isNotNull()))
    return latest_per_key(fetches_df.drop("succeeded"), ["id"], FETCH_ORDER)


def species_rows(details_df: DataFrame) -> DataFrame:
    """Explode each detail page into one row per species, with its 1-based position in `pos`."""
    exploded_df = details_df.select(
        "id", "fetch_id", posexplode("species").alias("place", "row")
    )
    return exploded_df.select(
        "id", (col("place") + 1).alias("pos"), "row.*", "fetch_id"
    )


def extract_taxa(pages_df: DataFrame) -> DataFrame:
    """Extract the local name, Latin name and tree count of every species on the latest detail pages."""
    return species_rows(latest_details(pages_df)).drop("fetch_id")


def trees_on_page() -> Column:
    """Sum the tree counts in a page's `species` array."""
    return aggregate("species.cnt", lit(0).cast("long"), try_add)
