"""Audits that reconcile the tree register with its web pages, the centroid register and the gazetteer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exists,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from greenledger.functions.grid import (
    EMPTY_BLOCK,
    parse_coordinate_block,
    extract_coordinate_blocks,
    first_coordinate,
)
from greenledger.functions.numbers import or_zero, parse_int
from greenledger.functions.text import is_blank, is_missing, normalized
from greenledger.operators.audit import paired_missing_counts, reconcile_keys
from greenledger.operators.join_chains import (
    Lookup,
    count_join_matches,
    unmatched_lookup_rows,
)
from greenledger.operators.joins import skew_join
from greenledger.operators.reshape import stack_tables
from greenledger.plans.trees.pages import (
    FETCH_ORDER,
    latest_details,
    detail_fetches,
    extract_listing,
    read_pages,
    trees_on_page,
)
from greenledger.plans.trees.tables import (
    MUNICIPALITY,
    SOUTHING,
    WESTING,
    locate_municipalities,
    read_gazetteer,
    read_grid_trees,
    read_packed_taxa,
    tree_lookups,
    unlocated_municipalities,
    unpack_taxa,
    drop_footer,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize


def register_centroid_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return objects present in either the tree register or the centroid register, but not both."""
    registers = {
        "ONLY_REGISTER": read_grid_trees(spark, input_dir).select("kod", "nazev"),
        "ONLY_CENTROIDS": read_raw(spark, input_dir, "tree_centroids"),
    }
    return reconcile_keys(registers, "kod")


def tree_municipality_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return municipalities without coordinates and unmatched municipality names, with register row counts."""
    municipalities, points = read_gazetteer(spark, input_dir)
    register_counts = (
        read_grid_trees(spark, input_dir)
        .groupBy(MUNICIPALITY)
        .agg(count("*").alias("register_rows"))
    )
    unlocated = unlocated_municipalities(municipalities, points).select(
        "stromy_key", lit(True).alias("no_point")
    )
    gazetteer = municipalities.select("stromy_key", MUNICIPALITY).join(
        unlocated, "stromy_key", "left"
    )
    is_unmatched = col("stromy_key").isNull() & (col(MUNICIPALITY) != "")
    gaps = gazetteer.join(register_counts, MUNICIPALITY, "full").select(
        when(col("no_point"), "NO_POINT")
        .when(is_unmatched, "NO_MUNICIPALITY")
        .alias("problem"),
        "stromy_key",
        col(MUNICIPALITY).alias("municipality"),
        or_zero("register_rows").alias("register_rows"),
    )
    return gaps.filter(col("problem").isNotNull())


def multiplied_tree_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find objects with multiple rows per species in the final tree table, and the input causing the join fan-out.

    Duplicate `register_rows`, duplicate `listing_rows` and multiple `gazetteer_points` per municipality multiply
    together, inflating every count over that table. `final_rows` is computed without generating the joined rows.
    """
    packed_taxa = materialize(read_packed_taxa(spark, input_dir))
    lookups = tree_lookups(
        unpack_taxa(packed_taxa),
        locate_municipalities(*read_gazetteer(spark, input_dir)),
    )
    trees = read_grid_trees(spark, input_dir).filter(col("kod").isNotNull())
    points, species, listings = (
        col("partners")[name] for name in ("municipality_gps", "taxa_clean", "listing")
    )
    return (
        count_join_matches(trees, [*lookups, Lookup("listing", packed_taxa, ["kod"])])
        .groupBy("kod")
        .agg(
            F.sum("rows").alias("register_rows"),
            F.max(listings).alias("listing_rows"),
            F.max(points).alias("gazetteer_points"),
            F.sum(
                col("rows") * greatest(points, lit(1)) * greatest(species, lit(1))
            ).alias("final_rows"),
        )
        .filter(greatest("register_rows", "listing_rows", "gazetteer_points") > 1)
    )


def species_without_object(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return listed objects whose species are missing from the final tree table, with their `species_rows` and `trees`.

    That table joins species to the register on the exact code. `cause` is OTHER_SPELLING if the register has the code
    in a different case, NO_CODE if the object is listed without a code, or NOT_REGISTERED if it is not in the register.
    """
    listed_objects = (
        unpack_taxa(read_packed_taxa(spark, input_dir))
        .groupBy("kod", "id_web")
        .agg(
            F.min("nazev").alias("nazev"),
            count("*").alias("species_rows"),
            F.sum(parse_int("pocet_stromu_na_tento_taxon")).alias("trees"),
        )
    )
    codes = materialize(read_grid_trees(spark, input_dir).select("kod").distinct())
    unmatched = unmatched_lookup_rows(
        codes, Lookup("taxa_clean", listed_objects, ["kod"])
    ).withColumn("spelling", normalized("kod"))
    code_lookup = codes.select(col("kod").alias("spelling"), lit(True).alias("known"))
    cause = (
        when(is_blank("kod"), "NO_CODE")
        .when(col("known"), "OTHER_SPELLING")
        .otherwise("NOT_REGISTERED")
    )
    return skew_join(unmatched, code_lookup, "spelling", "left").select(
        *listed_objects.columns, cause.alias("cause")
    )


def trees_without_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return register rows without a parsed position, each with a `reason`.

    NOT_MEASURED rows have no coordinates and need a field survey. The others can be corrected in the
    data: LATER_BLOCK rows have a parseable point after the first block, and MALFORMED rows have none.
    """

    def has_coordinates(x: Column, y: Column) -> Column:
        return x.isNotNull() & y.isNotNull()

    reason = (
        when(is_missing(["souradnice"], tokens=[EMPTY_BLOCK]), "NOT_MEASURED")
        .when(
            exists(
                extract_coordinate_blocks("souradnice"),
                lambda block: has_coordinates(*parse_coordinate_block(block)),
            ),
            "LATER_BLOCK",
        )
        .otherwise("MALFORMED")
    )
    return (
        drop_footer(read_raw(spark, input_dir, "tree_register"))
        .filter(~has_coordinates(*first_coordinate("souradnice")))
        .select(
            "kod",
            "nazev",
            MUNICIPALITY,
            "organ_ochrany_prirody",
            "souradnice",
            reason.alias("reason"),
        )
    )


def tree_missing_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing-value combinations for paired fields: X and Y coordinates, and local and Latin names.

    A listed object's local or Latin name counts as missing if none of its species has one.
    """
    pages = read_pages(spark, input_dir)
    listed_objects = skew_join(
        extract_listing(pages),
        latest_details(pages).select("id", "species"),
        "id",
        "left",
    )
    pairs = {
        "GRID_X_Y": read_grid_trees(spark, input_dir).selectExpr(
            f"string({SOUTHING})", f"string({WESTING})"
        ),
        "LOCAL_LATIN_NAMES": listed_objects.select(
            concat_ws("", "species.cz"), concat_ws("", "species.lat")
        ),
    }
    counts = {
        name: paired_missing_counts(df.toDF("first", "second"), "first", "second")
        for name, df in pairs.items()
    }
    return stack_tables(counts, label="pair")


def tree_count_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each object's tree count across the register, the listing and the detail page."""
    pages = read_pages(spark, input_dir)
    reported_count = parse_int("pocet_skutecny")
    register_counts = read_grid_trees(spark, input_dir).select(
        "kod", reported_count.alias("register_count")
    )
    web_counts = skew_join(
        extract_listing(pages).select(
            "kod", "id", reported_count.alias("listing_count")
        ),
        latest_details(pages)
        .filter(size("species") > 0)
        .select("id", trees_on_page().alias("detail_count")),
        "id",
        "left",
    )
    count_cols = ["register_count", "listing_count", "detail_count"]
    status = (
        when(least(*count_cols) != greatest(*count_cols), "MISMATCH")
        .when(
            isnull(count_cols[0]) | isnull(count_cols[1]) | isnull(count_cols[2]),
            "INCOMPLETE",
        )
        .otherwise("AGREE")
    )
    return (
        register_counts.unionByName(web_counts, allowMissingColumns=True)
        .filter(col("kod") != "")
        .groupBy("kod")
        .agg(*(F.max(name).alias(name) for name in count_cols))
        .withColumn("status", status)
    )


def detail_refetch_list(
    spark: SparkSession, input_dir: str, max_attempts: int = 5
) -> DataFrame:
    """Return listed objects with no species from a detail page, and their fetch `status`, so a crawl can resume."""
    pages = read_pages(spark, input_dir)
    success_sort_key = when(col("succeeded"), struct(*FETCH_ORDER))
    fetch_stats = (
        detail_fetches(pages)
        .groupBy("id")
        .agg(
            count("*").alias("attempts"),
            max_by(size("species"), success_sort_key).alias("species"),
        )
    )
    status = (
        when(col("attempts").isNull(), "NEVER_FETCHED")
        .when(col("species").isNotNull(), "NO_SPECIES")
        .when(col("attempts") >= max_attempts, "GAVE_UP")
        .otherwise("RETRY")
    )
    return (
        extract_listing(pages)
        .groupBy("id")
        .agg(F.min("kod").alias("kod"))
        .join(fetch_stats, "id", "left")
        .filter(or_zero("species") == 0)
        .select(
            "id", "kod", or_zero("attempts").alias("attempts"), status.alias("status")
        )
    )
