"""Reports on protected tree counts by species, location and declaration year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_sum,
    upper,
    when,
    year,
)

from greenledger.functions.dates import parse_day
from greenledger.functions.numbers import or_zero, sum_where
from greenledger.functions.text import normalized
from greenledger.operators.joins import skew_join
from greenledger.operators.ranking import rank_rows, top_k
from greenledger.operators.reshape import subtotals
from greenledger.plans.trees.pages import (
    latest_details,
    extract_listing,
    extract_taxa,
    read_pages,
)
from greenledger.plans.trees.tables import (
    MUNICIPALITY,
    has_grid_point,
    locate_municipalities,
    object_tree_count,
    read_gazetteer,
    read_grid_trees,
    read_packed_taxa,
    unpack_taxa,
)
from greenledger.sources.workspace import materialize


def tree_taxa_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the species on each object's latest detail page, with names, counts and position on the page."""
    return extract_taxa(read_pages(spark, input_dir))


def coordinate_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows and distinct objects in the final tree table, with and without coordinates."""
    species_df = (
        unpack_taxa(read_packed_taxa(spark, input_dir))
        .groupBy("kod")
        .agg(count("*").alias("species_rows"))
    )
    return (
        _register_rows_per_object(spark, input_dir)
        .join(species_df, "kod", "left")
        .groupBy("has_coordinates")
        .agg(
            F.sum(col("rows") * coalesce("species_rows", lit(1))).alias("row_count"),
            count("kod").alias("objects"),
        )
    )


def taxon_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records and objects per local species name to expose inconsistent naming."""
    return (
        unpack_taxa(read_packed_taxa(spark, input_dir))
        .groupBy(upper("taxon_cz").alias("taxon_cz"))
        .agg(count("*").alias("records"), count_distinct("kod").alias("objects"))
    )


def linden_frequency(
    spark: SparkSession, input_dir: str, pattern: str = "%LÍPA%"
) -> DataFrame:
    """Rank the species names of the final tree table that match a case-insensitive LIKE pattern."""
    species_df = (
        unpack_taxa(read_packed_taxa(spark, input_dir))
        .select("kod", normalized("taxon_cz").alias("taxon_cz"))
        .filter(col("taxon_cz").ilike(pattern))
        .groupBy("kod", "taxon_cz")
        .count()
    )
    name_counts_df = materialize(
        species_df.join(_register_rows_per_object(spark, input_dir), "kod")
        .groupBy("taxon_cz")
        .agg(F.sum(col("count") * col("rows")).alias("records"))
    )
    ranked_df = rank_rows(name_counts_df, ["records"], descending=True)
    return ranked_df.select("taxon_cz", "records", col("position").cast("int"))


def species_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the local names for each Latin name with their share of records; the most frequent is preferred."""
    variants_df = materialize(
        tree_taxa_extract(spark, input_dir)
        .filter((col("cz") != "") & (col("lat") != ""))
        .groupBy(upper("lat").alias("latin_name"), upper("cz").alias("local_name"))
        .agg(count("*").alias("records"))
    )
    species_df = variants_df.groupBy("latin_name").agg(
        min_by("local_name", struct(-col("records"), "local_name")).alias(
            "preferred_name"
        ),
        F.sum("records").alias("total"),
    )
    return skew_join(variants_df, species_df, "latin_name").select(
        "latin_name",
        "local_name",
        "records",
        "preferred_name",
        (col("records") / col("total")).alias("share"),
    )


def top_species_per_region(
    spark: SparkSession, input_dir: str, k: int = 5
) -> DataFrame:
    """Return each region's top `k` species by protected tree count, grouped by Latin name."""
    pages_df = read_pages(spark, input_dir)
    listing_df = extract_listing(pages_df).select("kod", "id").distinct()
    object_species_df = (
        skew_join(listing_df, latest_details(pages_df), "id")
        .select("kod", inline("species"))
        .filter(col("lat") != "")
        .groupBy("kod", upper("lat").alias("species"))
        .agg(try_sum("cnt").alias("trees"))
    )
    regions_df = read_grid_trees(spark, input_dir).select("kod", "kraj").distinct()
    totals_df = (
        object_species_df.join(regions_df, "kod")
        .groupBy("kraj", "species")
        .agg(try_sum("trees").alias("trees"), count("*").alias("objects"))
    )
    ranked_df = top_k(totals_df, k, [desc("trees"), asc("species")], by=["kraj"])
    return ranked_df.select("kraj", "position", "species", "trees", "objects")


def trees_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count protected objects and individual trees, with and without coordinates, by district, region and overall."""
    objects_df = (
        _read_objects_with_code(spark, input_dir)
        .groupBy("kod", "kraj", "okres")
        .agg(
            object_tree_count().alias("size"),
            bool_or(has_grid_point()).alias("located"),
        )
    )
    measures = {
        "objects": count("*"),
        "trees": F.sum("size"),
        "located_trees": sum_where("located", "size"),
        "unlocated_trees": sum_where(~col("located"), "size"),
    }
    districts_df = objects_df.groupBy("kraj", "okres").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    grouping_sets = {"DISTRICT": ["kraj", "okres"], "REGION": ["kraj"], "ALL": []}
    return subtotals(
        districts_df,
        grouping_sets,
        *(or_zero(F.sum(name)).alias(name) for name in measures),
    )


def tree_declarations_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count objects declared and revoked each year, with a running total of those protected at year end."""
    declared = col("declared")
    revoked = col("revoked")
    protection_periods_df = (
        _read_objects_with_code(spark, input_dir)
        .groupBy("kod")
        .agg(
            F.min(parse_day("datum_vyhlaseni_edit")).alias("declared"),
            F.max(parse_day("datum_zruseni_vyrazeni")).alias("revoked"),
        )
    )
    event_years = array(year(declared), year(when(revoked >= declared, revoked)))
    yearly_counts_df = (
        protection_periods_df.select(posexplode(event_years).alias("event", "year"))
        .filter(col("year").isNotNull())
        .groupBy("year")
        .agg(
            count_if(col("event") == 0).alias("declared"),
            count_if(col("event") == 1).alias("revoked"),
        )
    )
    # At most one row per four-digit year remains, so an unpartitioned window is safe.
    # Each row's running total is forward-filled into the following years that have no events.
    year_window = Window.orderBy("year")
    ranges_df = yearly_counts_df.withColumns(
        {
            "in_force": F.sum(declared - revoked).over(year_window),
            "last_year": coalesce(lead("year").over(year_window) - 1, "year"),
        }
    )
    return ranges_df.select(
        "*", posexplode(sequence("year", "last_year")).alias("quiet", "each_year")
    ).select(
        col("each_year").alias("year"),
        *(
            or_zero(when(col("quiet") == 0, col(name))).alias(name)
            for name in ("declared", "revoked")
        ),
        "in_force",
    )


def _read_objects_with_code(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_grid_trees(spark, input_dir).filter(col("kod") != "")


def _register_rows_per_object(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the final tree table's `rows` per species row, grouped by `kod` and `has_coordinates`.

    Reports multiply by this fan-out to get counts for that table without running its many-to-many join.
    """
    point_counts_df = (
        locate_municipalities(*read_gazetteer(spark, input_dir))
        .groupBy(MUNICIPALITY)
        .count()
    )
    return (
        skew_join(
            read_grid_trees(spark, input_dir), point_counts_df, MUNICIPALITY, "left"
        )
        .groupBy("kod", has_grid_point().alias("has_coordinates"))
        .agg(F.sum(coalesce("count", lit(1))).alias("rows"))
    )
