"""Threat co-occurrence analysis and near-duplicate detection for site reports."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    size,
)

from greenledger.operators.itemsets import frequent_itemsets
from greenledger.operators.joins import skew_join
from greenledger.operators.set_similarity import similar_set_groups, similar_sets
from greenledger.plans.threats.tables import read_records_and_codes, site_code_sets
from greenledger.plans.threats.taxonomy import is_negative
from greenledger.sources.workspace import materialize


def count_code_pairs(code_sets: DataFrame) -> DataFrame:
    """Count the `sites` with both `code_a` and `code_b`, given each site's sorted `codes`.

    A self-pair gives the total site count for that code. Identical sets are grouped before exploding.
    The number of pairs per set is bounded by the size of the code list rather than the data volume,
    and map-side aggregation means only partial counts are shuffled.
    """
    exploded = (
        code_sets.groupBy("codes")
        .count()
        .select("*", posexplode("codes").alias("place", "code_a"))
    )
    pairs = exploded.withColumn(
        "code_b", explode(F.slice("codes", col("place") + 1, size("codes")))
    )
    return pairs.groupBy("code_a", "code_b").agg(F.sum("count").alias("sites"))


def threat_cooccurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of negative threats that co-occur at sites. Lift above 1 means more often than by chance."""
    code_sets = _negative_threat_sets(spark, input_dir)
    pair_counts = materialize(count_code_pairs(code_sets))
    code_counts = pair_counts.filter(col("code_a") == col("code_b")).select(
        "code_a", "sites"
    )
    pairs = pair_counts.filter(col("code_a") != col("code_b")).withColumnRenamed(
        "sites", "sites_both"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            code_counts.toDF(f"code_{side}", f"sites_{side}"), f"code_{side}"
        )
    lift = col("sites_both") / col("sites_a") * code_sets.count() / col("sites_b")
    return pairs.select(
        "code_a", "code_b", "sites_both", "sites_a", "sites_b", lift.alias("lift")
    )


def frequent_threat_sets(
    spark: SparkSession, input_dir: str, min_sites: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of negative threats, of any size, shared by at least `min_sites` sites.

    Each itemset must also reach `min_support`, as a fraction of the sites that report any negative threat.
    """
    code_sets = _negative_threat_sets(spark, input_dir)
    num_sites = code_sets.count()
    min_count = max(min_sites, math.ceil(num_sites * Fraction(str(min_support))))
    return frequent_itemsets(code_sets, "codes", min_count).select(
        array_join("items", "|").alias("codes"),
        size("items").alias("set_size"),
        col("baskets").alias("sites"),
        (col("baskets") / num_sites).alias("support"),
    )


def similar_threat_sites(
    spark: SparkSession, input_dir: str, min_codes: int = 8, min_similarity: float = 0.8
) -> DataFrame:
    """Return all pairs of sites whose code sets have a Jaccard similarity of at least `min_similarity`.

    Only distinct sets are compared. They are expanded to site pairs in the last step, which scales with
    the output size. If many sites share a set, `copied_report_groups` is a linear-space alternative.
    """
    members, code_sets = _distinct_reports(spark, input_dir, min_codes)
    set_pairs = similar_sets(code_sets, Fraction(str(min_similarity)))
    self_pairs = code_sets.filter(col("sites") > 1).selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "bigint(size(items)) AS shared",
        "1.0D AS similarity",
    )
    pairs = skew_join(
        set_pairs.unionByName(self_pairs),
        members.toDF("site_a", "set_a"),
        "set_a",
        many_to_many=True,
    )
    pairs = skew_join(
        pairs, members.toDF("site_b", "set_b"), "set_b", many_to_many=True
    )
    return pairs.filter(
        (col("set_a") != col("set_b")) | (col("site_a") < col("site_b"))
    ).select(
        least("site_a", "site_b").alias("site_a"),
        greatest("site_a", "site_b").alias("site_b"),
        col("shared").alias("shared_codes"),
        "similarity",
    )


def copied_report_groups(
    spark: SparkSession, input_dir: str, min_codes: int = 8, min_similarity: float = 0.8
) -> DataFrame:
    """Return one row per site with a near-duplicate report, labelled with its cluster in `family`.

    A cluster is a connected component of the similarity graph, identified by its smallest site
    code. `family_sites` and `family_versions` count its sites and distinct code sets.
    """
    members, code_sets = _distinct_reports(spark, input_dir, min_codes)
    clusters = similar_set_groups(code_sets, Fraction(str(min_similarity)))
    sites = materialize(
        skew_join(
            members, clusters.toDF("set_id", "family", "family_versions"), "set_id"
        )
    )
    cluster_sizes = (
        sites.groupBy("family")
        .agg(count("*").alias("family_sites"))
        .filter(col("family_sites") > 1)
    )
    return skew_join(sites, cluster_sizes, "family").select(
        "sitecode", "family", "family_sites", "family_versions"
    )


def _negative_threat_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    records, codes = read_records_and_codes(spark, input_dir)
    return materialize(
        site_code_sets(records.filter(is_negative()), codes).select("codes")
    )


def _distinct_reports(
    spark: SparkSession, input_dir: str, min_codes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from site to `set_id` and the deduplicated code sets."""
    reports = site_code_sets(
        *read_records_and_codes(spark, input_dir)
    ).withColumnRenamed("codes", "items")
    reports = materialize(reports.filter(size("items") >= min_codes))
    code_sets = materialize(
        reports.groupBy("items").agg(
            F.min("sitecode").alias("set_id"), count("*").alias("sites")
        )
    )
    members = skew_join(reports, code_sets, "items").select("sitecode", "set_id")
    return members, code_sets
