"""Cluster sites by the distribution of their reported threat categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, substring, transform

from greenledger.operators.clustering import cluster_vectors
from greenledger.operators.joins import skew_join
from greenledger.plans.threats.tables import read_records_and_codes, site_code_sets
from greenledger.sources.workspace import materialize


def site_threat_clusters(
    spark: SparkSession, input_dir: str, clusters: int = 6, min_codes: int = 3
) -> DataFrame:
    """Return the k-means `cluster` and centroid `distance` for each site with at least `min_codes` codes.

    A site's profile is a feature vector holding the fraction of its codes that start with each letter.
    Many sites share a profile, so only distinct profiles are clustered, weighted by site count.
    """
    records, codes = read_records_and_codes(spark, input_dir)
    # One dimension per distinct first letter in the code list.
    letters = sorted(
        row[0] for row in codes.select(substring("code", 1, 1)).distinct().collect()
    )

    def compute_share(letter):
        return size(F.filter("initials", lambda initial: initial == letter)) / size(
            "initials"
        )

    site_profiles = materialize(
        site_code_sets(records, codes)
        .filter(size("codes") >= min_codes)
        .withColumn("initials", transform("codes", lambda code: substring(code, 1, 1)))
        .select(
            "sitecode",
            size("initials").cast("long").alias("codes"),
            transform(lit(letters).cast("array<string>"), compute_share).alias(
                "profile"
            ),
        )
    )
    assignments = cluster_vectors(
        site_profiles.groupBy("profile").count(),
        "profile",
        "count",
        clusters,
        len(letters),
    )
    return skew_join(site_profiles, assignments, "profile").select(
        "sitecode", "codes", "cluster", "distance"
    )
