"""Recommend threat codes that are likely missing from a site's report.

Uses an item-to-item model. A candidate's score is its log prior (overall frequency) plus an evidence term
for each reported code, which measures how much more likely the candidate is on sites with that code.
The evidence is divided by the square root of the number of reported codes, since they are not independent.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    log1p,
    pandas_udf,
    posexplode,
    row_number,
    when,
)

from greenledger.functions.numbers import ratio
from greenledger.operators.joins import skew_join
from greenledger.plans.threats.patterns import count_code_pairs
from greenledger.plans.threats.tables import (
    listed_codes,
    read_records_and_codes,
    site_code_sets,
)
from greenledger.sources.store import OutputStore, OutputTarget
from greenledger.sources.workspace import materialize

# The code list is a fixed taxonomy. This limit caps the square evidence matrix broadcast to tasks at 32 MB.
MAX_CODES = 2048
# Smoothing pseudocount: each code starts with this many virtual sites where all others have their overall frequency.
_PRIOR_SITES = 100


def unreported_threat_suggestions(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    k: int = 5,
    min_codes: int = 5,
) -> DataFrame:
    """Recommend the top `k` additional codes for each site with at least `min_codes` codes.

    The middle code of each such site is held out from training, and `is_hidden` flags the suggestions that
    recover it. The hit rate is recorded in the job metrics alongside that of a popularity baseline.
    """
    code_count = F.size("codes")
    holdout_code = when(
        code_count >= min_codes, element_at("codes", ceil(code_count / 2).cast("int"))
    )
    records, codes = read_records_and_codes(spark, input_dir)
    code_sets = site_code_sets(records, codes).withColumn("hidden", holdout_code)
    code_sets = materialize(
        code_sets.withColumn("codes", array_except("codes", array("hidden")))
    )

    model = CodeRecommender(code_sets, codes)
    test_sites = code_sets.filter(col("hidden").isNotNull())
    is_holdout = (col("suggested_code") == col("hidden")).alias("is_hidden")
    suggestions = materialize(
        model.suggest(test_sites, k).select(
            "sitecode", "position", "suggested_code", is_holdout
        )
    )

    store = OutputStore.for_job(spark, input_dir, output_dir)
    store.record_metrics(
        "unreported_threat_suggestions",
        _hit_rates(test_sites, suggestions, model.popularity, k),
    )
    return suggestions


class CodeRecommender:
    """Item-to-item recommender trained on each site's sorted `codes`."""

    def __init__(self, code_sets: DataFrame, codes: DataFrame):
        pairs = materialize(
            count_code_pairs(code_sets).toDF("code", "suggested_code", "sites")
        )
        observed_counts = pairs.filter(col("code") == col("suggested_code")).drop(
            "code"
        )
        counts = (
            listed_codes(codes)
            .toDF("suggested_code")
            .join(observed_counts, "suggested_code", "left")
            .fillna(0)
        )
        # One row per listed code.
        self.popularity = materialize(
            counts.select(
                "suggested_code",
                ((col("sites") + 0.5) / (code_sets.count() + 1)).alias("frequency"),
                row_number()
                .over(Window.orderBy(desc("sites"), "suggested_code"))
                .alias("rank"),
            )
        )
        evidence = log1p(col("sites") / (col("frequency") * _PRIOR_SITES))
        symmetric_pairs = pairs.union(
            pairs.select("suggested_code", "code", "sites")
        ).filter("code != suggested_code")
        self._evidence = symmetric_pairs.join(self.popularity, "suggested_code").select(
            "code", "suggested_code", evidence.alias("evidence")
        )

    def suggest(self, sites: DataFrame, k: int) -> DataFrame:
        """Explode each site into its top `k` codes not already in `codes`, adding `position` and `suggested_code`.

        Every code is scored for every site map-side, without a shuffle.
        """
        if self.popularity.count() > MAX_CODES:
            raise ValueError(f"The code list may have at most {MAX_CODES} codes")
        log_prior = np.log(
            self.popularity.toArrow()
            .to_pandas()
            .set_index("suggested_code")["frequency"]
            .sort_index()
        )
        evidence = (
            self._evidence.toArrow()
            .to_pandas()
            .pivot(index="code", columns="suggested_code", values="evidence")
        )
        evidence_matrix = evidence.reindex(
            index=log_prior.index, columns=log_prior.index
        ).to_numpy(float, na_value=0.0)
        broadcast_matrix = sites.sparkSession.sparkContext.broadcast(evidence_matrix)

        @pandas_udf("array<string>")
        def predict_top_codes(code_sets: pd.Series) -> pd.Series:
            reported_codes = code_sets.reset_index(drop=True).explode().dropna()
            reported_indices = reported_codes.index, log_prior.index.get_indexer(
                reported_codes
            )
            set_sizes = code_sets.map(len).to_numpy()
            weights = np.zeros((len(code_sets), len(log_prior)))
            weights[reported_indices] = set_sizes[reported_codes.index] ** -0.5

            scores = weights @ broadcast_matrix.value
            scores += log_prior.to_numpy()
            scores[reported_indices] = -np.inf
            top_indices = []
            for _ in range(k):
                top_indices.append(scores.argmax(axis=1))
                scores[np.arange(len(code_sets)), top_indices[-1]] = -np.inf
            ranked_codes = log_prior.index.to_numpy()[np.column_stack(top_indices)]
            return pd.Series(
                [
                    row[: len(log_prior) - size]
                    for row, size in zip(ranked_codes, set_sizes)
                ]
            )

        suggestions = sites.select(
            "*",
            posexplode(predict_top_codes("codes")).alias("position", "suggested_code"),
        )
        return suggestions.withColumn("position", col("position") + 1)


def _hit_rates(
    test_sites: DataFrame, suggestions: DataFrame, popularity: DataFrame, k: int
) -> dict[str, float | None]:
    """Compute the hit rate at `k` for the model and the popularity baseline.

    The baseline recovers a held-out code if fewer than `k` more popular codes are missing from the site.
    """
    exploded_codes = test_sites.select(
        "sitecode",
        "hidden",
        explode(array_append("codes", col("hidden"))).alias("suggested_code"),
    )
    ranks = (
        skew_join(exploded_codes, popularity, "suggested_code")
        .groupBy("sitecode")
        .agg(
            F.max(when(col("suggested_code") == col("hidden"), col("rank"))).alias(
                "hidden_rank"
            ),
            collect_list("rank").alias("ranks"),
        )
    )
    higher_ranked_count = F.size(
        F.filter("ranks", lambda rank: rank < col("hidden_rank"))
    )
    baseline = ranks.select(
        (col("hidden_rank") - higher_ranked_count <= k).alias("baseline_hit")
    )
    outcomes = baseline.unionByName(
        suggestions.select("is_hidden"), allowMissingColumns=True
    )
    metrics = outcomes.agg(
        count("baseline_hit").alias("tested_sites"),
        ratio(count_if("is_hidden"), count("baseline_hit")).alias("hit_rate"),
        ratio(count_if("baseline_hit"), count("baseline_hit")).alias(
            "baseline_hit_rate"
        ),
    )
    return metrics.first().asDict()
