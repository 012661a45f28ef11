"""Predict missing threat intensities with a naive Bayes classifier."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    min_by,
    struct,
    substring,
    when,
)

from greenledger.functions.numbers import or_zero, ratio, row_total, sum_where
from greenledger.operators.joins import skew_join
from greenledger.plans.threats.tables import keep_listed, read_records_and_codes
from greenledger.plans.threats.taxonomy import INTENSITIES, country_of
from greenledger.sources.store import OutputStore, OutputTarget
from greenledger.sources.workspace import materialize

FEATURES = ("impactcode", "occurrence", "impact_type", "country_code")

# Split on the last character of the site code so that no site is in both the training and test sets.
_HELD_OUT_ENDINGS = ("0", "1")
# Smoothing pseudocount for each feature value, distributed according to the class priors.
_PRIOR_RECORDS = 10
_BASELINE_DEFAULT = "MEDIUM"


def intensity_model(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Train a naive Bayes model and return every valid record with its `split` and `predicted` intensity.

    Training and evaluation only need counts per feature combination, so they share one scan of the
    records; prediction takes a second. Test accuracy is recorded in the job metrics, along with
    that of a baseline that always predicts each code's most frequent intensity.
    """
    split = (
        when(~col("intensity").isin(*INTENSITIES).eqNullSafe(True), "UNLABELLED")
        .when(substring("sitecode", -1, 1).isin(*_HELD_OUT_ENDINGS), "TEST")
        .otherwise("TRAIN")
    )
    records = keep_listed(*read_records_and_codes(spark, input_dir)).select(
        "*", country_of(), split.alias("split")
    )
    counts = materialize(records.groupBy("split", "intensity", *FEATURES).count())
    train_counts, test_counts = (
        counts.filter(col("split") == name) for name in ("TRAIN", "TEST")
    )

    model = NaiveBayes(train_counts)
    store = OutputStore.for_job(spark, input_dir, output_dir)
    store.record_metrics(
        "intensity_model", _accuracy(model.predict(test_counts), train_counts)
    )
    return model.predict(records).select(
        "sitecode",
        "impactcode",
        "occurrence",
        "impact_type",
        "intensity",
        "split",
        "predicted",
    )


class NaiveBayes:
    """Categorical naive Bayes classifier, fitted to a `count` per combination of `FEATURES` and `intensity`."""

    def __init__(self, counts: DataFrame):
        class_counts = [
            sum_where(col("intensity") == label, "count").alias(label)
            for label in INTENSITIES
        ]
        totals = counts.agg(*class_counts).first()
        self._prior = {
            label: (totals[label] + 1) / (sum(totals) + len(totals))
            for label in INTENSITIES
        }

        unpivoted = counts.unpivot(
            ["intensity", "count"], list(FEATURES), "feature", "value"
        )
        smoothed_total = row_total(INTENSITIES) + _PRIOR_RECORDS
        log_ratios = (
            log((col(label) / prior + _PRIOR_RECORDS) / smoothed_total).alias(label)
            for label, prior in self._prior.items()
        )
        weights = (
            unpivoted.groupBy("feature", "value")
            .agg(*class_counts)
            .withColumn("evidence", struct(*log_ratios))
        )
        self._evidence = materialize(weights.drop(*INTENSITIES))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column. Null and unseen feature values do not affect the class scores."""
        scored_df = df
        for feature in FEATURES:
            lookup = self._evidence.filter(col("feature") == feature).select(
                "value", "evidence"
            )
            scored_df = skew_join(
                scored_df, lookup.toDF(feature, f"from_{feature}"), feature, "left"
            )

        def score_class(label: str) -> Column:
            return row_total(
                f"from_{feature}.{label}" for feature in FEATURES
            ) + math.log(self._prior[label])

        scores = (
            struct(score_class(label).alias("score"), lit(label).alias("level"))
            for label in INTENSITIES
        )
        return scored_df.select(
            *df.columns, greatest(*scores)["level"].alias("predicted")
        )


def _accuracy(
    predictions: DataFrame, train_counts: DataFrame
) -> dict[str, float | None]:
    majority_class = min_by("intensity", struct(-col("records"), "intensity"))
    intensity_counts = train_counts.groupBy("impactcode", "intensity").agg(
        F.sum("count").alias("records")
    )
    baseline = intensity_counts.groupBy("impactcode").agg(
        majority_class.alias("baseline")
    )

    def compute_accuracy(prediction: Column) -> Column:
        return ratio(sum_where(prediction == col("intensity"), "count"), F.sum("count"))

    metrics = predictions.join(baseline, "impactcode", "left").agg(
        or_zero(F.sum("count")).alias("test_records"),
        compute_accuracy(col("predicted")).alias("accuracy"),
        compute_accuracy(coalesce("baseline", lit(_BASELINE_DEFAULT))).alias(
            "baseline_accuracy"
        ),
    )
    return metrics.first().asDict()
