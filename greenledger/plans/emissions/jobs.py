"""Jobs that write the air emissions table and classify emitters by size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from greenledger.operators.clustering import natural_breaks
from greenledger.plans.emissions.sizes import SIZE_CLASSES, size_class, size_weight
from greenledger.plans.emissions.tables import (
    FACILITY_KEY,
    air_emissions,
    emitter_totals,
    read_releases_and_facilities,
)
from greenledger.sources.store import OutputStore, OutputTarget
from greenledger.sources.workspace import materialize


def air_emissions_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    strict: bool = False,
) -> DataFrame:
    """Write each facility's air emissions for mapping: coordinates, 59 substance columns and their total.

    With `strict`, an unparseable amount or coordinate fails the job instead of being treated as null.
    """
    emissions = air_emissions(
        *read_releases_and_facilities(spark, input_dir), strict=strict
    )
    return OutputStore.for_job(spark, input_dir, output_dir).save_table(
        "air_emissions_wide", emissions
    )


def emitter_size_classes(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Classify emitters as small, medium or large using natural breaks on the log of their total emissions.

    The fitted thresholds, in kilograms, are recorded as job metrics.
    """
    totals = emitter_totals(*read_releases_and_facilities(spark, input_dir)).filter(
        col("celkem_mnozstvi") > 0
    )
    # Materialize because floating-point sums can differ in the last digit between evaluations.
    emitters = materialize(
        totals.select(
            *FACILITY_KEY, "celkem_mnozstvi", log("celkem_mnozstvi").alias("magnitude")
        )
    )
    breaks = natural_breaks(emitters, "magnitude", len(SIZE_CLASSES))

    thresholds = {
        f"{name.lower()}_from_kg": math.exp(log_bound)
        for name, log_bound in zip(SIZE_CLASSES[1:], breaks)
    }
    OutputStore.for_job(spark, input_dir, output_dir).record_metrics(
        "emitter_size_classes", thresholds
    )
    weight = size_weight("magnitude", breaks)
    return emitters.select(
        *FACILITY_KEY,
        "celkem_mnozstvi",
        size_class(weight).alias("size_class"),
        weight.alias("weight"),
    )
