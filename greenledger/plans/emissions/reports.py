"""Reports on emissions by facility and substance, and their trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    exp,
    log,
    percentile_approx,
    regr_slope,
    trim,
)

from greenledger.functions.numbers import ratio
from greenledger.operators.ranking import top_k
from greenledger.plans.emissions.tables import (
    air_releases,
    emissions_by_substance,
    positive_amount,
    read_releases_and_facilities,
    with_amount,
)
from greenledger.sources.raw import read_raw

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def air_emissions_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return air emissions per facility and substance, including substances omitted from the wide table."""
    return emissions_by_substance(*read_releases_and_facilities(spark, input_dir))


def top_emitters_per_substance(
    spark: SparkSession, input_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` air emitters of each substance, with their share of its total emissions."""
    facility_totals = (
        _read_air_releases(spark, input_dir)
        .filter(
            col("icp").isNotNull()
            & (trim("nazev_latky") != "")
            & col("nazev_latky").isNotNull()
        )
        .groupBy("nazev_latky", "icp")
        .agg(F.sum(positive_amount()).alias("total_amount"))
        .filter(col("total_amount").isNotNull())
    )
    substance_totals = facility_totals.groupBy("nazev_latky").agg(
        F.sum("total_amount").alias("overall")
    )
    return (
        top_k(
            facility_totals, k, [desc("total_amount"), asc("icp")], by=["nazev_latky"]
        )
        .join(substance_totals, "nazev_latky")
        .select(
            "nazev_latky",
            "position",
            "icp",
            "total_amount",
            ratio("total_amount", "overall").alias("share"),
        )
    )


def emission_trend_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return yearly totals and year-over-year ratios for each substance and release type."""
    series_keys = ["nazev_typu_uniku", "nazev_latky"]
    yearly_totals = (
        with_amount(read_raw(spark, input_dir, "pollutant_releases"))
        .groupBy(*series_keys, "rok")
        .agg(
            F.sum("amount").alias("total_amount"),
            count_distinct("icp").alias("facilities"),
        )
    )
    previous_year_window = (
        Window.partitionBy(*series_keys).orderBy("rok").rangeBetween(-1, -1)
    )
    with_previous = yearly_totals.withColumn(
        "previous_amount", F.max("total_amount").over(previous_year_window)
    )
    return with_previous.withColumn("ratio", ratio("total_amount", "previous_amount"))


def emission_forecast(
    spark: SparkSession, input_dir: str, min_years: int = 5
) -> DataFrame:
    """Forecast next year's air emissions per facility and substance by log-linear regression on yearly totals."""
    series_keys = ["icp", "nazev_latky"]
    yearly_log_totals = (
        _read_air_releases(spark, input_dir)
        .dropna(subset=series_keys)
        .groupBy(*series_keys, "rok")
        .agg(log(F.sum(positive_amount())).alias("level"))
        .filter(col("level").isNotNull())
    )
    trends = yearly_log_totals.groupBy(*series_keys).agg(
        count("*").alias("years"),
        regr_slope("level", "rok").alias("slope"),
        avg("level").alias("mean_level"),
        avg("rok").alias("mean_year"),
        (F.max("rok") + 1).alias("forecast_year"),
    )
    log_forecast = col("mean_level") + col("slope") * (
        col("forecast_year") - col("mean_year")
    )
    return trends.filter(col("years") >= min_years).select(
        *series_keys,
        "years",
        exp("slope").alias("yearly_factor"),
        "forecast_year",
        exp(log_forecast).alias("forecast_amount"),
    )


def approx_release_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of air release amounts per substance using mergeable sketches."""
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _read_air_releases(spark, input_dir)
        .groupBy("nazev_latky")
        .agg(
            count("amount").alias("reports"),
            F.max("amount").alias("max_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .filter(col("reports") > 0)
    )


def _read_air_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    return air_releases(read_raw(spark, input_dir, "pollutant_releases"))
