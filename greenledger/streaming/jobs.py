"""Streaming job entry points.

Each job processes all available data, stops, and returns its output table. Rerunning it with the same
`output_dir` resumes from the checkpoint, whether the previous run completed or was interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    format_string,
    month,
    size,
    trunc,
    when,
    year,
)

from greenledger.functions.dates import utc_day
from greenledger.functions.text import is_missing
from greenledger.operators.cleaning import normalize_text
from greenledger.operators.joins import find_new_rows
from greenledger.plans.emissions.tables import (
    FILING_ORDER,
    REPORT_KEY,
    SERIES,
    latest_reports,
    with_amount,
)
from greenledger.plans.pressure.tables import SITE_KEY, pressure_index
from greenledger.plans.threats.tables import (
    clean_impacts,
    code_list,
    mark_listed,
    rejected_impacts,
    site_attributes,
)
from greenledger.plans.threats.taxonomy import is_rated_threat_inside
from greenledger.plans.trees.pages import FETCH_ORDER, latest_details, species_rows
from greenledger.session import run_concurrently
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize
from greenledger.streaming.feeds import StreamSource
from greenledger.streaming.sinks import AppendTable, MergeTable


def impact_clean_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean threat records as they arrive, appending valid ones to a table and quarantining the rest."""
    source = StreamSource(
        spark, input_dir, "site_impacts", output_dir, "impact_clean_stream"
    )
    codes_df = code_list(read_raw(spark, input_dir, "impact_codes"))
    sites_df = materialize(
        site_attributes(read_raw(spark, input_dir, "protected_sites"))
    )
    table = AppendTable(
        source.folder / "table",
        clean_impacts(source.empty_batch, codes_df, sites_df).schema,
    )
    quarantine = AppendTable(
        source.folder / "quarantine",
        rejected_impacts(source.empty_batch, codes_df).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.append(clean_impacts(batch_df, codes_df, sites_df), batch_id),
            lambda: quarantine.append(rejected_impacts(batch_df, codes_df), batch_id),
        )

    source.drain(source.rows, process_batch)
    return table.read()


def site_threat_counts_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running record counts and a distinct threat count for each site.

    Per-site state is two counters and a set of listed codes, so it is bounded by the size of the code list.
    """
    source = StreamSource(
        spark, input_dir, "site_impacts", output_dir, "site_threat_counts_stream"
    )
    threat_code = when(col("listed") & is_rated_threat_inside(), col("impactcode"))
    counts_df = (
        mark_listed(
            normalize_text(source.rows),
            code_list(read_raw(spark, input_dir, "impact_codes")),
        )
        .groupBy("sitecode")
        .agg(
            count("*").alias("records"),
            count_if("listed").alias("valid_records"),
            size(collect_set(threat_code)).cast("long").alias("threat_codes"),
        )
    )
    return _upsert_aggregates(source, counts_df, ["sitecode"])


def release_monthly_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running report counts and total amounts by filing month (UTC) and release type.

    No watermark is set: late-arriving reports always count, and the state is only three numbers per group.
    """
    source = StreamSource(
        spark, input_dir, "pollutant_releases", output_dir, "release_monthly_stream"
    )
    filed_on = utc_day("reported_at")
    monthly_df = (
        with_amount(source.rows)
        .groupBy(trunc(filed_on, "month").alias("filing_month"), "nazev_typu_uniku")
        .agg(
            count("*").alias("reports"),
            count_if(col("rok") < year(filed_on) - 1).alias("back_reports"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn(
            "filing_month",
            format_string("%04d-%02d", year("filing_month"), month("filing_month")),
        )
    )
    return _upsert_aggregates(source, monthly_df, ["filing_month", "nazev_typu_uniku"])


def pressure_index_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the pressure index of habitat sites and bird areas as overlay exports arrive."""
    source = StreamSource(
        spark, input_dir, "site_overlays", output_dir, "pressure_index_stream"
    )
    return _upsert_aggregates(
        source, pressure_index(source.rows).drop("large_share"), list(SITE_KEY)
    )


def release_dedup_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate release reports and append them to a table.

    Duplicates can arrive years later, so batches are checked against the target table instead of a copy in
    streaming state. Duplicates share a filing timestamp, so a batch reads only its own filing-month partitions.
    """
    source = StreamSource(
        spark, input_dir, "pollutant_releases", output_dir, "release_dedup_stream"
    )
    filed_on = utc_day("reported_at")
    sink = AppendTable(
        source.folder / "table",
        source.rows.schema,
        partition=year(filed_on) * 100 + month(filed_on),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = sink.read(
            sink.parts(sink.partitions_of(batch_df), before=batch_id)
        )
        sink.append(find_new_rows(batch_df, existing_df), batch_id)

    source.drain(source.rows, process_batch)
    return sink.read()


def release_latest_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reports and corrections, keeping the latest amount per facility, release type, substance and year.

    The latest filing is kept regardless of arrival order. Reports with an incomplete key are quarantined.
    A batch reads and rewrites at most the partitions for the years it contains.
    """
    source = StreamSource(
        spark, input_dir, "pollutant_releases", output_dir, "release_latest_upsert"
    )
    schema = latest_reports(source.empty_batch).schema
    table = MergeTable(
        source.folder / "table", schema, REPORT_KEY, FILING_ORDER, partition=col("rok")
    )
    quarantine = AppendTable(source.folder / "quarantine", source.rows.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.merge(latest_reports(batch_df), batch_id),
            lambda: quarantine.append(batch_df.filter(is_missing(SERIES)), batch_id),
        )

    source.drain(source.rows, process_batch)
    return table.read()


def taxa_refresh_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the species table as detail pages are refetched.

    Each object's species are stored with the page's fetch timestamp. A page without species therefore
    leaves a tombstone row, which prevents an older, late-arriving page from restoring removed species.
    """
    source = StreamSource(
        spark, input_dir, "tree_pages", output_dir, "taxa_refresh_stream"
    )
    table = MergeTable(
        source.folder / "table",
        latest_details(source.empty_batch).schema,
        ["id"],
        FETCH_ORDER,
    )
    source.drain(
        source.rows,
        lambda batch_df, batch_id: table.merge(latest_details(batch_df), batch_id),
    )
    return species_rows(table.read())


def _upsert_aggregates(
    source: StreamSource, aggregated_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert each micro-batch's updated groups into the target table and return that table."""
    table = MergeTable(source.folder / "table", aggregated_df.schema, keys)
    source.drain(aggregated_df, table.merge)
    return table.read()
