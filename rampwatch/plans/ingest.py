"""Jobs that load raw CSV lines into the feed tables and validate the feeds before scoring."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rampwatch.operators.audit import feed_coverage
from rampwatch.operators.flights import parse_times
from rampwatch.operators.frames import select_columns
from rampwatch.schema import FEED_SCHEMAS, FORECAST
from rampwatch.session import run_concurrently
from rampwatch.sources import extracts
from rampwatch.sources.feeds import read_csv_feed, read_table
from rampwatch.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


def _read_validated_lines(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    lines = extracts.filter_feed_lines(
        read_table(spark, data_dir, "extract_lines"), *feeds
    )
    return extracts.validate_lines(lines, extracts.parse_file_headers(lines))


def rejected_extract_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines, with rejection reasons that the data provider can act on."""
    rejected = extracts.get_rejected_lines(_read_validated_lines(spark, data_dir))
    return OutputFolder.at(spark, output_dir).write_table(
        extracts.QUARANTINE_TABLE, rejected
    )


def load_raw_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five typed feed tables and return a data quality profile of each column.

    The output directory can then be used as the ``data_dir`` of every other job.
    """
    validated = _read_validated_lines(spark, data_dir)
    outputs = OutputFolder.at(spark, output_dir)
    writes = (
        partial(outputs.write_table, feed, extracts.build_feed_table(validated, feed))
        for feed in FEED_SCHEMAS
    )
    run_concurrently(spark, *writes)
    return extracts.profile_columns(validated)


def load_flight_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flight CSV files of any column layout into typed records with source file name and line number."""
    feed = "flight_level"
    flights = parse_times(
        extracts.parse_records(_read_validated_lines(spark, data_dir, feed), feed)
    )
    has_forecast = extracts.has_column_expr(feed, FORECAST)
    return select_columns(
        flights,
        "file_name",
        "line_no",
        *FEED_SCHEMAS[feed].names,
        has_forecast_column=has_forecast
    )


def load_csv_feed(
    spark: SparkSession, input_dir: str, feed: str, output_dir: str | None = None
) -> DataFrame:
    """Load one feed's CSV files into its typed table, one row per input record, and return the table."""
    parsed = read_csv_feed(spark, input_dir, feed)
    records = parsed.select(
        *(name for name in FEED_SCHEMAS[feed].names if name in parsed.columns)
    )
    # count() forces validation of every record, so malformed input fails before the existing table is overwritten.
    log.info("Loading %d records of %s", records.count(), feed)
    return OutputFolder.at(spark, output_dir).write_table(feed, records)


def feed_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed completeness metrics, used to assess whether each day's scores are reliable."""
    tables = ("flight_level", "pnr_flight_level", "bag_level", "airports")
    return feed_coverage(*(read_table(spark, data_dir, name) for name in tables))
