"""Read the five input feeds from Parquet or CSV and validate them against their schemas."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType

from rampwatch.operators.features import Feeds
from rampwatch.operators.frames import with_columns
from rampwatch.schema import FEED_SCHEMAS, FLIGHT_TIMES, FORECAST
from rampwatch.session import run_concurrently, apply_partition_size_defaults
from rampwatch.sources import files
from rampwatch.sources.csv_records import read_csv_records


def cast_to_feed_schema(df: DataFrame, feed: str) -> DataFrame:
    """Cast columns to the feed's schema, matching by name. Values that cannot be cast become null.

    Extra columns pass through, and flight time columns are left unchanged to be parsed later.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    _require_columns(actual_types, feed)
    casts = {
        field.name: _safe_cast_expr(field.name, field.dataType)
        for field in FEED_SCHEMAS[feed]
        if actual_types.get(field.name, field.dataType) != field.dataType
        and field.name not in FLIGHT_TIMES
    }
    return with_columns(df, **casts) if casts else df


def _require_columns(columns: Collection[str], feed: str) -> None:
    missing = [
        name
        for name in FEED_SCHEMAS[feed].names
        if name not in columns and name != FORECAST
    ]
    if missing:
        raise ValueError(
            f"The {feed} feed lacks the needed column(s): {', '.join(missing)}."
        )


def _safe_cast_expr(column: str, data_type: DataType) -> str:
    cast_expr = f"try_cast({column} AS {data_type.simpleString()})"
    if not isinstance(data_type, IntegralType):
        return cast_expr
    # Spreadsheets and dataframe libraries write integers as 12.0 when the column has missing values.
    integer_part_expr = (
        rf"regexp_extract(CAST({column} AS STRING), r'\A(-?\d++)\.0*+\z', 1)"
    )
    return f"coalesce({cast_expr}, try_cast({integer_part_expr} AS {data_type.simpleString()}))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    df = spark.read.parquet(files.child(data_dir, f"{name}.parquet"))
    return cast_to_feed_schema(df, name) if name in FEED_SCHEMAS else df


def read_csv_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read ``<input_dir>/<feed>.csv``, a single file or a directory of files that each have a header.

    Schema inference is not used, so tags keep leading zeros and the country code NA is preserved.
    Quoted fields may contain line breaks, and a malformed record fails the job instead of being loaded.
    """
    records, common_columns = read_csv_records(
        spark, files.child(input_dir, f"{feed}.csv")
    )
    _require_columns(common_columns, feed)
    return cast_to_feed_schema(records, feed)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read all five feeds from the Parquet tables in ``data_dir``."""
    return _read_all_feeds(spark, partial(read_table, spark, data_dir))


def read_csv_feeds(spark: SparkSession, input_dir: str) -> Feeds:
    """Read all five feeds from the CSV files in ``input_dir``."""
    return _read_all_feeds(spark, partial(read_csv_feed, spark, input_dir))


def _read_all_feeds(
    spark: SparkSession, read_feed: Callable[[str], DataFrame]
) -> Feeds:
    apply_partition_size_defaults(spark)
    feed_names = (
        "flight_level",
        "pnr_flight_level",
        "pnr_remarks",
        "bag_level",
        "airports",
    )
    return Feeds(
        *run_concurrently(spark, *(partial(read_feed, name) for name in feed_names))
    )
