"""Jobs that build per-flight features from the feeds, from individual steps to the master table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rampwatch.functions.literals import array, quoted, text
from rampwatch.operators import bags, bookings, gaps, schedule, service_requests
from rampwatch.operators.features import (
    Rollups,
    add_index_percentile,
    build_labelled_flights,
    build_model_features_and_rollups,
    rank_with_pruned_columns,
)
from rampwatch.operators.flights import add_flight_features
from rampwatch.operators.frames import union_by_name, select_columns
from rampwatch.operators.rules import DEFAULT_RULES, DifficultyRules, add_rule_boost
from rampwatch.schema import (
    BOOST,
    BUFFER,
    DELAY,
    DEPARTURE,
    FLIGHT_KEY,
    FLIGHT_TIMES,
    INDEX,
    LABEL,
    POINTS,
)
from rampwatch.session import checkpoint
from rampwatch.sources import catalog
from rampwatch.sources.feeds import read_feeds, read_table
from rampwatch.sources.outputs import OutputFolder

MASTER_TABLE = "master_features"
BOOKING_TABLE = "booking_features"

# Service request types tracked by the medical desk.
MEDICAL_REQUESTS = (
    "Service Animal",
    "oxygen concentrator",
    "stretcher",
    "Airport Wheelchair",
)


def read_flights_with_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and add the row-level features derived from each flight record."""
    return add_flight_features(read_table(spark, data_dir, "flight_level"))


def read_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feeds and return flights with workload features and rule-based labels."""
    return build_labelled_flights(read_feeds(spark, data_dir))


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight record with parsed timestamps, delays, turn buffers and a flight identifier."""
    return read_flights_with_base_features(spark, data_dir).select(
        *FLIGHT_KEY,
        *FLIGHT_TIMES,
        DELAY,
        "arrival_delay_minutes",
        "positive_departure_delay",
        "positive_arrival_delay",
        BUFFER,
        "actual_vs_min_turn_buffer",
        "turn_shortfall_flag",
        "scheduled_ground_to_min_ratio",
        "actual_ground_to_scheduled_ratio",
        "flight_identifier",
    )


def departure_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar, daypart and cyclical features of each flight's scheduled departure time, in UTC."""
    return read_flights_with_base_features(spark, data_dir).select(
        *FLIGHT_KEY,
        "departure_hour_local",
        "departure_minute_local",
        "departure_minutes_from_midnight",
        "day_of_week",
        "is_weekend",
        "departure_daypart",
        "departure_daypart_code",
        "red_eye_flag",
        "day_of_week_sin",
        "day_of_week_cos",
        "departure_hour_sin",
        "departure_hour_cos",
    )


def _read_sorted_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.sort_by_departure(
        read_flights_with_base_features(spark, data_dir).select(*FLIGHT_KEY, DEPARTURE)
    )


def departure_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's departure wave and offset into it; delays accumulate across and within waves."""
    return schedule.add_waves(_read_sorted_schedule(spark, data_dir)).select(
        *FLIGHT_KEY,
        DEPARTURE,
        "minutes_since_first_departure",
        "is_first_departure_of_day",
        "departure_wave_quantile",
        "departure_wave_bucket",
        "departure_wave_bucket_code",
        "minutes_since_bank_start",
    )


def station_departure_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departures within each station and day, and flag the first and last."""
    return schedule.add_station_order(_read_sorted_schedule(spark, data_dir)).select(
        *FLIGHT_KEY,
        DEPARTURE,
        "station_departure_rank",
        "station_departure_rank_pct",
        "is_station_first_departure",
        "is_station_last_departure",
    )


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per booking and flight, so that resent and amended rows count once."""
    return bookings.collapse_bookings(read_table(spark, data_dir, "pnr_flight_level"))


def booking_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-flight booking aggregates: passengers, families, basic economy and late bookings."""
    summary = bookings.summarise_bookings(
        read_table(spark, data_dir, "pnr_flight_level")
    )
    return OutputFolder.at(spark, output_dir).write_table(BOOKING_TABLE, summary)


def link_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the service requests and join each one to every matching flight."""
    requests = service_requests.clean_remarks(
        read_table(spark, data_dir, "pnr_remarks")
    )
    return service_requests.join_to_flights(
        requests, read_table(spark, data_dir, "pnr_flight_level")
    )


def _read_request_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    remark_counts = service_requests.count_remarks(
        read_table(spark, data_dir, "pnr_remarks")
    )
    joined = service_requests.join_to_flights(
        remark_counts, read_table(spark, data_dir, "pnr_flight_level")
    )
    return service_requests.count_request_types(joined)


def service_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-flight service request counts: total, wheelchair and unaccompanied minor."""
    return service_requests.summarise_requests(
        _read_request_type_counts(spark, data_dir)
    )


def service_request_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per flight and type in long format, so rare and free-text types need no dedicated column."""
    return _read_request_type_counts(spark, data_dir).filter("ssr_type IS NOT NULL")


def bag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-flight bag counts and transfer ratios."""
    return bags.summarise_bags(read_table(spark, data_dir, "bag_level"))


def flight_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workload ratios per seat, passenger and booking, which are comparable across aircraft sizes."""
    return read_labelled_flights(spark, data_dir).select(
        *FLIGHT_KEY,
        "load_factor",
        "bags_per_pax",
        "transfer_bags_per_pax",
        "hot_transfer_bags_per_pax",
        "ssr_per_pnr",
        "child_ratio",
        "stroller_ratio",
        "pnr_pressure_index",
    )


def fleet_route_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft, carrier and route features that indicate a higher departure workload."""
    return read_labelled_flights(spark, data_dir).select(
        *FLIGHT_KEY,
        "arrival_country_code",
        "carrier_mainline_flag",
        "carrier_express_flag",
        "is_wide_body",
        "is_international",
        "international_service_intensity",
        "wide_body_load_factor",
        "transfer_pressure_flag",
    )


def difficulty_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's manually weighted difficulty index (0 to 1) and its percentile rank within the day."""
    return add_index_percentile(
        checkpoint(read_labelled_flights(spark, data_dir).select(*FLIGHT_KEY, INDEX))
    )


def difficulty_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's difficulty points, acute trigger flags and the resulting training label."""
    return read_labelled_flights(spark, data_dir).select(
        *FLIGHT_KEY, POINTS, "acute_turn", "acute_service", LABEL
    )


def trigger_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's triggered rules as text for gate briefings, with its delay risk and severity."""
    return read_labelled_flights(spark, data_dir).select(
        *FLIGHT_KEY,
        "delay_risk_secondary_flag",
        "difficulty_trigger_reason",
        "delay_severity",
    )


def rule_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's score boost, based on its proximity to the rule thresholds."""
    return add_rule_boost(read_labelled_flights(spark, data_dir)).select(
        *FLIGHT_KEY, BOOST, "rule_based_flag"
    )


def write_features(
    master_features: DataFrame, rollups: Rollups, outputs: OutputFolder
) -> DataFrame:
    """Write the booking summary, and write and return the master feature table."""
    outputs.write_table(BOOKING_TABLE, rollups.bookings)
    return outputs.write_table(MASTER_TABLE, master_features)


def build_flight_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master feature table and the booking summary; return the master table's main columns."""
    features, rollups = build_model_features_and_rollups(read_feeds(spark, data_dir))
    return write_features(
        add_index_percentile(features), rollups, OutputFolder.at(spark, output_dir)
    ).select(
        *FLIGHT_KEY,
        DEPARTURE,
        "flight_identifier",
        "arrival_country_code",
        DELAY,
        BUFFER,
        "departure_daypart",
        "minutes_since_first_departure",
        "total_pax",
        "total_pnr",
        "total_ssr_requests",
        "ssr_airport_wheelchair",
        "total_bags",
        "all_transfer_bags",
        "avg_pnr_size",
        "share_short_lead_pnr",
        "transfer_ratio",
        "hot_transfer_ratio",
        "load_factor",
        "ssr_per_pnr",
        "pnr_pressure_index",
        "is_international",
        "is_wide_body",
        INDEX,
        POINTS,
        LABEL,
        "difficulty_trigger_reason",
        "delay_severity",
    )


def extend_request_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request_types: Sequence[str] = MEDICAL_REQUESTS,
) -> DataFrame:
    """Write the master feature table with a column for each additional request type; return its request counts."""
    count_exprs = service_requests.request_total_exprs(request_types)
    features, _ = build_model_features_and_rollups(
        read_feeds(spark, data_dir), request_types=request_types
    )
    master = OutputFolder.at(spark, output_dir).write_table(
        MASTER_TABLE, rank_with_pruned_columns(features, add_index_percentile)
    )
    return select_columns(master, *FLIGHT_KEY, *count_exprs, LABEL)


def fill_missing_feeds(
    spark: SparkSession, data_dir: str, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Impute ratios from route history for flights with no bag or booking records; return labels before and after."""
    inputs = (
        BUFFER,
        "transfer_ratio",
        "ssr_per_pnr",
        "pnr_pressure_index",
        "is_international",
        "is_wide_body",
        LABEL,
    )
    flights = build_labelled_flights(read_feeds(spark, data_dir), rules=rules)
    imputed = gaps.impute_from_route_history(
        checkpoint(flights.select(*FLIGHT_KEY, *gaps.HISTORY_COUNTS, *inputs)), rules
    )
    return imputed.select(
        *FLIGHT_KEY,
        "bags_filled",
        "transfer_ratio",
        "requests_filled",
        "ssr_per_pnr",
        POINTS,
        LABEL,
        "label_before",
    )


def publish_tables(
    flights: DataFrame, rollups: Rollups, outputs: OutputFolder
) -> dict[str, DataFrame]:
    """Create or replace the three tables that SQL scripts query, and return them by name."""
    tables = {
        "flight_features": flights,
        "pnr_features": rollups.bookings,
        "bag_features": rollups.bags,
    }
    return {
        name: catalog.publish_table(outputs, name, df) for name, df in tables.items()
    }


def run_sql_scripts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql_dir: str | None = None,
) -> DataFrame:
    """Run a directory of SQL scripts on the feature tables, without training; return result rows as string arrays.

    Without ``sql_dir``, three bundled scripts list the passengers and stations of the difficult flights.
    """
    scripts = catalog.read_scripts(spark, sql_dir, "sql/hard_flights")
    outputs = OutputFolder.at(spark, output_dir)
    features, rollups = build_model_features_and_rollups(read_feeds(spark, data_dir))
    publish_tables(add_index_percentile(features), rollups, outputs)
    results = (
        select_columns(
            df,
            name=text(stem),
            cells=array(f"CAST({quoted(name)} AS STRING)" for name in df.columns),
        )
        for stem, df in catalog.run_scripts(scripts, outputs).items()
    )
    return union_by_name(
        [select_columns(spark.range(0), name="''", cells="array('')"), *results]
    )
