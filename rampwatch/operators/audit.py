"""Cross-feed coverage checks. Missing rows silently default to zero loads, so gaps must be reported."""

from pyspark.sql import DataFrame

from rampwatch.functions.statistics import sum_if
from rampwatch.operators.frames import (
    union_by_name,
    null_safe_join,
    select_columns,
    aggregate_by,
)
from rampwatch.schema import DAY, DESTINATION, FLIGHT_KEY, GROUND_TIME


def feed_coverage(
    flights: DataFrame,
    booking_rows: DataFrame,
    bag_rows: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Count flights with missing inputs, duplicate flight keys, and orphaned booking and bag rows per day."""
    missing_turn_times_expr = (
        f"count_if({GROUND_TIME} IS NULL OR minimum_turn_minutes IS NULL)"
    )
    feed_counts = union_by_name(
        [
            aggregate_by(
                flights, FLIGHT_KEY, flights="count(*)", untimed=missing_turn_times_expr
            ),
            aggregate_by(booking_rows, FLIGHT_KEY, bookings="count(*)"),
            aggregate_by(bag_rows, FLIGHT_KEY, bags="count(*)"),
        ]
    )
    count_cols = ("flights", "untimed", "bookings", "bags")
    counts_by_key = aggregate_by(
        feed_counts, FLIGHT_KEY, **{name: f"sum({name})" for name in count_cols}
    )
    known_airports = select_columns(
        airports, **{DESTINATION: "airport_iata_code"}, listed="true"
    ).distinct()
    return aggregate_by(
        null_safe_join(counts_by_key, known_airports, [DESTINATION], "left"),
        [DAY],
        flight_rows="coalesce(sum(flights), 0)",
        repeated_keys="count_if(flights > 1)",
        flights_without_bookings=sum_if("bookings IS NULL", "flights"),
        flights_without_bags=sum_if("bags IS NULL", "flights"),
        flights_without_turn_times="coalesce(sum(untimed), 0)",
        flights_without_airport=sum_if("listed IS NULL", "flights"),
        orphan_booking_rows=sum_if("flights IS NULL", "bookings"),
        orphan_bag_rows=sum_if("flights IS NULL", "bags"),
    )
