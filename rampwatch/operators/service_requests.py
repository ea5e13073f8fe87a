"""Join special service requests (SSRs) to flights through their bookings.

A remark has a record locator and flight number but no date, so it matches every flight in that
booking with that flight number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rampwatch.functions.literals import text
from rampwatch.functions.logic import is_true
from rampwatch.functions.statistics import sum_if
from rampwatch.functions.strings import WHITE_SPACE, strip
from rampwatch.operators.bookings import BOOKING_KEY, BOOKING_PARTIAL_AGGREGATES
from rampwatch.operators.frames import (
    with_columns,
    null_safe_join,
    add_bloom_filter_flag,
    select_columns,
    aggregate_by,
)
from rampwatch.schema import DAY, FLIGHT_KEY

REMARK_KEY = ("record_locator", "flight_number")

# Request types that get a dedicated column.
REQUEST_TYPES = (
    "airport wheelchair",
    "manual wheelchair",
    "electric wheelchair",
    "unaccompanied minor",
)

# Aggregate expressions for booking and request counts per flight and request type.
TYPE_COUNT_AGGREGATES = {
    "bookings": "count(record_locator)",
    "requests": sum_if("record_locator IS NOT NULL", "remarks"),
}


def clean_remarks(remarks: DataFrame) -> DataFrame:
    """Normalize each request to a trimmed, lowercase ``ssr_type``."""
    return select_columns(
        remarks, *REMARK_KEY, ssr_type=f"lower({strip('special_service_request')})"
    )


def count_remarks(remarks: DataFrame) -> DataFrame:
    """Aggregate duplicate remarks into counts, so each distinct remark is joined only once."""
    return aggregate_by(
        clean_remarks(remarks), [*REMARK_KEY, "ssr_type"], remarks="count(*)"
    )


def get_flight_booking_pairs(booking_rows: DataFrame) -> DataFrame:
    """Return the distinct flight and booking pairs with a non-null day."""
    return booking_rows.filter(f"{DAY} IS NOT NULL").select(*BOOKING_KEY).distinct()


def join_to_flights(requests: DataFrame, booking_rows: DataFrame) -> DataFrame:
    """Join cleaned or aggregated remarks to flights, returning one row per match.

    Few bookings have a remark. A Bloom filter drops nearly all others before the first shuffle, even
    when the remarks are too large to broadcast.
    """
    candidates = add_bloom_filter_flag(
        booking_rows, requests, REMARK_KEY, "_may_request"
    ).filter("_may_request")
    return null_safe_join(get_flight_booking_pairs(candidates), requests, REMARK_KEY)


def preaggregate_bookings(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Compute subtotals per booking that may have a remark, combining the rest into one ``is_pool`` row per flight.

    This keeps most bookings out of the shuffle for the remarks join.
    """
    flagged = add_bloom_filter_flag(bookings, remarks, REMARK_KEY, "_may_request")
    keyed = with_columns(
        flagged,
        is_pool="NOT _may_request",
        _locator="IF(_may_request, record_locator, NULL)",
    )
    subtotals = aggregate_by(
        keyed, [*FLIGHT_KEY, "is_pool", "_locator"], **BOOKING_PARTIAL_AGGREGATES
    )
    return subtotals.withColumnRenamed("_locator", "record_locator")


def expand_bookings_with_requests(
    bookings: DataFrame, remarks: DataFrame, unless: str = "false"
) -> DataFrame:
    """Return each aggregated booking row, plus one ``is_request`` row per requested type.

    A single join feeds both the booking and request totals, so the bookings are read once.
    Rows that satisfy the ``unless`` predicate match no requests, regardless of their record locator.
    """
    type_key = [*REMARK_KEY, "ssr_type"]
    aggregate_exprs = (
        "grouping(ssr_type) = 0 AS is_request",
        "IF(grouping(ssr_type) = 0, count(*), NULL) AS remarks",
    )
    remark_counts = (
        clean_remarks(remarks)
        .groupingSets([type_key, REMARK_KEY], *type_key)
        .agg(*map(expr, aggregate_exprs))
    )
    join_inputs = with_columns(bookings, _exempt=unless), with_columns(
        remark_counts, _exempt="false"
    )
    joined = with_columns(
        null_safe_join(*join_inputs, [*REMARK_KEY, "_exempt"], "left").drop("_exempt"),
        is_request=is_true("is_request"),
    )
    return joined.filter(f"NOT is_request OR {DAY} IS NOT NULL")


def count_request_types(flight_remark_counts: DataFrame) -> DataFrame:
    """Count bookings and requests per flight and type. Expects one row per flight, booking and type."""
    return aggregate_by(
        flight_remark_counts, [*FLIGHT_KEY, "ssr_type"], **TYPE_COUNT_AGGREGATES
    )


def request_total_exprs(extra_types: Sequence[str] = ()) -> dict[str, str]:
    """Build aggregates over a flight's type counts: total requests, distinct types and ``ssr_<type>`` booking counts.

    ``REQUEST_TYPES`` always get a column. ``extra_types`` are normalized like the remarks and
    deduplicated. Unlisted free-text types never become columns.
    """
    type_by_column: dict[str, str] = {}
    for name in (
        *REQUEST_TYPES,
        *(extra_type.strip(WHITE_SPACE).lower() for extra_type in extra_types),
    ):
        column = f"ssr_{name.replace(' ', '_')}"
        if type_by_column.setdefault(column, name) != name or column in (
            "ssr_per_pnr",
            "ssr_type",
        ):
            raise ValueError(
                f"The request type {name!r} cannot have the column {column}, which is taken."
            )
    per_type_exprs = {
        column: sum_if(f"ssr_type = {text(name)}", "bookings")
        for column, name in type_by_column.items()
    }
    return {
        "total_ssr_requests": "sum(requests)",
        "unique_ssr_types": "count(ssr_type)",
        **per_type_exprs,
    }


def summarise_requests(
    type_counts: DataFrame, extra_types: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`request_total_exprs` aggregates for each flight that has a request."""
    return aggregate_by(type_counts, FLIGHT_KEY, **request_total_exprs(extra_types))
