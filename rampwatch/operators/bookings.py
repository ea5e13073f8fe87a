"""Deduplicate resent and amended booking rows, then aggregate them into one summary row per flight.

Both steps are plain aggregations. Duplicates are combined map-side before the first shuffle, whose
key includes the record locator, so even a heavily skewed flight is distributed across the cluster.
:func:`roll_up_by_flight` runs such steps with a single shuffle instead, at the cost of a counting pass.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rampwatch.functions.logic import is_true
from rampwatch.functions.numeric import safe_divide
from rampwatch.functions.statistics import bool_or
from rampwatch.operators.frames import (
    with_columns,
    select_columns,
    roll_up_by,
    aggregate_by,
)
from rampwatch.schema import DAY, FLIGHT_KEY

BOOKING_KEY = (*FLIGHT_KEY, "record_locator")
LEAD_TIME_COL = "booking_lead_time_days"
SHORT_LEAD_DAYS = 3
ULTRA_SHORT_LEAD_DAYS = 1

# The non-key attributes of a booking row.
_NUMERIC_EXPRS = {
    "total_pax": "total_pax",
    "lap_child_count": "lap_child_count",
    LEAD_TIME_COL: f"datediff({DAY}, pnr_creation_date)",
}
_FLAG_CONDITIONS = {
    "has_child": "is_child IN ('Y', 'y')",
    "has_stroller": "is_stroller_user IN ('Y', 'y')",
    "has_basic_economy": "basic_economy_ind = 1",
}

# Packed column layout: (shift, mask) for the low bits of each numeric field, and the offset of the first flag.
_BIT_FIELDS = {
    "lap_child_count": (40, 255),
    "total_pax": (51, 31),
    LEAD_TIME_COL: (56, 255),
}
_FIRST_FLAG_BIT = 48

# Aggregates that merge all versions of a booking on one flight.
DEDUP_AGGREGATES = {
    **{name: f"max({expr})" for name, expr in _NUMERIC_EXPRS.items()},
    **{name: bool_or(condition) for name, condition in _FLAG_CONDITIONS.items()},
}

_ADDITIVE_AGGREGATES = {
    "total_pax": "coalesce(sum(total_pax), 0)",
    "total_pnr": "count(record_locator)",
    "pnrs_with_children": "count_if(has_child)",
    "pnrs_with_strollers": "count_if(has_stroller)",
    "pnrs_basic_economy": "count_if(has_basic_economy)",
    "lap_child_count": "coalesce(sum(lap_child_count), 0)",
    "pnr_short_lead_count": "count_if(late_booking_flag)",
    "pnr_ultra_short_lead_count": "count_if(ultra_late_booking_flag)",
}
_MEAN_LEAD_TIME_COL = "avg_booking_lead_time_days"

# Per-flight aggregates over deduplicated bookings.
BOOKING_AGGREGATES = {
    **_ADDITIVE_AGGREGATES,
    _MEAN_LEAD_TIME_COL: f"avg({LEAD_TIME_COL})",
}

# Two-stage equivalent: partial aggregates over subsets of the bookings, then final aggregates over the partials.
BOOKING_PARTIAL_AGGREGATES = {
    **_ADDITIVE_AGGREGATES,
    "lead_days": f"sum({LEAD_TIME_COL})",
    "lead_times": f"count({LEAD_TIME_COL})",
}
BOOKING_FINAL_AGGREGATES = {
    **{name: f"sum({name})" for name in _ADDITIVE_AGGREGATES},
    _MEAN_LEAD_TIME_COL: "try_divide(sum(lead_days), sum(lead_times))",
}

# SQL expressions derived from the per-flight totals.
BOOKING_SHARES = {
    "avg_pnr_size": safe_divide("total_pax", "total_pnr"),
    "share_pnr_with_children": safe_divide("pnrs_with_children", "total_pnr", 0),
    "share_pnr_with_strollers": safe_divide("pnrs_with_strollers", "total_pnr", 0),
    "share_basic_economy_pnr": safe_divide("pnrs_basic_economy", "total_pnr", 0),
    "share_short_lead_pnr": safe_divide("pnr_short_lead_count", "total_pnr", 0),
    "share_ultra_short_lead_pnr": safe_divide(
        "pnr_ultra_short_lead_count", "total_pnr", 0
    ),
}


def deduplicate_bookings(booking_rows: DataFrame) -> DataFrame:
    """Return one row per booking and flight, resolving conflicts with the maximum of each column."""
    return aggregate_by(booking_rows, BOOKING_KEY, **DEDUP_AGGREGATES)


def collapse_bookings(booking_rows: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_bookings` and add the late-booking flags."""
    return _flag_late_bookings(deduplicate_bookings(booking_rows))


def _flag_late_bookings(deduplicated_df: DataFrame) -> DataFrame:
    return with_columns(
        deduplicated_df,
        late_booking_flag=is_true(f"{LEAD_TIME_COL} < {SHORT_LEAD_DAYS}"),
        ultra_late_booking_flag=is_true(f"{LEAD_TIME_COL} < {ULTRA_SHORT_LEAD_DAYS}"),
    )


def roll_up_by_flight(
    booking_rows: DataFrame, roll_up: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``roll_up``, which deduplicates and then aggregates within flights, with one shuffle of packed rows."""
    return roll_up_by(
        _pack_bookings(booking_rows),
        FLIGHT_KEY,
        lambda packed_df: roll_up(_unpack_bookings(packed_df)),
    )


def _pack_bookings(booking_rows: DataFrame) -> DataFrame:
    """Bit-pack the flags and each numeric field's low bits into one column to improve shuffle compression.

    The remaining high bits rarely vary. The packed bits end the last numeric column and the locator is the
    first string column, so they are adjacent when serialized and a flight's rows differ in one short byte range.
    """
    bit_exprs = [
        f"IF({condition}, {1 << bit_index}L, 0L)"
        for bit_index, condition in enumerate(
            _FLAG_CONDITIONS.values(), _FIRST_FLAG_BIT
        )
    ]
    high_bit_exprs = {}
    for name, (shift, mask) in _BIT_FIELDS.items():
        bit_exprs.append(
            f"shiftleft(coalesce({_NUMERIC_EXPRS[name]} & {mask}, 0L), {shift})"
        )
        high_bit_exprs[name] = f"{_NUMERIC_EXPRS[name]} & ~{mask}"
    return select_columns(
        booking_rows,
        "record_locator",
        *FLIGHT_KEY,
        **high_bit_exprs,
        _low=" | ".join(bit_exprs),
    )


def _unpack_bookings(packed_df: DataFrame) -> DataFrame:
    flag_exprs = {
        name: f"getbit(_low, {bit_index})"
        for bit_index, name in enumerate(_FLAG_CONDITIONS, _FIRST_FLAG_BIT)
    }
    numeric_exprs = {
        name: f"{name} | int(shiftright(_low, {shift}) & {mask})"
        for name, (shift, mask) in _BIT_FIELDS.items()
    }
    return select_columns(
        with_columns(packed_df, **flag_exprs, **numeric_exprs),
        *BOOKING_KEY,
        "total_pax",
        "lap_child_count",
        pnr_creation_date=f"date_sub({DAY}, {LEAD_TIME_COL})",
        is_child="IF(has_child = 1, 'Y', 'N')",
        is_stroller_user="IF(has_stroller = 1, 'Y', 'N')",
        basic_economy_ind="int(has_basic_economy)",
    )


def summarise_bookings(booking_rows: DataFrame) -> DataFrame:
    """Compute per-flight passenger totals, plus counts and shares of family, basic economy and late bookings.

    Rows with a null locator are grouped as one booking that contributes to every total except ``total_pnr``.
    """
    return roll_up_bookings(deduplicate_bookings(booking_rows))


def roll_up_bookings(deduplicated_df: DataFrame) -> DataFrame:
    """Aggregate :func:`deduplicate_bookings` output into the summary described in :func:`summarise_bookings`."""
    return add_booking_shares(
        aggregate_by(
            _flag_late_bookings(deduplicated_df), FLIGHT_KEY, **BOOKING_AGGREGATES
        )
    )


def add_booking_shares(counts: DataFrame) -> DataFrame:
    """Add the average booking size and booking shares, derived from each flight's :data:`BOOKING_AGGREGATES`."""
    return with_columns(counts, **BOOKING_SHARES)
