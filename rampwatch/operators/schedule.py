"""Features for a departure's position in the daily schedule: waves, banks and station order.

A station's order is the day's order restricted to that station, so all features share a single sort.
"""

from pyspark.sql import DataFrame

from rampwatch.functions.literals import array, text
from rampwatch.functions.logic import case_when, is_true
from rampwatch.functions.times import minute_of_day
from rampwatch.operators.frames import (
    broadcast_if_small,
    with_columns,
    null_safe_join,
    aggregate_by,
)
from rampwatch.operators.ordering import (
    SEQUENCE_ID,
    PARTITION_ID,
    ascending_nulls_last,
    add_group_row_numbers,
    add_running_totals,
    sort_into_partitions_with_ties,
)
from rampwatch.schema import DAY, DEPARTURE, DESTINATION, GROUND_TIME, ORIGIN

# Terciles of a day's departures. A wave's code is its index in this tuple.
WAVES = ("early", "mid", "late")

# Break ties between duplicate flights on schedule columns first, so actual outcomes cannot reorder them.
_SCHEDULE_COLUMNS = (
    GROUND_TIME,
    "minimum_turn_minutes",
    "total_seats",
    "carrier",
    "fleet_type",
)

_TIMED_DAY = "_timed_day"
_MINUTE = minute_of_day(DEPARTURE)
_WAVE = "departure_wave_bucket_code"


def sort_by_departure(flights: DataFrame) -> DataFrame:
    """Range-partition and sort by parsed departure time. Rows with a null day or time sort last and are not ranked."""
    keyed = with_columns(
        flights, **{_TIMED_DAY: f"IF({DEPARTURE} IS NULL, NULL, {DAY})"}
    )
    schedule_cols = [name for name in _SCHEDULE_COLUMNS if name in flights.columns]
    sort_keys = ascending_nulls_last(
        _TIMED_DAY,
        DEPARTURE,
        ORIGIN,
        "flight_number",
        "company_id",
        DESTINATION,
        *schedule_cols,
    )
    return sort_into_partitions_with_ties(keyed, sort_keys)


def add_waves(ordered: DataFrame) -> DataFrame:
    """Add each flight's departure wave and the minutes since the first departure of its day and wave."""
    numbered = add_group_row_numbers(ordered, _TIMED_DAY, "_place", "_places")
    is_time_missing = f"{_TIMED_DAY} IS NULL"
    wave_code = case_when(
        [
            (is_time_missing, "1"),
            ("3 * _place <= _places", "0"),
            ("3 * _place <= 2 * _places", "1"),
        ],
        "2",
    )
    with_waves = with_columns(
        numbered,
        departure_wave_quantile=f"IF({is_time_missing}, NULL, _place / _places)",
        **{_WAVE: wave_code},
    )

    start_times = with_columns(
        aggregate_by(
            with_waves.filter(f"NOT ({is_time_missing})"),
            [_TIMED_DAY, _WAVE],
            _wave_start=f"min({_MINUTE})",
        ),
        _day_start=f"min(_wave_start) OVER (PARTITION BY {_TIMED_DAY})",
    )
    return with_columns(
        null_safe_join(
            with_waves, broadcast_if_small(start_times), [_TIMED_DAY, _WAVE], "left"
        ),
        departure_wave_bucket=f"{array(map(text, WAVES))}[{_WAVE}]",
        minutes_since_first_departure=f"coalesce({_MINUTE} - _day_start, 0)",
        is_first_departure_of_day=is_true(f"{_MINUTE} = _day_start"),
        minutes_since_bank_start=f"coalesce({_MINUTE} - _wave_start, 0)",
    ).drop("_place", "_places", "_wave_start", "_day_start")


def add_station_order(ordered: DataFrame) -> DataFrame:
    """Add each flight's departure rank within its station and day. Unranked rows get a percentile of 0.5."""
    flagged = with_columns(
        ordered, _ranked=f"IF({_TIMED_DAY} IS NULL OR {ORIGIN} IS NULL, 0, 1)"
    )
    rank = "nullif(_ranked_through, 0)"
    return with_columns(
        add_running_totals(flagged, [_TIMED_DAY, ORIGIN], ["_ranked"]),
        station_departure_rank=rank,
        station_departure_rank_pct="IF(_ranked = 1, _ranked_through / _ranked_total, 0.5D)",
        is_station_first_departure=is_true(f"{rank} = 1"),
        is_station_last_departure=is_true(f"{rank} = _ranked_total"),
    ).drop("_ranked", "_ranked_through", "_ranked_total")


def add_schedule_positions(flights: DataFrame) -> DataFrame:
    """Add wave and station order features to flights with parsed times. The input must contain complete days."""
    with_positions = (
        sort_by_departure(flights).transform(add_waves).transform(add_station_order)
    )
    return with_positions.drop(_TIMED_DAY, PARTITION_ID, SEQUENCE_ID)
