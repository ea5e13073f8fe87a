"""Row-level flight features: delays, turn margins and time of day."""

from pyspark.sql import DataFrame

from rampwatch.functions import times
from rampwatch.functions.logic import band, as_int_flag, is_true, lookup
from rampwatch.functions.numeric import cyclic_angle, clip_lower, safe_divide
from rampwatch.operators.frames import with_columns
from rampwatch.schema import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ARRIVAL,
    DAY,
    DELAY,
    DEPARTURE,
    FLIGHT_TIMES,
    GROUND_TIME,
)

SHORTFALL_MINUTES = 5

# Start hour and numeric code of each daypart. The overnight daypart wraps past midnight.
DAYPART_STARTS = {5: "morning", 11: "midday", 17: "evening", 21: "overnight"}
DAYPART_CODES = {"overnight": 0, "morning": 1, "midday": 2, "evening": 3, "unknown": -1}


def parse_times(flights: DataFrame) -> DataFrame:
    """Parse the four time columns as timestamps. Unparseable values become null; no rows are dropped."""
    schema = flights.schema
    return with_columns(
        flights,
        **{
            name: times.parse_timestamp(name, schema[name].dataType)
            for name in FLIGHT_TIMES
        },
    )


def add_delays(flights: DataFrame) -> DataFrame:
    """Add signed departure and arrival delays in minutes, plus versions with negative delays clipped to 0."""
    delays_df = with_columns(
        flights,
        departure_delay_minutes=times.minutes_between(DEPARTURE, ACTUAL_DEPARTURE),
        arrival_delay_minutes=times.minutes_between(ARRIVAL, ACTUAL_ARRIVAL),
    )
    return with_columns(
        delays_df,
        positive_departure_delay=clip_lower(DELAY, 0),
        positive_arrival_delay=clip_lower("arrival_delay_minutes", 0),
    )


def add_turn_margins(
    flights: DataFrame, shortfall_minutes: int = SHORTFALL_MINUTES
) -> DataFrame:
    """Add buffers, ratios and a shortfall flag comparing ground time with the minimum turn time and the schedule."""
    buffer_expr = f"CAST({GROUND_TIME} AS BIGINT) - minimum_turn_minutes"
    return with_columns(
        flights,
        scheduled_vs_min_turn_buffer=buffer_expr,
        actual_vs_min_turn_buffer="CAST(actual_ground_time_minutes AS BIGINT) - minimum_turn_minutes",
        turn_shortfall_flag=is_true(f"{buffer_expr} <= {shortfall_minutes}"),
        scheduled_ground_to_min_ratio=safe_divide(GROUND_TIME, "minimum_turn_minutes"),
        actual_ground_to_scheduled_ratio=safe_divide(
            "actual_ground_time_minutes", GROUND_TIME
        ),
    )


def add_identifier(flights: DataFrame) -> DataFrame:
    """Add the flight identifier used by staff. It is not unique: both legs of a through flight share it."""
    return with_columns(
        flights,
        flight_identifier=f"concat(company_id, '-', flight_number, '-', CAST({DAY} AS STRING))",
    )


def add_clock_features(flights: DataFrame) -> DataFrame:
    """Add the hour, weekday and daypart of the scheduled departure, with cyclical encodings for the model."""
    minutes_col = "departure_minutes_from_midnight"
    base_df = with_columns(
        flights,
        **{minutes_col: times.minute_of_day(DEPARTURE)},
        day_of_week=times.day_of_week(DEPARTURE),
    )
    hour_expr = f"CAST({minutes_col} DIV 60 AS INT)"
    time_features_df = with_columns(
        base_df,
        departure_hour_local=hour_expr,
        departure_minute_local=f"{minutes_col} % 60",
        is_weekend=is_true("day_of_week >= 5"),
        departure_daypart=f"IF({minutes_col} IS NULL, 'unknown', {band(hour_expr, DAYPART_STARTS, 'overnight')})",
        day_of_week_sin=f"sin({cyclic_angle('day_of_week', 7)})",
        day_of_week_cos=f"cos({cyclic_angle('day_of_week', 7)})",
        departure_hour_sin=f"sin({cyclic_angle(minutes_col, 1440)})",
        departure_hour_cos=f"cos({cyclic_angle(minutes_col, 1440)})",
    )
    is_overnight = "departure_daypart = 'overnight'"
    return with_columns(
        time_features_df,
        departure_daypart_code=lookup(
            "departure_daypart",
            {daypart: str(code) for daypart, code in DAYPART_CODES.items()},
        ),
        is_red_eye=is_overnight,
        red_eye_flag=as_int_flag(is_overnight),
    )


def add_flight_features(flights: DataFrame) -> DataFrame:
    """Add all features that depend only on the flight record, in a single pass with no shuffle."""
    return (
        flights.transform(parse_times)
        .transform(add_delays)
        .transform(add_turn_margins)
        .transform(add_identifier)
        .transform(add_clock_features)
    )
