"""Schemas for the five airline feeds, and shared column name constants."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DAY = "scheduled_departure_date_local"
ORIGIN = "scheduled_departure_station_code"
DESTINATION = "scheduled_arrival_station_code"

# Join key for a flight across feeds. It may have duplicates and is compared with null-safe equality.
FLIGHT_KEY = ("company_id", "flight_number", DAY, ORIGIN, DESTINATION)

DEPARTURE = "scheduled_departure_datetime_local"
ARRIVAL = "scheduled_arrival_datetime_local"
ACTUAL_DEPARTURE = "actual_departure_datetime_local"
ACTUAL_ARRIVAL = "actual_arrival_datetime_local"
FLIGHT_TIMES = (DEPARTURE, ARRIVAL, ACTUAL_DEPARTURE, ACTUAL_ARRIVAL)
GROUND_TIME = "scheduled_ground_time_minutes"

# The only optional feed column.
FORECAST = "predicted_departure_delay_minutes"

DELAY = "departure_delay_minutes"
BUFFER = "scheduled_vs_min_turn_buffer"
INDEX = "difficulty_index"
POINTS = "difficulty_points"
LABEL = "difficulty_actual_flag"
BOOST = "rule_based_boost"
SPLIT = "dataset_split"
RAW_PROBABILITY = "difficulty_probability_raw_model"
PROBABILITY = "difficulty_probability_model"
BLENDED = "difficulty_probability_blended"
PREDICTION = "difficulty_prediction"
CLASS = "difficulty_class"


def _build_schema(columns: dict[str, type[DataType]]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


_KEY_COLUMNS = {
    "company_id": StringType,
    "flight_number": LongType,
    DAY: DateType,
    ORIGIN: StringType,
    DESTINATION: StringType,
}

FEED_SCHEMAS = {
    "flight_level": _build_schema(
        {
            **_KEY_COLUMNS,
            **dict.fromkeys(FLIGHT_TIMES, StringType),
            GROUND_TIME: IntegerType,
            "actual_ground_time_minutes": IntegerType,
            "minimum_turn_minutes": IntegerType,
            "total_seats": IntegerType,
            "carrier": StringType,
            "fleet_type": StringType,
            FORECAST: DoubleType,
        }
    ),
    "pnr_flight_level": _build_schema(
        {
            **_KEY_COLUMNS,
            "record_locator": StringType,
            "pnr_creation_date": DateType,
            "total_pax": IntegerType,
            "lap_child_count": IntegerType,
            "is_child": StringType,
            "is_stroller_user": StringType,
            "basic_economy_ind": IntegerType,
        }
    ),
    "pnr_remarks": _build_schema(
        {
            "record_locator": StringType,
            "flight_number": LongType,
            "special_service_request": StringType,
        }
    ),
    "bag_level": _build_schema(
        {**_KEY_COLUMNS, "bag_tag_unique_number": StringType, "bag_type": StringType}
    ),
    "airports": _build_schema(
        {"airport_iata_code": StringType, "iso_country_code": StringType}
    ),
}
