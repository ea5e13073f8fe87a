"""Small input tables for tests. All airlines, stations, bookings and tags are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rampwatch.operators.features import Feeds
from rampwatch.schema import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ARRIVAL,
    DAY,
    DEPARTURE,
    DESTINATION,
    FEED_SCHEMAS,
    FORECAST,
    GROUND_TIME,
    ORIGIN,
)

FIRST_DAY = date(2024, 3, 1)

_COLUMN_ALIASES = {
    "number": "flight_number",
    "day": DAY,
    "origin": ORIGIN,
    "destination": DESTINATION,
    "due": DEPARTURE,
    "left": ACTUAL_DEPARTURE,
    "ground": GROUND_TIME,
    "forecast": FORECAST,
    "locator": "record_locator",
    "created": "pnr_creation_date",
    "tag": "bag_tag_unique_number",
    "request": "special_service_request",
}
_DEFAULT_FLIGHT_KEY = {
    "company_id": "TT",
    "flight_number": 1,
    DAY: FIRST_DAY,
    ORIGIN: "AAA",
    DESTINATION: "BBB",
}

ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in FEED_SCHEMAS.items()}
ARROW_SCHEMAS["flight_updates"] = pa.schema(
    [
        ("update_id", pa.int64()),
        ("issued_at", pa.timestamp("us", "UTC")),
        *ARROW_SCHEMAS["flight_level"],
    ]
)
ARROW_SCHEMAS["extract_lines"] = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line_text", pa.string())]
)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def _apply_overrides(defaults: dict, overrides: dict) -> dict:
    overrides = {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_flight(**overrides) -> dict:
    defaults = {
        DEPARTURE: "2024-03-01T08:00:00Z",
        ARRIVAL: "2024-03-01T10:00:00Z",
        ACTUAL_DEPARTURE: "2024-03-01T08:00:00Z",
        ACTUAL_ARRIVAL: "2024-03-01T10:00:00Z",
        GROUND_TIME: 60,
        "actual_ground_time_minutes": 60,
        "minimum_turn_minutes": 30,
        "total_seats": 100,
        "carrier": "Mainline",
        "fleet_type": "B737-800",
        FORECAST: None,
    }
    return _apply_overrides(_DEFAULT_FLIGHT_KEY | defaults, overrides)


def make_booking(**overrides) -> dict:
    defaults = {
        "record_locator": "LOC1",
        "pnr_creation_date": day(-30),
        "total_pax": 1,
        "lap_child_count": 0,
        "is_child": "N",
        "is_stroller_user": "N",
        "basic_economy_ind": 0,
    }
    return _apply_overrides(_DEFAULT_FLIGHT_KEY | defaults, overrides)


def make_remark(**overrides) -> dict:
    defaults = {
        "record_locator": "LOC1",
        "flight_number": 1,
        "special_service_request": "Manual Wheelchair",
    }
    return _apply_overrides(defaults, overrides)


def make_bag(**overrides) -> dict:
    return _apply_overrides(
        _DEFAULT_FLIGHT_KEY
        | {"bag_tag_unique_number": "0000000001", "bag_type": "Origin"},
        overrides,
    )


def make_airport(code: str | None, country: str | None) -> dict:
    return {"airport_iata_code": code, "iso_country_code": country}


def update(update_id: int, issued_minute: int, **overrides) -> dict:
    issued_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=issued_minute)
    return {"update_id": update_id, "issued_at": issued_at} | make_flight(**overrides)


def make_csv_lines(file_name: str, *lines: str, first_line: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, first_line)
    ]


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]))


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def feeds(
    spark: SparkSession, flights, bookings=(), remarks=(), bags=(), airports=()
) -> Feeds:
    feed_rows = (flights, bookings, remarks, bags, airports)
    return Feeds(
        *(
            table(spark, table_name, list(rows))
            for table_name, rows in zip(FEED_SCHEMAS, feed_rows)
        )
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as one Parquet file and return the data directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Add a Parquet part file to a table directory and return the data directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
