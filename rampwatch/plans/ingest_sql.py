"""DuckDB SQL reference implementations of the ingestion and audit jobs. Used only in tests."""

from rampwatch.plans.features_sql import (
    DAY,
    DESTINATION,
    KEY,
    PARSED_TIMES,
    flight_join_condition,
)
from rampwatch.schema import FEED_SCHEMAS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_COLUMNS = [
    (feed, field.name, field.dataType.simpleString())
    for feed, schema in FEED_SCHEMAS.items()
    for field in schema
]

_LINE_CTES = f"""
split AS (
    SELECT *, split_part(file_name, '/', 1) AS feed,
        regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
        [IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM extract_lines
    WHERE feed IN ('flight_level', 'pnr_flight_level', 'pnr_remarks', 'bag_level', 'airports')
),
checked AS (
    SELECT *, first(fields) OVER file AS names,
        CASE WHEN row_number() OVER file = 1 THEN 'header'
            WHEN line_text = '' THEN 'skipped'
            WHEN first(line_text = '' OR NOT well_quoted) OVER file THEN 'bad_header'
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields' ELSE 'accepted' END AS verdict
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
)"""

_CELL_CTES = rf"""{_LINE_CTES},
feed_columns (feed, column_name, kind) AS (VALUES {", ".join(map(str, _COLUMNS))}),
cells AS (
    SELECT file_name, line_no, feed, column_name, list_contains(names, column_name) AS named,
        nullif(fields[list_position(names, column_name)], '') AS raw,
        CASE WHEN kind = 'string' THEN raw
            WHEN kind = 'int' AND raw SIMILAR TO '-?\d+' THEN try_cast(raw AS INT)::VARCHAR
            WHEN kind = 'bigint' AND raw SIMILAR TO '-?\d+' THEN try_cast(raw AS BIGINT)::VARCHAR
            WHEN kind = 'double' AND raw SIMILAR TO '-?\d+(\.\d+)?' AND isfinite(try_cast(raw AS DOUBLE))
                THEN IF(try_cast(raw AS DOUBLE) = 0, 0, try_cast(raw AS DOUBLE))::VARCHAR
            WHEN kind = 'date' AND raw SIMILAR TO '\d\d\d\d-\d\d-\d\d' AND raw[1:4] != '0000'
                THEN try_cast(raw AS DATE)::VARCHAR END AS typed
    FROM feed_columns LEFT JOIN (SELECT * FROM checked WHERE verdict = 'accepted') USING (feed)
)"""

REJECTED_EXTRACT_LINES = f"""WITH {_LINE_CTES}
SELECT file_name, line_no, feed, verdict AS reason, line_text
FROM checked WHERE verdict NOT IN ('header', 'skipped', 'accepted')"""

LOAD_LOG = f"""WITH {_LINE_CTES}
SELECT file_name, feed, count(*) FILTER (verdict = 'accepted') AS loaded_rows,
    count(*) FILTER (verdict NOT IN ('header', 'skipped', 'accepted')) AS rejected_lines,
    count(*) FILTER (verdict = 'skipped') AS skipped_lines
FROM checked GROUP BY ALL"""

LOAD_RAW_EXTRACTS = f"""WITH {_CELL_CTES}
SELECT feed, column_name, count(line_no) AS loaded_rows, count(line_no) - count(typed) AS null_values,
    count(raw) - count(typed) AS bad_values, count(DISTINCT typed) AS distinct_values
FROM cells GROUP BY ALL"""

_FLIGHT_CELLS = ", ".join(
    f"(max(typed) FILTER (column_name = '{name}'))::{data_type} AS {name}"
    for feed, name, data_type in _COLUMNS
    if feed == "flight_level"
)

LOAD_FLIGHT_EXTRACTS = f"""WITH {_CELL_CTES},
records AS (
    SELECT file_name, line_no, {_FLIGHT_CELLS},
        bool_or(named AND column_name = 'predicted_departure_delay_minutes') AS has_forecast_column
    FROM cells WHERE feed = 'flight_level' AND line_no IS NOT NULL GROUP BY file_name, line_no
)
SELECT * REPLACE ({PARSED_TIMES}) FROM records"""


def _not_exists_sql(table: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {table} AS other WHERE {flight_join_condition('own', 'other')})"


FEED_COVERAGE_AUDIT = f"""WITH findings AS (
    SELECT {DAY}, true AS flight, row_number() OVER (PARTITION BY {KEY}) = 2 AS repeated,
        {_not_exists_sql("pnr_flight_level")} AS no_bookings, {_not_exists_sql("bag_level")} AS no_bags,
        scheduled_ground_time_minutes IS NULL OR minimum_turn_minutes IS NULL AS no_turn,
        NOT EXISTS (SELECT 1 FROM airports WHERE airport_iata_code IS NOT DISTINCT FROM {DESTINATION}) AS no_airport
    FROM flight_level AS own
    UNION ALL BY NAME SELECT {DAY}, {_not_exists_sql("flight_level")} AS orphan_booking FROM pnr_flight_level AS own
    UNION ALL BY NAME SELECT {DAY}, {_not_exists_sql("flight_level")} AS orphan_bag FROM bag_level AS own
)
SELECT {DAY}, count(flight) AS flight_rows, count(*) FILTER (repeated) AS repeated_keys,
    count(*) FILTER (no_bookings) AS flights_without_bookings, count(*) FILTER (no_bags) AS flights_without_bags,
    count(*) FILTER (no_turn) AS flights_without_turn_times, count(*) FILTER (no_airport) AS flights_without_airport,
    count(*) FILTER (orphan_booking) AS orphan_booking_rows, count(*) FILTER (orphan_bag) AS orphan_bag_rows
FROM findings GROUP BY {DAY}"""
