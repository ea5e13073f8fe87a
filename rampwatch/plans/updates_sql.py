"""DuckDB batch reference queries for the tables derived from flight updates. Used only in tests."""

from rampwatch.plans.features_sql import (
    DAY,
    KEY,
    ORIGIN,
    build_feature_ctes,
    build_flight_ctes,
    flight_join_condition,
)

_LATEST_CTE = f"""
latest AS (
    SELECT * FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY issued_at DESC, update_id DESC) = 1
)"""

_MERGE_CTES = f"""{_LATEST_CTE},
merged AS (
    SELECT * FROM flight_level ANTI JOIN latest ON {flight_join_condition("flight_level", "latest")}
    UNION ALL BY NAME SELECT * FROM latest
)"""

UPSERT_FLIGHT_UPDATES = f"""WITH {_MERGE_CTES}
SELECT * REPLACE (make_timestamp(epoch_us(issued_at)) AS issued_at) FROM merged"""

REFRESH_CHANGED_DAYS = f"""WITH {_MERGE_CTES}, {build_feature_ctes("merged")}
SELECT {KEY}, departure_delay_minutes, scheduled_vs_min_turn_buffer, minutes_since_first_departure, total_pax,
    difficulty_index, difficulty_index_rank, difficulty_actual_flag,
    count(update_id) OVER (PARTITION BY {DAY}) > 0 AS refreshed
FROM features"""

STATION_DELAYS = f"""WITH {_LATEST_CTE}, {build_flight_ctes("latest")}
SELECT {DAY}, {ORIGIN}, count(*) AS flights, count(departure_delay_minutes) AS departed,
    count(*) FILTER (departure_delay_minutes > 0) AS late_departures, late_departures / flights AS pct_late_departures,
    avg(departure_delay_minutes) AS avg_departure_delay
FROM prepared GROUP BY {DAY}, {ORIGIN}"""

OPEN_ALERTS = f"""WITH {_LATEST_CTE}, {build_feature_ctes("latest")}
SELECT {KEY}, update_id, scheduled_vs_min_turn_buffer, difficulty_points, acute_turn, acute_service
FROM features
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY difficulty_points DESC) = 1 AND difficulty_actual_flag = 1"""
