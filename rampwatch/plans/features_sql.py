"""DuckDB SQL reference implementations of the feature jobs, using plain windows and joins. Used only in tests."""

KEY = """company_id, flight_number, scheduled_departure_date_local,
    scheduled_departure_station_code, scheduled_arrival_station_code"""
DAY = "scheduled_departure_date_local"
ORIGIN = "scheduled_departure_station_code"
DESTINATION = "scheduled_arrival_station_code"


def flight_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the flight key."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in KEY.replace(",", " ").split()
    )


def clamp_sql(expr: str) -> str:
    """Build SQL that clamps ``expr`` to [0, 1], preserving nulls."""
    return f"(CASE WHEN {expr} < 0 THEN 0e0 WHEN {expr} > 1 THEN 1e0 ELSE {expr} END)"


def _smoothstep_sql(expr: str) -> str:
    return f"({clamp_sql(expr)} * {clamp_sql(expr)} * (3 - 2 * {clamp_sql(expr)}))"


def _safe_divide_sql(dividend: str, divisor: str, default: str = "NULL") -> str:
    return f"CASE WHEN {divisor} > 0 THEN ({dividend})::DOUBLE / ({divisor}) ELSE {default} END"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses ``column`` as a UTC timestamp, returning null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"
    offset = f"try_cast({column}[21:22] AS INT) * 60 + try_cast({column}[24:25] AS INT)"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column}[1:4] != '0000'
        THEN try_cast({column}[1:19] AS TIMESTAMP)
            - to_minutes(coalesce(IF({column}[20] = '-', -1, 1) * ({offset}), 0)) END"""


PARSED_TIMES = ", ".join(
    f"{parse_timestamp_sql(name)} AS {name}"
    for prefix in ("scheduled", "actual")
    for name in (
        f"{prefix}_departure_datetime_local",
        f"{prefix}_arrival_datetime_local",
    )
)


def build_flight_ctes(flights_table: str = "flight_level") -> str:
    """Build the CTEs for row-level flight features (``prepared``) and per-day window features (``placed``)."""
    return f"""
parsed AS (SELECT * REPLACE ({PARSED_TIMES}) FROM {flights_table}),
prepared AS (
    SELECT *,
        date_diff('second', scheduled_departure_datetime_local, actual_departure_datetime_local) / 60e0
            AS departure_delay_minutes,
        date_diff('second', scheduled_arrival_datetime_local, actual_arrival_datetime_local) / 60e0
            AS arrival_delay_minutes,
        IF(departure_delay_minutes < 0, 0, departure_delay_minutes) AS positive_departure_delay,
        IF(arrival_delay_minutes < 0, 0, arrival_delay_minutes) AS positive_arrival_delay,
        scheduled_ground_time_minutes::BIGINT - minimum_turn_minutes AS scheduled_vs_min_turn_buffer,
        actual_ground_time_minutes::BIGINT - minimum_turn_minutes AS actual_vs_min_turn_buffer,
        (scheduled_vs_min_turn_buffer <= 5) IS TRUE AS turn_shortfall_flag,
        {_safe_divide_sql("scheduled_ground_time_minutes", "minimum_turn_minutes")} AS scheduled_ground_to_min_ratio,
        {_safe_divide_sql("actual_ground_time_minutes", "scheduled_ground_time_minutes")} AS actual_ground_to_scheduled_ratio,
        company_id || '-' || flight_number || '-' || strftime({DAY}, '%Y-%m-%d') AS flight_identifier,
        hour(scheduled_departure_datetime_local)::INT AS departure_hour_local,
        minute(scheduled_departure_datetime_local)::INT AS departure_minute_local,
        60 * departure_hour_local + departure_minute_local AS departure_minutes_from_midnight,
        (isodow(scheduled_departure_datetime_local) - 1)::INT AS day_of_week,
        (day_of_week IN (5, 6)) IS TRUE AS is_weekend,
        CASE WHEN departure_hour_local IS NULL THEN -1
            WHEN departure_hour_local BETWEEN 5 AND 10 THEN 1
            WHEN departure_hour_local BETWEEN 11 AND 16 THEN 2
            WHEN departure_hour_local BETWEEN 17 AND 20 THEN 3 ELSE 0 END AS departure_daypart_code,
        ['unknown', 'overnight', 'morning', 'midday', 'evening'][departure_daypart_code + 2] AS departure_daypart,
        (departure_daypart_code = 0)::INT AS red_eye_flag
    FROM parsed
),
numbered AS (
    SELECT *,
        {DAY} IS NOT NULL AND scheduled_departure_datetime_local IS NOT NULL AS timed,
        CASE WHEN timed THEN row_number() OVER (
            PARTITION BY {DAY}
            ORDER BY scheduled_departure_datetime_local, {ORIGIN}, flight_number, company_id, {DESTINATION}
        ) / count(scheduled_departure_datetime_local) OVER (PARTITION BY {DAY}) END AS departure_wave_quantile,
        CASE WHEN timed AND {ORIGIN} IS NOT NULL THEN row_number() OVER (
            PARTITION BY {DAY}, {ORIGIN}
            ORDER BY scheduled_departure_datetime_local, flight_number, company_id, {DESTINATION}
        ) END AS station_departure_rank,
        count(scheduled_departure_datetime_local) OVER (PARTITION BY {DAY}, {ORIGIN}) AS station_size
    FROM prepared
),
waved AS (
    SELECT *, CASE WHEN departure_wave_quantile <= 1e0 / 3 THEN 0
        WHEN departure_wave_quantile > 2e0 / 3 THEN 2 ELSE 1 END AS departure_wave_bucket_code
    FROM numbered
),
placed AS (
    SELECT *,
        ['early', 'mid', 'late'][departure_wave_bucket_code + 1] AS departure_wave_bucket,
        IF(timed, departure_minutes_from_midnight - min(departure_minutes_from_midnight) OVER (PARTITION BY {DAY}), 0)
            AS minutes_since_first_departure,
        timed AND minutes_since_first_departure = 0 AS is_first_departure_of_day,
        IF(timed, departure_minutes_from_midnight - min(departure_minutes_from_midnight)
            OVER (PARTITION BY {DAY}, departure_wave_bucket_code), 0) AS minutes_since_bank_start,
        coalesce(station_departure_rank / station_size, 0.5e0) AS station_departure_rank_pct,
        (station_departure_rank = 1) IS TRUE AS is_station_first_departure,
        (station_departure_rank = station_size) IS TRUE AS is_station_last_departure
    FROM waved
)"""


BOOKING_CTES = f"""
bookings AS (
    SELECT {KEY}, record_locator, max(total_pax) AS total_pax, max(lap_child_count) AS lap_child_count,
        max({DAY} - pnr_creation_date)::INT AS booking_lead_time_days,
        bool_or(upper(is_child) = 'Y') IS TRUE AS has_child,
        bool_or(upper(is_stroller_user) = 'Y') IS TRUE AS has_stroller,
        bool_or(basic_economy_ind = 1) IS TRUE AS has_basic_economy,
        (booking_lead_time_days < 3) IS TRUE AS late_booking_flag,
        (booking_lead_time_days < 1) IS TRUE AS ultra_late_booking_flag
    FROM pnr_flight_level GROUP BY {KEY}, record_locator
),
booking_counts AS (
    SELECT {KEY}, sum(coalesce(total_pax, 0))::BIGINT AS total_pax, count(DISTINCT record_locator) AS total_pnr,
        count(*) FILTER (has_child) AS pnrs_with_children,
        count(*) FILTER (has_stroller) AS pnrs_with_strollers,
        count(*) FILTER (has_basic_economy) AS pnrs_basic_economy,
        sum(coalesce(lap_child_count, 0))::BIGINT AS lap_child_count,
        count(*) FILTER (late_booking_flag) AS pnr_short_lead_count,
        count(*) FILTER (ultra_late_booking_flag) AS pnr_ultra_short_lead_count,
        avg(booking_lead_time_days) AS avg_booking_lead_time_days
    FROM bookings GROUP BY {KEY}
),
booked AS (
    SELECT *, {_safe_divide_sql("total_pax", "total_pnr")} AS avg_pnr_size,
        {_safe_divide_sql("pnrs_with_children", "total_pnr", "0")} AS share_pnr_with_children,
        {_safe_divide_sql("pnrs_with_strollers", "total_pnr", "0")} AS share_pnr_with_strollers,
        {_safe_divide_sql("pnrs_basic_economy", "total_pnr", "0")} AS share_basic_economy_pnr,
        {_safe_divide_sql("pnr_short_lead_count", "total_pnr", "0")} AS share_short_lead_pnr,
        {_safe_divide_sql("pnr_ultra_short_lead_count", "total_pnr", "0")} AS share_ultra_short_lead_pnr
    FROM booking_counts
)"""

_WHITESPACE_PATTERN = r"[\p{Z}\x{09}-\x{0D}\x{85}]+"

REQUEST_CTES = f"""
linked AS (
    SELECT pairs.*,
        lower(regexp_replace(special_service_request, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')) AS ssr_type
    FROM (SELECT DISTINCT {KEY}, record_locator FROM pnr_flight_level WHERE {DAY} IS NOT NULL) AS pairs
    JOIN pnr_remarks AS remarks ON pairs.record_locator IS NOT DISTINCT FROM remarks.record_locator
        AND pairs.flight_number IS NOT DISTINCT FROM remarks.flight_number
),
requested AS (
    SELECT {KEY}, count(record_locator) AS total_ssr_requests, count(DISTINCT ssr_type) AS unique_ssr_types,
        count(DISTINCT record_locator) FILTER (ssr_type = 'airport wheelchair') AS ssr_airport_wheelchair,
        count(DISTINCT record_locator) FILTER (ssr_type = 'manual wheelchair') AS ssr_manual_wheelchair,
        count(DISTINCT record_locator) FILTER (ssr_type = 'electric wheelchair') AS ssr_electric_wheelchair,
        count(DISTINCT record_locator) FILTER (ssr_type = 'unaccompanied minor') AS ssr_unaccompanied_minor
    FROM linked GROUP BY {KEY}
)"""

BAG_CTES = f"""
bagged AS (
    SELECT {KEY}, count(DISTINCT bag_tag_unique_number) AS total_bags,
        count(*) FILTER (bag_type = 'Origin') AS origin_bags,
        count(*) FILTER (bag_type = 'Transfer') AS transfer_bags,
        count(*) FILTER (bag_type = 'Hot Transfer') AS hot_transfer_bags,
        transfer_bags + hot_transfer_bags AS all_transfer_bags,
        {_safe_divide_sql("all_transfer_bags", "total_bags", "0")} AS transfer_ratio,
        {_safe_divide_sql("hot_transfer_bags", "all_transfer_bags", "0")} AS hot_transfer_ratio
    FROM bag_level GROUP BY {KEY}
)"""

_ZERO_FILLED_COLUMNS = """total_pax total_pnr pnrs_with_children pnrs_with_strollers total_ssr_requests ssr_airport_wheelchair
    ssr_manual_wheelchair ssr_electric_wheelchair ssr_unaccompanied_minor total_bags hot_transfer_bags
    all_transfer_bags transfer_ratio hot_transfer_ratio""".split()


def build_feature_ctes(flights_table: str = "flight_level") -> str:
    """Build the ``features`` CTE and all of its upstream CTEs."""
    return f"""{build_flight_ctes(flights_table)}, {BOOKING_CTES}, {REQUEST_CTES}, {BAG_CTES},
joined AS (
    SELECT placed.*, iso_country_code AS arrival_country_code,
        avg_pnr_size, share_short_lead_pnr, share_ultra_short_lead_pnr, share_basic_economy_pnr,
        {", ".join(f"coalesce({name}, 0) AS {name}" for name in _ZERO_FILLED_COLUMNS)}
    FROM placed
    LEFT JOIN booked ON {flight_join_condition("placed", "booked")}
    LEFT JOIN requested ON {flight_join_condition("placed", "requested")}
    LEFT JOIN bagged ON {flight_join_condition("placed", "bagged")}
    LEFT JOIN airports ON placed.{DESTINATION} IS NOT DISTINCT FROM airport_iata_code
),
loaded AS (
    SELECT *, scheduled_vs_min_turn_buffer AS buffer,
        {_safe_divide_sql("total_pax", "total_seats")} AS load_factor,
        {_safe_divide_sql("total_bags", "total_pax")} AS bags_per_pax,
        {_safe_divide_sql("all_transfer_bags", "total_pax")} AS transfer_bags_per_pax,
        {_safe_divide_sql("hot_transfer_bags", "total_pax")} AS hot_transfer_bags_per_pax,
        {_safe_divide_sql("total_ssr_requests", "total_pnr", "0")} AS ssr_per_pnr,
        {_safe_divide_sql("pnrs_with_children", "total_pax", "0")} AS child_ratio,
        {_safe_divide_sql("pnrs_with_strollers", "total_pax", "0")} AS stroller_ratio,
        0.6e0 * share_short_lead_pnr + 1.2e0 * share_ultra_short_lead_pnr + 0.3e0 * share_basic_economy_pnr
            AS pnr_pressure_index,
        IF(lower(carrier) = 'mainline', 1, 0) AS carrier_mainline_flag,
        IF(lower(carrier) = 'express', 1, 0) AS carrier_express_flag,
        IF(fleet_type[1:4] IN ('B747', 'B767', 'B777', 'B787', 'A330', 'A340', 'A350', 'A380'), 1, 0) AS is_wide_body,
        IF(arrival_country_code != 'US', 1, 0) AS is_international
    FROM joined
),
assessed AS (
    SELECT *,
        {clamp_sql("positive_departure_delay / 30")} * 0.4e0
            + {clamp_sql("ssr_per_pnr / 0.2e0")} * 0.2e0
            + {clamp_sql("coalesce(transfer_bags_per_pax, 0) / 0.6e0")} * 0.2e0
            + IF(turn_shortfall_flag, 1, {clamp_sql("1 - buffer / 60")}) * 0.1e0
            + {clamp_sql("1 - coalesce(actual_ground_to_scheduled_ratio, 1)")} * 0.1e0 AS strain,
        IF(buffer BETWEEN 10 AND 19, 2, 0)
            + IF(transfer_ratio >= 0.45e0 AND transfer_ratio < 0.6e0, 2, 0)
            + IF(ssr_per_pnr >= 0.10e0 AND ssr_per_pnr < 0.15e0, 2, 0)
            + IF(pnr_pressure_index > 0.5e0, 1, 0) + greatest(is_international, is_wide_body) AS difficulty_points,
        (buffer < 10 AND transfer_ratio > 0.6e0) IS TRUE AS acute_turn,
        ssr_per_pnr > 0.15e0 AS acute_service,
        IF(predicted_departure_delay_minutes > 25 AND NOT isnan(predicted_departure_delay_minutes), 1, 0)
            AS delay_risk_secondary_flag,
        CASE WHEN coalesce(positive_departure_delay, 0) < 15 THEN 'on_time'
            WHEN positive_departure_delay < 30 THEN 'minor'
            WHEN positive_departure_delay < 90 THEN 'moderate' ELSE 'major' END AS delay_severity
    FROM loaded
),
labelled AS (
    SELECT *, {clamp_sql("strain")} AS difficulty_index,
        IF(acute_turn OR acute_service OR difficulty_points >= 5, 1, 0) AS difficulty_actual_flag,
        coalesce(nullif(concat_ws(', ',
            CASE WHEN acute_turn THEN 'Acute turn stress (<10m buffer & transfer >0.6)' END,
            CASE WHEN acute_service THEN 'Acute service stress (SSR >0.15)' END,
            CASE WHEN difficulty_points >= 5 THEN 'Compounded risk (points=' || difficulty_points || ')'
                WHEN difficulty_points >= 3 THEN 'Difficulty points score ' || difficulty_points END,
            CASE WHEN delay_risk_secondary_flag = 1 THEN 'Delay risk >25m (secondary)' END
        ), ''), 'None') AS difficulty_trigger_reason,
        0.2e0 * greatest(
            {_smoothstep_sql("(20 - coalesce(buffer, 30)) / 10")} * {_smoothstep_sql("(transfer_ratio - 0.45e0) / 0.15e0")},
            {_smoothstep_sql("(ssr_per_pnr - 0.10e0) / 0.05e0")},
            {_smoothstep_sql("(coalesce(pnr_pressure_index, 0) - 0.5e0) / 0.2e0")},
            {_smoothstep_sql("(difficulty_points - 3) / 2")}
        ) AS rule_based_boost
    FROM assessed
),
features AS (
    SELECT *, CASE WHEN {DAY} IS NOT NULL AND difficulty_index IS NOT NULL THEN
        (rank() OVER (PARTITION BY {DAY} ORDER BY difficulty_index)
            + (count(*) OVER (PARTITION BY {DAY}, difficulty_index) - 1) / 2)
        / count(difficulty_index) OVER (PARTITION BY {DAY}) END AS difficulty_index_rank
    FROM labelled
)"""


FLIGHT_CTES = build_flight_ctes()
FEATURE_CTES = build_feature_ctes()

PREPARE_FLIGHTS = f"""WITH {FLIGHT_CTES}
SELECT {KEY}, scheduled_departure_datetime_local, scheduled_arrival_datetime_local,
    actual_departure_datetime_local, actual_arrival_datetime_local, departure_delay_minutes, arrival_delay_minutes,
    positive_departure_delay, positive_arrival_delay, scheduled_vs_min_turn_buffer, actual_vs_min_turn_buffer,
    turn_shortfall_flag, scheduled_ground_to_min_ratio, actual_ground_to_scheduled_ratio, flight_identifier
FROM prepared"""

DEPARTURE_TIME_FEATURES = f"""WITH {FLIGHT_CTES}
SELECT {KEY}, departure_hour_local, departure_minute_local, departure_minutes_from_midnight, day_of_week,
    is_weekend, departure_daypart, departure_daypart_code, red_eye_flag,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin,
    cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
    sin(2 * pi() * departure_minutes_from_midnight / 1440) AS departure_hour_sin,
    cos(2 * pi() * departure_minutes_from_midnight / 1440) AS departure_hour_cos
FROM prepared"""

DEPARTURE_WAVES = f"""WITH {FLIGHT_CTES}
SELECT {KEY}, scheduled_departure_datetime_local, minutes_since_first_departure, is_first_departure_of_day,
    departure_wave_quantile, departure_wave_bucket, departure_wave_bucket_code, minutes_since_bank_start
FROM placed"""

STATION_DEPARTURE_ORDER = f"""WITH {FLIGHT_CTES}
SELECT {KEY}, scheduled_departure_datetime_local, station_departure_rank, station_departure_rank_pct,
    is_station_first_departure, is_station_last_departure
FROM placed"""

DEDUPE_BOOKINGS = f"WITH {BOOKING_CTES} SELECT * FROM bookings"

BOOKING_FEATURES = f"WITH {BOOKING_CTES} SELECT * FROM booked"

LINK_REMARKS = f"WITH {REQUEST_CTES} SELECT * FROM linked"

SERVICE_REQUEST_FEATURES = f"WITH {REQUEST_CTES} SELECT * FROM requested"

SERVICE_REQUEST_TYPE_COUNTS = f"""WITH {REQUEST_CTES}
SELECT {KEY}, ssr_type, count(DISTINCT record_locator) AS bookings, count(record_locator) AS requests
FROM linked WHERE ssr_type IS NOT NULL GROUP BY ALL"""

BAG_FEATURES = f"WITH {BAG_CTES} SELECT * FROM bagged"

FLIGHT_WORKLOAD = f"""WITH {FEATURE_CTES}
SELECT {KEY}, load_factor, bags_per_pax, transfer_bags_per_pax, hot_transfer_bags_per_pax,
    ssr_per_pnr, child_ratio, stroller_ratio, pnr_pressure_index
FROM features"""

FLEET_ROUTE_FLAGS = f"""WITH {FEATURE_CTES}
SELECT {KEY}, arrival_country_code, carrier_mainline_flag, carrier_express_flag, is_wide_body, is_international,
    is_international * ssr_per_pnr AS international_service_intensity,
    is_wide_body * coalesce(load_factor, 0) AS wide_body_load_factor,
    IF(transfer_ratio >= 0.7e0 OR transfer_bags_per_pax >= 0.5e0, 1, 0) AS transfer_pressure_flag
FROM features"""

DIFFICULTY_INDEX = f"WITH {FEATURE_CTES} SELECT {KEY}, difficulty_index, difficulty_index_rank FROM features"

DIFFICULTY_LABELS = f"""WITH {FEATURE_CTES}
SELECT {KEY}, difficulty_points, acute_turn, acute_service, difficulty_actual_flag FROM features"""

TRIGGER_REASONS = f"""WITH {FEATURE_CTES}
SELECT {KEY}, delay_risk_secondary_flag, difficulty_trigger_reason, delay_severity FROM features"""

RULE_BOOST = f"""WITH {FEATURE_CTES}
SELECT {KEY}, rule_based_boost, IF(rule_based_boost > 0, 1, 0) AS rule_based_flag FROM features"""

BUILD_FLIGHT_FEATURES = f"""WITH {FEATURE_CTES}
SELECT {KEY}, scheduled_departure_datetime_local, flight_identifier, arrival_country_code, departure_delay_minutes,
    scheduled_vs_min_turn_buffer, departure_daypart, minutes_since_first_departure, total_pax, total_pnr,
    total_ssr_requests, ssr_airport_wheelchair, total_bags, all_transfer_bags, avg_pnr_size, share_short_lead_pnr,
    transfer_ratio, hot_transfer_ratio, load_factor, ssr_per_pnr, pnr_pressure_index, is_international, is_wide_body,
    difficulty_index, difficulty_points, difficulty_actual_flag, difficulty_trigger_reason, delay_severity
FROM features"""

EXTEND_REQUEST_TYPES = f"""WITH {FEATURE_CTES},
further AS (
    SELECT {KEY}, count(DISTINCT ssr_type) AS types,
        count(DISTINCT record_locator) FILTER (ssr_type = 'service animal') AS animals,
        count(DISTINCT record_locator) FILTER (ssr_type = 'oxygen concentrator') AS oxygen,
        count(DISTINCT record_locator) FILTER (ssr_type = 'stretcher') AS stretchers
    FROM linked GROUP BY {KEY}
),
extended AS (
    SELECT features.*, types, animals, oxygen, stretchers
    FROM features LEFT JOIN further ON {flight_join_condition("features", "further")}
)
SELECT {KEY}, total_ssr_requests, coalesce(types, 0) AS unique_ssr_types, ssr_airport_wheelchair,
    ssr_manual_wheelchair, ssr_electric_wheelchair, ssr_unaccompanied_minor,
    coalesce(animals, 0) AS ssr_service_animal, coalesce(oxygen, 0) AS ssr_oxygen_concentrator,
    coalesce(stretchers, 0) AS ssr_stretcher, difficulty_actual_flag
FROM extended"""

FILL_MISSING_FEEDS = f"""WITH {FEATURE_CTES},
flown AS (SELECT DISTINCT {KEY}, total_bags, all_transfer_bags, total_pnr, total_ssr_requests FROM features),
filled AS (
    SELECT features.* EXCLUDE (transfer_ratio, ssr_per_pnr),
        (total_bags = 0 AND bags > 0) IS TRUE AS bags_filled,
        (total_pnr = 0 AND pnrs > 0) IS TRUE AS requests_filled,
        IF(bags_filled, transfers / bags, features.transfer_ratio) AS transfers_now,
        IF(requests_filled, requests / pnrs, features.ssr_per_pnr) AS requests_now,
        IF(buffer BETWEEN 10 AND 19, 2, 0) + IF(transfers_now >= 0.45e0 AND transfers_now < 0.6e0, 2, 0)
            + IF(requests_now >= 0.10e0 AND requests_now < 0.15e0, 2, 0)
            + IF(pnr_pressure_index > 0.5e0, 1, 0) + greatest(is_international, is_wide_body) AS points
    FROM features, LATERAL (
        SELECT sum(flown.total_bags) AS bags, sum(flown.all_transfer_bags) AS transfers,
            sum(flown.total_pnr) AS pnrs, sum(flown.total_ssr_requests) AS requests
        FROM flown
        WHERE flown.{DAY} < features.{DAY} AND flown.{ORIGIN} IS NOT DISTINCT FROM features.{ORIGIN}
            AND flown.{DESTINATION} IS NOT DISTINCT FROM features.{DESTINATION}
    )
)
SELECT {KEY}, bags_filled, transfers_now AS transfer_ratio, requests_filled, requests_now AS ssr_per_pnr,
    points AS difficulty_points,
    IF((buffer < 10 AND transfers_now > 0.6e0) OR requests_now > 0.15e0 OR points >= 5, 1, 0) AS difficulty_actual_flag,
    filled.difficulty_actual_flag AS label_before
FROM filled"""

HARD_FLIGHT_LISTINGS = f"""WITH {FEATURE_CTES}, hard AS (SELECT * FROM features WHERE difficulty_actual_flag = 1)
SELECT 'b_passengers' AS name, [flight_identifier, hard.total_pax::VARCHAR, booked.total_pax::VARCHAR] AS cells
FROM hard JOIN booked USING ({KEY})
UNION ALL
SELECT 'c_stations', [{ORIGIN}, 'hard; review', count(*)::VARCHAR]
FROM hard WHERE {ORIGIN} IS NOT NULL GROUP BY {ORIGIN}"""
