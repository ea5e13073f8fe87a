"""DuckDB reference queries for the exact statistics jobs. Used only in tests."""

from rampwatch.plans.features_sql import DAY, FEATURE_CTES, FLIGHT_CTES, KEY, ORIGIN
from rampwatch.plans.scoring_sql import SCORE_CTES


def _correlation_sql(x: str, y: str) -> str:
    return f"nullif(corr({x}, {y}), 'NaN'::DOUBLE)"


EDA_REPORT = f"""WITH {FEATURE_CTES}
SELECT avg(departure_delay_minutes) AS average_departure_delay_minutes,
    avg(IF(departure_delay_minutes > 0, 1, 0)) AS percent_late_departures,
    count(*) FILTER (turn_shortfall_flag) AS flights_close_to_min_turn_count,
    avg(turn_shortfall_flag::INT) AS flights_close_to_min_turn_pct,
    avg(transfer_ratio) AS mean_transfer_ratio,
    count(load_factor) AS load_factor_count, avg(load_factor) AS load_factor_mean,
    stddev_samp(load_factor) AS load_factor_std, min(load_factor) AS load_factor_min,
    quantile_cont(load_factor, 0.25) AS load_factor_p25, quantile_cont(load_factor, 0.5) AS load_factor_p50,
    quantile_cont(load_factor, 0.75) AS load_factor_p75, max(load_factor) AS load_factor_max,
    {_correlation_sql("load_factor", "positive_departure_delay")} AS load_delay_correlation,
    {_correlation_sql("ssr_per_pnr", "positive_departure_delay")} AS ssr_delay_correlation,
    {_correlation_sql("load_factor", "ssr_per_pnr")} AS load_ssr_correlation,
    (ssr_delay_correlation - load_delay_correlation * load_ssr_correlation)
        / nullif(sqrt((1 - load_delay_correlation ** 2) * (1 - load_ssr_correlation ** 2)), 0)
        AS ssr_delay_partial_correlation
FROM features"""

_DELAY_CTES = f"""{FLIGHT_CTES},
delays AS (
    SELECT departure_delay_minutes AS delay, min(delay) OVER () AS low, max(delay) OVER () AS high,
        stddev_samp(delay) OVER () * pow(count(*) OVER (), -0.2e0) AS bandwidth
    FROM prepared WHERE departure_delay_minutes IS NOT NULL
)"""

DELAY_HISTOGRAM = f"""WITH {_DELAY_CTES},
tried AS (
    SELECT delay, low - IF(low = high, 0.5e0, 0) AS lo, high + IF(low = high, 0.5e0, 0) AS hi,
        unnest(range(1, 41))::INT AS bin
    FROM delays
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_start, lo + bin * (hi - lo) / 40 AS bin_end,
    count(*) FILTER (bin = least(1 + floor(40 * (delay - lo) / (hi - lo)), 40)) AS flights, avg(delay) AS mean_delay
FROM tried GROUP BY bin, lo, hi"""

DELAY_DENSITY = f"""WITH {_DELAY_CTES},
tried AS (SELECT *, unnest(range(1, 201))::INT AS point FROM delays WHERE low < high),
located AS (SELECT *, low + (point - 1) * (high - low) / 199 AS delay_minutes FROM tried),
heights AS (
    SELECT point, delay_minutes,
        avg(exp(-pow((delay_minutes - delay) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS height
    FROM located GROUP BY ALL
)
SELECT point, delay_minutes, IF(height < 1e-100, 0, height) AS density FROM heights"""

LOAD_DELAY_GRID = f"""WITH {SCORE_CTES}
SELECT difficulty_class, floor(10 * total_pax / total_seats)::BIGINT AS load_bin,
    floor(departure_delay_minutes / 15)::BIGINT AS delay_bin, count(*) AS flights
FROM scored WHERE load_factor IS NOT NULL AND departure_delay_minutes IS NOT NULL GROUP BY ALL"""

SCORE_DELAY_CORRELATION = f"""WITH {SCORE_CTES},
ranked AS (
    SELECT blended, departure_delay_minutes AS delay,
        rank() OVER (ORDER BY blended) + (count(*) OVER (PARTITION BY blended) - 1) / 2 AS score_rank,
        rank() OVER (ORDER BY delay) + (count(*) OVER (PARTITION BY delay) - 1) / 2 AS delay_rank
    FROM scored WHERE departure_delay_minutes IS NOT NULL
)
SELECT count(*) AS flights, {_correlation_sql("blended", "delay")} AS pearson,
    {_correlation_sql("score_rank", "delay_rank")} AS spearman
FROM ranked"""

TOP_DECILE_DELAY = f"""WITH {SCORE_CTES},
edge AS (
    SELECT scores[step // 10 + 1] + (scores[(step + 9) // 10 + 1] - scores[step // 10 + 1]) * (step % 10 / 10)
    FROM (SELECT list(blended ORDER BY blended) AS scores, 9 * (count(*) - 1) AS step FROM scored)
),
sides AS (SELECT departure_delay_minutes AS delay, blended >= (SELECT * FROM edge) AS is_top FROM scored)
SELECT (SELECT * FROM edge) AS threshold,
    count(*) FILTER (is_top) AS top_flights, count(*) FILTER (NOT is_top) AS rest_flights,
    avg(delay) FILTER (is_top) AS mean_delay_top_decile, avg(delay) FILTER (NOT is_top) AS mean_delay_rest
FROM sides"""

STATION_DAYPART_WORKLOAD = f"""WITH {FEATURE_CTES},
once AS (
    SELECT * FROM features
    QUALIFY row_number() OVER (PARTITION BY {KEY}, departure_daypart ORDER BY difficulty_actual_flag DESC) = 1
)
SELECT {ORIGIN}, {DAY}, departure_daypart, count(*) AS flights,
    sum(difficulty_actual_flag)::BIGINT AS difficult_flights, sum(total_pax)::BIGINT AS passengers,
    sum(total_bags)::BIGINT AS bags, sum(hot_transfer_bags)::BIGINT AS hot_transfer_bags,
    sum(ssr_unaccompanied_minor)::BIGINT AS unaccompanied_minor_bookings,
    sum(ssr_airport_wheelchair + ssr_manual_wheelchair + ssr_electric_wheelchair)::BIGINT AS wheelchair_bookings
FROM once GROUP BY ALL"""
