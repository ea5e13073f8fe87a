"""DuckDB reference queries for the index-based scoring jobs. Used only in tests."""

from rampwatch.plans.features_sql import DAY, DESTINATION, FEATURE_CTES, KEY, ORIGIN

CUTOFF_CTE = f"""
cutoff AS (
    SELECT days[len(days) // 2] AS cutoff_date
    FROM (SELECT list(DISTINCT {DAY} ORDER BY {DAY}) AS days FROM flight_level WHERE {DAY} IS NOT NULL)
)"""

SPLIT = f"IF({DAY} <= (SELECT cutoff_date FROM cutoff), 'train', 'test')"

SCORE_CTES = f"""{FEATURE_CTES}, {CUTOFF_CTE},
scored AS (
    SELECT *, difficulty_actual_flag AS label, {SPLIT} AS dataset_split,
        coalesce(difficulty_index, 0) AS probability,
        least(probability + rule_based_boost, 1) AS blended,
        IF(blended >= 0.25e0, 1, 0) AS prediction,
        CASE WHEN difficulty_actual_flag = 1 THEN 'Difficult'
            WHEN blended >= 0.5e0 OR difficulty_points IN (3, 4) THEN 'Medium' ELSE 'Easy' END AS difficulty_class
    FROM features
),
holdout AS (SELECT * FROM scored WHERE dataset_split = 'test')"""

HARDEST_FLIGHTS_PER_DAY = f"""WITH {FEATURE_CTES}
SELECT {KEY},
    row_number() OVER (
        PARTITION BY {DAY}
        ORDER BY difficulty_index DESC, company_id, flight_number, {ORIGIN}, {DESTINATION}, difficulty_trigger_reason
    ) AS daily_rank,
    difficulty_index, difficulty_actual_flag, difficulty_trigger_reason
FROM features WHERE {DAY} IS NOT NULL AND difficulty_index IS NOT NULL
QUALIFY daily_rank <= 10"""

BLENDED_SCORES = f"""WITH {SCORE_CTES}
SELECT {KEY}, probability AS difficulty_probability_model, rule_based_boost,
    blended AS difficulty_probability_blended, prediction AS difficulty_prediction, difficulty_class
FROM scored"""

DAILY_RANKING = f"""WITH {SCORE_CTES}
SELECT {KEY}, scheduled_departure_datetime_local, blended AS difficulty_probability_blended,
    CASE WHEN {DAY} IS NOT NULL THEN
        (rank() OVER (PARTITION BY {DAY} ORDER BY blended) + (count(*) OVER (PARTITION BY {DAY}, blended) - 1) / 2)
        / count(*) OVER (PARTITION BY {DAY}) END AS difficulty_percentile,
    CASE WHEN {DAY} IS NOT NULL THEN row_number() OVER (
        PARTITION BY {DAY}
        ORDER BY blended DESC, company_id, flight_number, {ORIGIN}, {DESTINATION}, scheduled_departure_datetime_local
    ) END AS daily_rank
FROM scored"""

DRIVER_DELTAS = f"""WITH {SCORE_CTES},
measured AS (
    SELECT difficulty_class,
        unnest(['scheduled_vs_min_turn_buffer', 'load_factor', 'ssr_per_pnr', 'transfer_ratio', 'bags_per_pax',
            'pnr_pressure_index']) AS feature,
        unnest([buffer, load_factor, ssr_per_pnr, transfer_ratio, bags_per_pax, pnr_pressure_index]) AS amount
    FROM scored
),
deltas AS (
    SELECT feature,
        avg(amount) FILTER (difficulty_class = 'Difficult') - avg(amount) FILTER (difficulty_class = 'Easy') AS delta
    FROM measured GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY delta DESC NULLS LAST, feature))::INT AS position FROM deltas"""

CLASS_PROFILE = f"""WITH {SCORE_CTES}
SELECT difficulty_class, count(*) AS flights, avg(blended) AS avg_score, avg(load_factor) AS avg_load_factor,
    avg(transfer_bags_per_pax) AS avg_transfer_bags_per_pax, median(ssr_per_pnr) AS median_ssr_per_pnr,
    count(*) FILTER (buffer < 0) AS below_minimum_turn
FROM scored GROUP BY difficulty_class"""

DAILY_CLASS_VOLUME = f"""WITH {SCORE_CTES}
SELECT {DAY}, count(*) AS flights,
    count(*) FILTER (difficulty_class = 'Difficult') AS difficult_flights,
    count(*) FILTER (difficulty_class = 'Medium') AS medium_flights,
    count(*) FILTER (difficulty_class = 'Easy') AS easy_flights,
    count(*) FILTER (prediction = 1) AS alerts, count(*) FILTER (buffer < 0) AS below_minimum_turn
FROM scored GROUP BY {DAY}"""

TURN_BUFFER_WHAT_IF = f"""WITH {FEATURE_CTES},
relabelled AS (
    SELECT {ORIGIN}, difficulty_actual_flag = 1 AS was,
        (buffer + 15 < 10 AND transfer_ratio > 0.6e0) IS TRUE OR acute_service
            OR difficulty_points - IF(buffer BETWEEN 10 AND 19, 2, 0) + IF(buffer + 15 BETWEEN 10 AND 19, 2, 0) >= 5
            AS becomes
    FROM features
)
SELECT {ORIGIN}, count(*) AS flights, count(*) FILTER (was) AS difficult_before,
    count(*) FILTER (becomes) AS difficult_after, count(*) FILTER (was AND NOT becomes) AS relieved,
    count(*) FILTER (becomes AND NOT was) AS worsened
FROM relabelled GROUP BY {ORIGIN}"""
