"""DuckDB SQL reference queries for the cost jobs. Used only in tests."""

from rampwatch.plans.features_sql import DAY, KEY
from rampwatch.plans.scoring_sql import SCORE_CTES

_COST_CTES = f"""{SCORE_CTES},
priced AS (
    SELECT *, label = 1 AND prediction = 0 AS miss, label = 0 AND prediction = 1 AS false_alarm,
        CASE delay_severity WHEN 'minor' THEN 1e3 WHEN 'moderate' THEN 4e3 WHEN 'major' THEN 12e3 ELSE 0 END
            AS severity_cost,
        IF((buffer IS NULL OR buffer >= 20) AND transfer_ratio <= 0.3e0 AND ssr_per_pnr <= 0.08e0, 'light', 'medium')
            AS intervention_level,
        IF(intervention_level = 'light', 150e0, 400e0) AS intervention_cost
    FROM holdout
)"""

FLIGHT_COSTS = f"""WITH {_COST_CTES}
SELECT {KEY}, delay_severity, severity_cost, intervention_level, intervention_cost FROM priced"""

COST_BENEFIT_REPORT = f"""WITH {_COST_CTES},
totals AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS p,
        count(*) FILTER (miss) AS fn, count(*) FILTER (false_alarm) AS fp,
        (
            SELECT coalesce(avg(IF(isodow({DAY}) <= 5, 380, 420)), 400)
            FROM (SELECT DISTINCT {DAY} FROM priced WHERE {DAY} IS NOT NULL)
        ) AS v,
        coalesce(avg(severity_cost) FILTER (label = 1), 2500) AS a,
        coalesce(avg(intervention_cost) FILTER (false_alarm), 350) AS b,
        coalesce(sum(severity_cost) FILTER (miss), 0) AS fn_cost,
        coalesce(sum(intervention_cost) FILTER (false_alarm), 0) AS fp_cost
    FROM priced
)
SELECT n AS holdout_flight_count, p AS holdout_positive_count, fn AS holdout_false_negative_count,
    fp AS holdout_false_positive_count, p - fn AS holdout_true_positive_count, v AS expected_flights_per_day,
    a AS average_cost_per_false_negative, b AS average_cost_per_false_positive,
    p / n AS baseline_delay_rate, fn / n AS false_negative_rate, fp / n AS false_positive_rate,
    p / n * v * a AS expected_daily_cost_baseline, fn / n * v * a + fp / n * v * b AS expected_daily_cost_model,
    expected_daily_cost_baseline - expected_daily_cost_model AS expected_daily_savings,
    365 * expected_daily_savings AS expected_annual_savings,
    fn_cost AS holdout_false_negative_cost_total, fp_cost AS holdout_false_positive_cost_total
FROM totals"""

COST_BREAKDOWNS = f"""WITH {_COST_CTES}
SELECT breakdown, cohort, category, count(*) AS flights FROM (
    SELECT 'severity' AS breakdown, 'all_flights' AS cohort, delay_severity AS category FROM priced
    UNION ALL SELECT 'severity', 'positives', delay_severity FROM priced WHERE label = 1
    UNION ALL SELECT 'severity', 'false_negatives', delay_severity FROM priced WHERE miss
    UNION ALL SELECT 'severity', 'false_positives', delay_severity FROM priced WHERE false_alarm
    UNION ALL SELECT 'intervention', 'false_positives', intervention_level FROM priced WHERE false_alarm
) GROUP BY ALL"""

THRESHOLD_COSTS = f"""WITH {_COST_CTES},
tried AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS position, unnest([0.15e0, 0.2e0, 0.25e0, 0.3e0, 0.35e0]) AS threshold
    FROM priced
)
SELECT position, threshold,
    coalesce(avg(label) FILTER (blended >= threshold), 0) AS precision,
    coalesce(avg((blended >= threshold)::INT) FILTER (label = 1), 0) AS recall,
    count(*) FILTER (label = 1 AND blended < threshold) AS missed,
    count(*) FILTER (label = 0 AND blended >= threshold) AS false_alarms,
    coalesce(sum(severity_cost) FILTER (label = 1 AND blended < threshold), 0) AS missed_cost,
    coalesce(sum(intervention_cost) FILTER (label = 0 AND blended >= threshold), 0) AS false_alarm_cost,
    missed_cost + false_alarm_cost AS total_cost
FROM tried GROUP BY position, threshold"""
