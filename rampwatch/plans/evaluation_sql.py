"""DuckDB SQL reference queries for the evaluation jobs. Used only in tests."""

from rampwatch.plans.features_sql import DAY, DESTINATION, FLIGHT_CTES, ORIGIN
from rampwatch.plans.scoring_sql import CUTOFF_CTE, SCORE_CTES, SPLIT

_PRECISION = "coalesce(true_positives / nullif(true_positives + false_positives, 0), 0)"
_RECALL = "coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0)"
_F1 = "coalesce(2 * true_positives / nullif(2 * true_positives + false_negatives + false_positives, 0), 0)"
_F2 = "coalesce(5 * true_positives / nullif(5 * true_positives + 4 * false_negatives + false_positives, 0), 0)"
_UNPIVOT_SCORES = "unnest(['model', 'blended']) AS score_kind, unnest([probability, blended]) AS score"


def _confusion_counts_sql(alert_condition: str) -> str:
    return f"""count(*) FILTER (label = 1 AND {alert_condition}) AS true_positives,
        count(*) FILTER (label = 0 AND {alert_condition}) AS false_positives,
        count(*) FILTER (label = 1 AND NOT {alert_condition}) AS false_negatives,
        count(*) FILTER (label = 0 AND NOT {alert_condition}) AS true_negatives"""


def _build_auc_ctes(group_by: str) -> str:
    """Build the per-row ``standings`` and per-group ``areas`` CTEs from the label and score in ``cases``.

    ROC AUC uses the rank-sum statistic; average precision is the mean of the precision at each positive.
    """
    return f"""
standings AS (
    SELECT *,
        rank() OVER (PARTITION BY {group_by} ORDER BY score) + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2
            AS mean_rank,
        avg(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision,
        sum(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) / nullif(sum(label) OVER (PARTITION BY {group_by}), 0)
            AS recall
    FROM cases
),
areas AS (
    SELECT {group_by}, count(*) AS flights, sum(label)::BIGINT AS positives, {_confusion_counts_sql("score >= 0.25e0")},
        (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (flights - positives), 0)
            AS roc_auc,
        coalesce(avg(precision) FILTER (label = 1), 0) AS pr_auc
    FROM standings GROUP BY {group_by}
)"""


TEMPORAL_SPLIT = f"""WITH {SCORE_CTES}
SELECT {DAY}, dataset_split, (SELECT cutoff_date FROM cutoff) AS cutoff_date,
    count(*) AS flights, sum(label)::BIGINT AS positives
FROM scored GROUP BY {DAY}, dataset_split"""

DAY_FOLDS = f"""WITH RECURSIVE {CUTOFF_CTE},
sized AS (
    SELECT {DAY}, count(*) AS flights, row_number() OVER (ORDER BY count(*) DESC, {DAY} DESC) AS turn
    FROM flight_level LEFT JOIN airports ON {DESTINATION} IS NOT DISTINCT FROM airport_iata_code
    WHERE {SPLIT} = 'train' GROUP BY {DAY}
),
dealt AS (
    SELECT 0::BIGINT AS turn, 0 AS fold, [0, 0, 0, 0, 0]::BIGINT[] AS totals
    UNION ALL
    SELECT sized.turn, list_position(totals, list_min(totals)),
        list_transform(totals, lambda total, i: total + IF(i = list_position(totals, list_min(totals)), flights, 0))
    FROM dealt JOIN sized ON sized.turn = dealt.turn + 1
)
SELECT {DAY}, flights, fold, (sum(flights) OVER (PARTITION BY fold))::BIGINT AS fold_flights
FROM sized JOIN dealt USING (turn)"""

_SWEEP_CTES = f"""{SCORE_CTES},
training AS (SELECT label, blended FROM scored WHERE dataset_split = 'train'),
steps AS (
    SELECT scores, unnest(range(1, 20)) * (len(scores) - 1) AS step
    FROM (SELECT list(blended ORDER BY blended) AS scores FROM training)
),
candidates AS (
    SELECT scores[step // 20 + 1] + (scores[(step + 19) // 20 + 1] - scores[step // 20 + 1]) * (step % 20 / 20)
        AS threshold
    FROM steps
    UNION SELECT unnest([0.25e0, 0.3e0, 0.35e0, 0.4e0, 0.45e0, 0.5e0])
),
tried AS (SELECT *, unnest((SELECT list(threshold) FROM candidates)) AS threshold FROM training),
sweep AS (
    SELECT (row_number() OVER (ORDER BY threshold))::INT AS position, threshold, {_confusion_counts_sql("blended >= threshold")},
        {_PRECISION} AS precision, {_RECALL} AS recall, {_F2} AS f2
    FROM tried GROUP BY threshold
)"""

THRESHOLD_SWEEP = f"WITH {_SWEEP_CTES} SELECT * EXCLUDE (true_negatives) FROM sweep"

SELECT_THRESHOLD = f"""WITH {_SWEEP_CTES}
SELECT * FROM (
    SELECT threshold, precision, recall, f2, recall >= 0.7e0 AS meets_recall_target FROM sweep WHERE f2 > 0
    UNION ALL SELECT 0.5e0, 0, 0, 0, false
) ORDER BY meets_recall_target DESC, f2 DESC, threshold LIMIT 1"""

CLASSIFICATION_METRICS = f"""WITH {SCORE_CTES},
cases AS (SELECT dataset_split, label, {_UNPIVOT_SCORES} FROM scored), {_build_auc_ctes("dataset_split, score_kind")}
SELECT dataset_split, score_kind, true_positives, false_positives, false_negatives, true_negatives,
    {_PRECISION} AS precision, {_RECALL} AS recall, {_F1} AS f1, {_F2} AS f2, roc_auc, pr_auc
FROM areas"""

SCORE_CURVE = f"""WITH {SCORE_CTES}
SELECT DISTINCT dense_rank() OVER down AS position, blended AS threshold,
    (sum(label) OVER down)::BIGINT AS true_positives, (sum(1 - label) OVER down)::BIGINT AS false_positives,
    {_PRECISION} AS precision,
    coalesce(true_positives / nullif(sum(label) OVER (), 0), 0) AS recall,
    coalesce(false_positives / nullif(sum(1 - label) OVER (), 0), 0) AS false_positive_rate
FROM holdout WINDOW down AS (ORDER BY blended DESC)"""

CALIBRATION_CURVE = f"""WITH {SCORE_CTES},
cases AS (SELECT label, {_UNPIVOT_SCORES} FROM holdout)
SELECT score_kind, greatest(ceil(12 * score), 1)::INT AS bin, count(*) AS flights,
    avg(score) AS mean_score, avg(label) AS positive_fraction
FROM cases
WHERE score_kind IN (SELECT score_kind FROM cases GROUP BY score_kind HAVING count(DISTINCT score) > 1)
GROUP BY ALL"""

PRECISION_AT_RECALL = f"""WITH {SCORE_CTES},
offered AS (
    SELECT label,
        unnest(['difficulty_index', 'difficulty_points', 'positive_departure_delay',
            'predicted_departure_delay_minutes', 'rule_based_boost']) AS scorer,
        unnest([difficulty_index, difficulty_points, positive_departure_delay,
            predicted_departure_delay_minutes, rule_based_boost]) AS amount
    FROM holdout
),
cases AS (SELECT label, scorer, IF(amount IS NULL OR isnan(amount), 0, amount) AS score FROM offered),
{_build_auc_ctes("scorer")},
winners AS (
    SELECT scorer, score AS threshold, precision, recall FROM standings WHERE recall >= 0.97e0
    QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY precision DESC, score DESC) = 1
)
SELECT scorer, roc_auc, threshold, precision, recall FROM areas LEFT JOIN winners USING (scorer)"""

ERRORS_BY_DESTINATION = f"""WITH {SCORE_CTES}
SELECT {DESTINATION}, departure_daypart, {_confusion_counts_sql("prediction = 1")}, {_PRECISION} AS precision, {_RECALL} AS recall
FROM holdout GROUP BY {DESTINATION}, departure_daypart"""

STATION_AUC = f"""WITH {SCORE_CTES},
cases AS (SELECT {ORIGIN}, label, blended AS score FROM holdout), {_build_auc_ctes(ORIGIN)}
SELECT {ORIGIN}, flights, positives, roc_auc FROM areas"""

WEEKLY_SCORE_MONITOR = f"""WITH {SCORE_CTES},
cases AS (
    SELECT window_end, label, blended AS score
    FROM (SELECT DISTINCT {DAY} AS window_end FROM scored) JOIN scored ON {DAY} BETWEEN window_end - 6 AND window_end
), {_build_auc_ctes("window_end")}
SELECT window_end, flights, positives, false_negatives AS missed, roc_auc, pr_auc,
    (roc_auc < 0.85e0) IS TRUE AS low_roc_auc, pr_auc < 0.8e0 AS low_pr_auc, low_roc_auc OR low_pr_auc AS recalibrate
FROM areas"""

FEATURE_DRIFT = f"""WITH {FLIGHT_CTES}, {CUTOFF_CTE},
watched AS (
    SELECT {SPLIT} = 'train' AS trains,
        unnest(['positive_arrival_delay', 'departure_minutes_from_midnight', 'station_departure_rank_pct']) AS feature,
        unnest([positive_arrival_delay, departure_minutes_from_midnight, station_departure_rank_pct]) AS amount
    FROM placed LEFT JOIN airports ON {DESTINATION} IS NOT DISTINCT FROM airport_iata_code
),
deciles AS (
    SELECT feature, list_distinct([amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (
        SELECT feature, list(amount ORDER BY amount) AS amounts
        FROM watched WHERE trains AND amount IS NOT NULL GROUP BY feature
    )
),
bins AS (
    SELECT feature, IF(amount IS NULL, -1, coalesce(len([edge FOR edge IN edges IF edge < amount]), 0)) AS bin,
        count(*) FILTER (trains) AS earlier, count(*) FILTER (NOT trains) AS later
    FROM watched LEFT JOIN deciles USING (feature) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(earlier / sum(earlier) OVER (PARTITION BY feature), 1e-4) AS t,
        greatest(later / sum(later) OVER (PARTITION BY feature), 1e-4) AS h
    FROM bins
)
SELECT feature, sum(earlier)::BIGINT AS train_flights, sum(later)::BIGINT AS holdout_flights,
    sum((h - t) * ln(h / t)) AS stability_index
FROM shares GROUP BY feature"""
