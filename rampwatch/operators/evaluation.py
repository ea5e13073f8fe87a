"""Binary classification metrics and threshold selection. All metrics are exact, with no binning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from rampwatch.functions.literals import array, double, record
from rampwatch.functions.numeric import safe_divide
from rampwatch.functions.statistics import sum_if
from rampwatch.operators.frames import with_columns, aggregate_by
from rampwatch.operators.ordering import compute_cumulative_distribution, quantile
from rampwatch.schema import LABEL, PREDICTION

RECALL_TARGET = 0.7
FALLBACK_THRESHOLD = 0.5
CALIBRATION_BINS = 12

# Candidate thresholds: a fixed set that is always evaluated, plus these score quantiles.
STANDARD_THRESHOLDS = (0.25, 0.3, 0.35, 0.4, 0.45, 0.5)
THRESHOLD_QUANTILES = tuple(Fraction(step, 20) for step in range(1, 20))

# Aggregates over a score curve. ROC AUC counts the positives ranked above each negative, with ties counting half.
ROC_AUC = safe_divide(
    "sum(negatives * (true_positives - positives / 2))",
    "CAST(sum(positives) AS DOUBLE) * sum(negatives)",
)
AVERAGE_PRECISION = safe_divide("sum(positives * precision)", "sum(positives)", 0)


def score_curve(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    copies: str = "1",
) -> DataFrame:
    """Compute ROC and precision-recall points per group, using each distinct score as an inclusive ``threshold``.

    ``copies`` is the row weight: the number of flights a row represents. The result also holds the score distribution.
    """
    distribution = compute_cumulative_distribution(
        df,
        score_col,
        group_cols,
        f"sum({copies})",
        positives=sum_if(f"{label} = 1", copies),
        points="1L",
    )
    true_positives = "(positives_total - positives_through + positives)"
    predicted_positives = "(weight_total - weight_through + weight)"
    return with_columns(
        distribution,
        position="points_total - points_through + 1",
        threshold="CAST(value AS DOUBLE)",
        negatives="weight - positives",
        true_positives=true_positives,
        false_positives=f"{predicted_positives} - {true_positives}",
        precision=safe_divide(true_positives, predicted_positives, 0),
        recall=safe_divide(true_positives, "positives_total", 0),
        false_positive_rate=safe_divide(
            f"{predicted_positives} - {true_positives}",
            "weight_total - positives_total",
            0,
        ),
    )


def _f_score(beta: int) -> str:
    numerator = f"{1 + beta**2} * true_positives"
    return safe_divide(
        numerator, f"{numerator} + {beta**2} * false_negatives + false_positives", 0
    )


def add_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and F2 from confusion counts. A zero denominator yields 0."""
    return with_columns(
        counts,
        precision=safe_divide("true_positives", "true_positives + false_positives", 0),
        recall=safe_divide("true_positives", "true_positives + false_negatives", 0),
        f1=_f_score(1),
        f2=_f_score(2),
    )


def _confusion_count_exprs(threshold: str) -> dict[str, str]:
    is_predicted_positive = f"value >= {threshold}"
    is_predicted_negative = f"value < {threshold}"
    return {
        "true_positives": sum_if(is_predicted_positive, "positives"),
        "false_positives": sum_if(is_predicted_positive, "negatives"),
        "false_negatives": sum_if(is_predicted_negative, "positives"),
        "true_negatives": sum_if(is_predicted_negative, "negatives"),
    }


def curve_metrics(
    curve: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's size, ROC AUC and PR AUC, plus its confusion counts and metrics at ``threshold``."""
    counts = aggregate_by(
        curve,
        group_cols,
        **_confusion_count_exprs(double(threshold)),
        roc_auc=ROC_AUC,
        pr_auc=AVERAGE_PRECISION,
        flights="coalesce(sum(weight), 0)",
        positive_count="coalesce(sum(positives), 0)",
    )
    return add_classification_metrics(counts)


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and classification metrics per group."""
    counts = aggregate_by(
        predictions,
        group_cols,
        true_positives=f"count_if({LABEL} = 1 AND {PREDICTION} = 1)",
        false_positives=f"count_if({LABEL} = 0 AND {PREDICTION} = 1)",
        false_negatives=f"count_if({LABEL} = 1 AND {PREDICTION} = 0)",
        true_negatives=f"count_if({LABEL} = 0 AND {PREDICTION} = 0)",
    )
    return add_classification_metrics(counts)


def candidate_thresholds(curve: DataFrame) -> list[float]:
    """Return the distinct standard thresholds and score quantiles in ascending order (at most 25 values)."""
    quantiles = aggregate_by(
        curve, found=array(map(quantile, THRESHOLD_QUANTILES))
    ).first()["found"]
    return sorted(
        {
            *STANDARD_THRESHOLDS,
            *(min(max(value, 0.0), 1.0) for value in quantiles if value is not None),
        }
    )


def sweep_thresholds(curve: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts and metrics at each threshold in one pass over the distinct scores."""
    exploded_df = curve.selectExpr(
        "value",
        "positives",
        "negatives",
        f"posexplode({array(map(double, thresholds))}) AS (position, threshold)",
    )
    counts = aggregate_by(
        exploded_df, ["position", "threshold"], **_confusion_count_exprs("threshold")
    )
    return add_classification_metrics(with_columns(counts, position="position + 1"))


def choose_threshold(
    sweep: DataFrame, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Return one row with the best-F2 threshold that meets ``recall_target``, or the best overall if none does.

    False negatives cost more than false positives, so this maximizes F2 and breaks ties with the lower threshold.
    """
    meets_target = f"recall >= {double(recall_target)}"
    candidate = f"struct(threshold, precision, recall, f2, {meets_target} AS meets_recall_target)"
    fallback = record(
        threshold=double(FALLBACK_THRESHOLD),
        precision="0D",
        recall="0D",
        f2="0D",
        meets_recall_target="false",
    )
    best_expr = f"IF(max(f2) > 0, max_by({candidate}, struct({meets_target}, f2, -threshold)), {fallback})"
    return aggregate_by(sweep, best=best_expr).select("best.*")


def precision_at_recall(
    curve: DataFrame, recall_target: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ROC AUC and its highest-precision threshold that meets ``recall_target``."""
    eligible_expr = f"IF(recall >= {double(recall_target)}, struct(precision, threshold, recall), NULL)"
    best_df = aggregate_by(
        curve, group_cols, roc_auc=ROC_AUC, best=f"max({eligible_expr})"
    )
    return best_df.select(
        *group_cols, "roc_auc", "best.threshold", "best.precision", "best.recall"
    )


def calibration_bins(
    df: DataFrame, score_type_col: str, score_col: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean score and positive fraction in equal-width, right-closed bins for each score type.

    Empty bins are omitted, as are score types with a constant score, which have no calibration curve.
    """
    binned_df = with_columns(
        df, bin=f"CAST(greatest(ceil({num_bins} * {score_col}), 1) AS INT)"
    )
    summary = aggregate_by(
        binned_df,
        [score_type_col, "bin"],
        flights="count(*)",
        mean_score=f"avg({score_col})",
        positive_fraction=f"avg({LABEL})",
        _low=f"min({score_col})",
        _high=f"max({score_col})",
    )
    score_varies = f"min(_low) OVER (PARTITION BY {score_type_col}) < max(_high) OVER (PARTITION BY {score_type_col})"
    return (
        with_columns(summary, _varies=score_varies)
        .filter("_varies")
        .drop("_low", "_high", "_varies")
    )
