"""Production model monitoring: rolling performance metrics and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rampwatch.functions.literals import double
from rampwatch.functions.logic import as_int_flag, is_true
from rampwatch.functions.numeric import safe_divide
from rampwatch.functions.times import date_filter
from rampwatch.operators.evaluation import curve_metrics, score_curve
from rampwatch.operators.frames import (
    with_columns,
    collect_distinct_days,
    select_columns,
    aggregate_by,
    unpivot,
)
from rampwatch.operators.ordering import (
    ascending_nulls_last,
    add_running_totals,
    sort_into_partitions,
)
from rampwatch.schema import BLENDED, DAY, LABEL, SPLIT
from rampwatch.session import checkpoint

WINDOW_DAYS = 7
MIN_ROC_AUC = 0.85
MIN_PR_AUC = 0.80

MONITORED_FEATURES = (
    "positive_arrival_delay",
    "departure_minutes_from_midnight",
    "station_departure_rank_pct",
)
DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001


def compute_rolling_metrics(
    scored: DataFrame,
    threshold: float,
    score_col: str = BLENDED,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute metrics and a recalibration flag over the ``window_days`` days ending on each day.

    Rows are pre-aggregated to counts per day, score and label before being exploded into windows.
    """
    daily_counts = checkpoint(
        aggregate_by(
            scored.filter(f"{DAY} IS NOT NULL"),
            [DAY, score_col, LABEL],
            copies="count(*)",
        )
    )
    windows = with_columns(
        daily_counts,
        window_end=f"explode(transform(sequence(0, {window_days - 1}), lag -> date_add({DAY}, lag)))",
    )
    observed_windows = windows.filter(
        date_filter("window_end", collect_distinct_days(daily_counts))
    )
    metrics = curve_metrics(
        score_curve(observed_windows, score_col, ["window_end"], copies="copies"),
        threshold,
        ["window_end"],
    )
    low_roc = is_true(f"roc_auc < {double(MIN_ROC_AUC)}")
    low_pr = f"pr_auc < {double(MIN_PR_AUC)}"
    return select_columns(
        metrics.withColumnsRenamed(
            {"positive_count": "positives", "false_negatives": "missed"}
        ),
        *("window_end", "flights", "positives", "missed", "roc_auc", "pr_auc"),
        low_roc_auc=low_roc,
        low_pr_auc=low_pr,
        recalibrate=f"{low_roc} OR {low_pr}",
    )


def compute_feature_drift(
    split_df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for the holdout against the training deciles.

    A decile edge is below a value if and only if enough training values are, so bins are derived
    from cumulative counts without computing the edges. Nulls get their own bin.
    """
    values = unpivot(
        split_df, [SPLIT], "feature", "value", {name: name for name in features}
    )
    counts = aggregate_by(
        values,
        ["feature", "value"],
        train=f"count_if({SPLIT} = 'train')",
        holdout=f"count_if({SPLIT} = 'test')",
        known=f"count_if({SPLIT} = 'train' AND value IS NOT NULL)",
    )
    partitioned = sort_into_partitions(counts, ascending_nulls_last("feature", "value"))
    edges_below = " + ".join(
        as_int_flag(f"{edge} * known_total <= {DRIFT_BINS} * (known_through - known)")
        for edge in range(1, DRIFT_BINS)
    )
    binned = with_columns(
        add_running_totals(partitioned, ["feature"], ["train", "holdout", "known"]),
        bin=f"IF(value IS NULL, NULL, {edges_below})",
    )
    total_aliases = {"train_total": "train_flights", "holdout_total": "holdout_flights"}
    bin_shares = aggregate_by(
        binned,
        ["feature", *total_aliases, "bin"],
        before=f"greatest({safe_divide('sum(train)', 'train_total')}, {double(MIN_BIN_SHARE)})",
        after=f"greatest({safe_divide('sum(holdout)', 'holdout_total')}, {double(MIN_BIN_SHARE)})",
    )
    psi = aggregate_by(
        bin_shares,
        ["feature", *total_aliases],
        stability_index="sum((after - before) * ln(after / before))",
    )
    return psi.withColumnsRenamed(total_aliases)
