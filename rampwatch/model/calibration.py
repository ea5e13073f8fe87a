"""Isotonic calibration: a non-decreasing mapping from model scores to observed positive rates."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from rampwatch.functions.literals import double
from rampwatch.functions.numeric import clip, search_sorted_right, safe_divide, unit
from rampwatch.operators.frames import (
    broadcast_if_small,
    with_columns,
    null_safe_join,
    aggregate_by,
)
from rampwatch.operators.ordering import SEQUENCE_ID, sort_into_partitions
from rampwatch.schema import DAY, LABEL


def _count_outcomes_by_score(
    df: DataFrame, score_col: str, *group_cols: str
) -> DataFrame:
    """Count flights and positives per distinct score. This is sufficient for fitting and collapses ties into one row."""
    counts_df = aggregate_by(
        df,
        [*group_cols, score_col],
        flights="count(*)",
        positives=f"count_if({LABEL} = 1)",
    )
    return counts_df.withColumnRenamed(score_col, "score").filter("score IS NOT NULL")


def _fit_isotonic(
    counts_df: DataFrame, feature_col: str, rate_expr: str = "positives / flights"
) -> IsotonicRegressionModel:
    """Fit an isotonic regression. MLlib pools each range of ``feature_col`` in its own task, then merges the results."""
    return IsotonicRegression(
        featuresCol=feature_col, labelCol="rate", weightCol="flights"
    ).fit(with_columns(counts_df, rate=rate_expr))


@dataclass(frozen=True)
class Calibration:
    """A fitted calibration map, linearly interpolated between fitted scores and constant outside their range."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, df: DataFrame, score_col: str) -> "Calibration":
        """Fit to the label by least squares, weighting all rows with a non-null score equally."""
        return cls(_fit_isotonic(_count_outcomes_by_score(df, score_col), "score"))

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the calibrated ``score_col`` as ``output_col``; null if the score is null or the model is empty."""
        if len(self.model.boundaries) == 0:
            return with_columns(df, **{output_col: double(None)})
        calibrated_df = self.model.transform(
            df, {self.model.featuresCol: score_col, self.model.predictionCol: "_mapped"}
        )
        return with_columns(calibrated_df, **{output_col: clip("_mapped", 0, 1)}).drop(
            "_mapped"
        )


def _fit_weekly_calibration_maps(sorted_counts_df: DataFrame) -> DataFrame:
    """Return each week's ``fit_flights`` and its map's constant steps as ``lows``, ``highs`` and ``levels``.

    A single fit covers all weeks. They are concatenated, with each week's rates offset above the previous week's,
    so pooling never crosses a week boundary. The fit only identifies the steps; their levels come from the counts.
    Levels are distinct fractions, so n flights yield at most about n ** (2 / 3) steps, and usually far fewer.
    """
    indexed_df = with_columns(sorted_counts_df, place=f"CAST({SEQUENCE_ID} AS DOUBLE)")
    pooled_df = _fit_isotonic(
        indexed_df, "place", "unix_date(week_start) + positives / flights"
    ).transform(indexed_df)
    step_expr = "struct(min(score) AS lows, max(score) AS highs, sum(positives) / sum(flights) AS levels)"
    steps_df = aggregate_by(
        pooled_df, ["week_start", "prediction"], step=step_expr, flights="sum(flights)"
    )
    maps_df = aggregate_by(
        steps_df,
        ["week_start"],
        fit_flights="sum(flights)",
        steps="sort_array(collect_list(step))",
    )
    return maps_df.select(
        "week_start", "fit_flights", "steps.lows", "steps.highs", "steps.levels"
    )


def weekly_recalibration(flights: DataFrame, score_col: str) -> DataFrame:
    """Return weekly Brier scores for ``score_col``, before and after calibrating on the previous week."""
    dated_df = with_columns(
        flights.filter(f"{DAY} IS NOT NULL"),
        week_start=f"date_sub({DAY}, weekday({DAY}))",
    )
    counts_df = sort_into_partitions(
        _count_outcomes_by_score(dated_df, score_col, "week_start"),
        ["week_start", "score"],
    )
    lagged_maps_df = with_columns(
        _fit_weekly_calibration_maps(counts_df), week_start="date_add(week_start, 7)"
    )
    joined_df = null_safe_join(
        counts_df, broadcast_if_small(lagged_maps_df), ["week_start"]
    )

    lower_index = "greatest(reached - 1, 0)"
    upper_index = "least(reached, size(levels) - 1)"
    interpolation_weight = unit(
        safe_divide(
            f"score - highs[{lower_index}]",
            f"lows[{upper_index}] - highs[{lower_index}]",
        )
    )
    calibrated_df = with_columns(
        with_columns(joined_df, reached=search_sorted_right("lows", "score")),
        probability=f"levels[{lower_index}] + (levels[{upper_index}] - levels[{lower_index}]) * {interpolation_weight}",
    )

    def build_brier_expr(prediction_col: str) -> str:
        return f"sum(positives * pow(1 - {prediction_col}, 2) + (flights - positives) * pow({prediction_col}, 2)) / sum(flights)"

    return aggregate_by(
        calibrated_df,
        ["week_start", "fit_flights"],
        flights="sum(flights)",
        positive_rate="sum(positives) / sum(flights)",
        mean_probability="sum(flights * probability) / sum(flights)",
        brier_before=build_brier_expr("score"),
        brier_after=build_brier_expr("probability"),
    )
