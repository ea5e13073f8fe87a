"""Jobs that score, rank and summarise flights without a trained model.

These use the hand-weighted index in place of the model probability, so they need no training history
and provide a baseline for the model. The underlying operators accept any score.
"""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.operators import insights, scenarios, scoring
from rampwatch.operators.features import build_labelled_flights
from rampwatch.operators.ordering import feature_rank_sort_keys, rank_features
from rampwatch.operators.rules import DEFAULT_RULES, DifficultyRules
from rampwatch.operators.splits import TemporalSplit
from rampwatch.plans.features import read_labelled_flights
from rampwatch.schema import (
    BLENDED,
    BOOST,
    CLASS,
    DEPARTURE,
    FLIGHT_KEY,
    INDEX,
    LABEL,
    PREDICTION,
    PROBABILITY,
)
from rampwatch.sources.feeds import read_feeds
from rampwatch.sources.outputs import OutputFolder

DELTAS_RESULT = "driver_deltas"


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all flights in ``data_dir`` and score them by difficulty index."""
    return scoring.score_by_index(read_labelled_flights(spark, data_dir))


def read_scored_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of :func:`read_scored`, filtering out other days before aggregation."""
    feeds = read_feeds(spark, data_dir)
    return scoring.score_by_index(
        build_labelled_flights(
            feeds.where_day(TemporalSplit.of(feeds.flights).is_training)
        )
    )


def read_scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout split of :func:`read_scored`, filtering out other days before aggregation."""
    feeds = read_feeds(spark, data_dir)
    return scoring.score_by_index(
        build_labelled_flights(
            feeds.where_day(TemporalSplit.of(feeds.flights).is_holdout)
        )
    )


def hardest_flights_per_day(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each day's top ``count`` flights by difficulty index, with human-readable reasons."""
    top_flights = scoring.get_hardest_flights_per_day(
        read_labelled_flights(spark, data_dir), count
    )
    return top_flights.select(
        *FLIGHT_KEY, "daily_rank", INDEX, LABEL, "difficulty_trigger_reason"
    )


def blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's rule-boosted score, alert flag and difficulty class."""
    return read_scored(spark, data_dir).select(
        *FLIGHT_KEY, PROBABILITY, BOOST, BLENDED, PREDICTION, CLASS
    )


def daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's rank and percentile within its day, so staff can prioritise."""
    columns = [*FLIGHT_KEY, DEPARTURE, BLENDED]
    ranked = scoring.rank_within_days(read_scored(spark, data_dir).select(*columns))
    return ranked.select(*columns, "difficulty_percentile", "daily_rank")


def write_driver_deltas(scored: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the differences in feature means between Difficult and Easy flights, largest first."""
    return outputs.write_csv(
        DELTAS_RESULT, insights.driver_deltas(scored), feature_rank_sort_keys("delta")
    )


def driver_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and rank the mean differences between Difficult and Easy flights for six operational features."""
    deltas = write_driver_deltas(
        read_scored(spark, data_dir), OutputFolder.at(spark, output_dir)
    )
    return rank_features(deltas, "delta")


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for Difficult, Medium and Easy flights."""
    return insights.class_profile(read_scored(spark, data_dir))


def daily_class_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of alerts and of flights in each difficulty class."""
    return insights.daily_class_volume(read_scored(spark, data_dir))


def turn_buffer_what_if(
    spark: SparkSession,
    data_dir: str,
    extra_minutes: int = scenarios.EXTRA_MINUTES,
    rules: DifficultyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count difficulty label changes per station if scheduled turns were ``extra_minutes`` longer."""
    return scenarios.count_label_changes(
        build_labelled_flights(read_feeds(spark, data_dir), rules=rules),
        extra_minutes,
        rules,
    )
