"""Convert probabilities into operational outputs: alerts, difficulty classes and daily ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from rampwatch.functions.literals import double
from rampwatch.functions.logic import case_when, as_int_flag
from rampwatch.functions.numeric import unit
from rampwatch.operators.frames import with_columns
from rampwatch.operators.ordering import ascending_nulls_last, rank_descending_per_day
from rampwatch.operators.rules import (
    DEFAULT_RULES,
    DifficultyRules,
    add_rule_boost,
    watch_condition_expr,
)
from rampwatch.schema import (
    BLENDED,
    BOOST,
    DAY,
    DEPARTURE,
    DESTINATION,
    INDEX,
    LABEL,
    ORIGIN,
    PROBABILITY,
)

DEFAULT_THRESHOLD = 0.25
MEDIUM_SCORE_THRESHOLD = 0.5

_TIE_BREAKERS = ("company_id", "flight_number", ORIGIN, DESTINATION)


def blend_with_rules(
    flights: DataFrame,
    probability_col: str = PROBABILITY,
    rules: DifficultyRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the rule boost to a probability and assign each flight a difficulty class.

    Only the rule-based label makes a flight Difficult. Other flights are Medium if they have a high
    score or meet the watch condition, and Easy otherwise.
    """
    blended = with_columns(
        add_rule_boost(flights), **{BLENDED: unit(f"{probability_col} + {BOOST}")}
    )
    is_medium = f"{BLENDED} >= {double(MEDIUM_SCORE_THRESHOLD)} OR {watch_condition_expr(rules)}"
    class_cases = [(f"{LABEL} = 1", "'Difficult'"), (is_medium, "'Medium'")]
    return with_columns(blended, difficulty_class=case_when(class_cases, "'Easy'"))


def add_predictions(
    scored: DataFrame, threshold: float, score: str = BLENDED
) -> DataFrame:
    """Predict 1 for every flight whose score is at least ``threshold``."""
    return with_columns(
        scored, difficulty_prediction=as_int_flag(f"{score} >= {double(threshold)}")
    )


def score_by_index(
    flights: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rules: DifficultyRules = DEFAULT_RULES,
) -> DataFrame:
    """Score flights without a model, using the difficulty index as the probability (0 if null)."""
    with_probability = with_columns(flights, **{PROBABILITY: f"coalesce({INDEX}, 0D)"})
    return add_predictions(blend_with_rules(with_probability, rules=rules), threshold)


def rank_within_days(
    scored: DataFrame, score: str = BLENDED, without: Sequence[str] = ()
) -> DataFrame:
    """Add ``daily_rank``, highest score first, and ``difficulty_percentile``. Both are null if the day is null.

    The output is ordered by day and rank, so it can be written without another sort.
    Columns in ``without`` are dropped, which does not affect the ranks.
    """
    tie_breakers = [*_TIE_BREAKERS, DEPARTURE]
    return rank_descending_per_day(
        scored, score, DAY, "difficulty_percentile", "daily_rank", tie_breakers, without
    )


def get_hardest_flights_per_day(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` flights by difficulty index, numbered by ``daily_rank``.

    Spark pushes window limits of up to 1,000 below the shuffle, so a whole day is never shuffled to
    one task. For larger limits use :func:`rank_within_days`.
    """
    sort_keys = [
        desc(INDEX),
        *ascending_nulls_last(*_TIE_BREAKERS, "difficulty_trigger_reason"),
    ]
    ranked = flights.filter(f"{DAY} IS NOT NULL AND {INDEX} IS NOT NULL").withColumn(
        "daily_rank", row_number().over(Window.partitionBy(DAY).orderBy(*sort_keys))
    )
    return with_columns(
        ranked.filter(f"daily_rank <= {top_n}"), daily_rank="CAST(daily_rank AS BIGINT)"
    )
