"""What-if analysis of longer scheduled ground times."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from rampwatch.functions.literals import array, double, record, text
from rampwatch.functions.statistics import sum_if
from rampwatch.operators.flights import add_turn_margins
from rampwatch.operators.frames import (
    with_columns,
    null_safe_join,
    select_columns,
    aggregate_by,
)
from rampwatch.operators.ordering import (
    MEDIAN,
    compute_cumulative_distribution,
    quantile,
)
from rampwatch.operators.rules import DEFAULT_RULES, DifficultyRules, apply_rules
from rampwatch.schema import BLENDED, GROUND_TIME, LABEL, ORIGIN

EXTRA_MINUTES = 15

# Ground time expression per scenario. The second extends short turns to 6/5 of the minimum, rounded up to whole minutes.
GROUND_TIME_SCENARIOS = {
    "add_15_minutes": f"{GROUND_TIME} + {EXTRA_MINUTES}L",
    "lift_ratio": (
        f"IF(minimum_turn_minutes > 0 AND 5L * {GROUND_TIME} < 6L * minimum_turn_minutes,"
        f" (6L * minimum_turn_minutes + 4) DIV 5, {GROUND_TIME})"
    ),
}


def with_ground_time(
    features: DataFrame, ground_time_expr: str, rules: DifficultyRules
) -> DataFrame:
    """Set the scheduled ground time and recompute dependent columns. Pass the ``rules`` used to build ``features``."""
    return (
        with_columns(features, **{GROUND_TIME: ground_time_expr})
        .transform(add_turn_margins)
        .transform(apply_rules, rules)
    )


def count_label_changes(
    features: DataFrame,
    extra_minutes: int = EXTRA_MINUTES,
    rules: DifficultyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the difficult labels that ``extra_minutes`` of ground time would remove and add per station.

    Extra time can make a flight difficult by moving a very short buffer into the band that scores points.
    """
    relabelled = with_ground_time(
        with_columns(features, _was=LABEL), f"{GROUND_TIME} + {extra_minutes}L", rules
    )
    return aggregate_by(
        relabelled,
        [ORIGIN],
        flights="count(*)",
        difficult_before="count_if(_was = 1)",
        difficult_after=f"count_if({LABEL} = 1)",
        relieved=f"count_if(_was > {LABEL})",
        worsened=f"count_if(_was < {LABEL})",
    )


def compute_score_shifts(
    features: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    threshold: float,
    scenarios: Mapping[str, str] = GROUND_TIME_SCENARIOS,
    rules: DifficultyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the change in median blended score and alert rate for the flights each scenario affects.

    Each affected flight is exploded into a before and an after row, so ``score_fn`` runs in a single pass.
    """
    scenario_structs = array(
        record(scenario=text(name), _proposed=expr) for name, expr in scenarios.items()
    )
    changed = features.selectExpr("*", f"inline({scenario_structs})").filter(
        f"_proposed != {GROUND_TIME}"
    )
    exploded = with_columns(changed, phase="explode(array('before', 'after'))")
    rescored = score_fn(
        with_ground_time(
            exploded, f"IF(phase = 'after', _proposed, {GROUND_TIME})", rules
        )
    )
    phase_metrics = aggregate_by(
        compute_cumulative_distribution(rescored, BLENDED, ["scenario", "phase"]),
        ["scenario", "phase"],
        median=quantile(MEDIAN),
        alert_rate=f"{sum_if(f'value >= {double(threshold)}', 'weight')} / sum(weight)",
    )
    metric_exprs = {}
    for name in ("median", "alert_rate"):
        before, after = (
            f"max(IF(phase = {text(phase)}, {name}, NULL))"
            for phase in ("before", "after")
        )
        metric_exprs |= {
            f"{name}_before": before,
            f"{name}_after": after,
            f"{name}_shift": f"{after} - {before}",
        }

    count_structs = array(
        record(
            scenario=text(name),
            flights="count(*)",
            changed_flights=f"count_if({expr} != {GROUND_TIME})",
        )
        for name, expr in scenarios.items()
    )
    flight_counts = select_columns(
        aggregate_by(features, reach=count_structs), scenario="explode(reach)"
    ).select("scenario.*")
    return null_safe_join(
        flight_counts,
        aggregate_by(phase_metrics, ["scenario"], **metric_exprs),
        ["scenario"],
        "left",
    )
