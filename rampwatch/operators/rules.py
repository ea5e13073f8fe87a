"""Rule-based difficulty scoring: index, points, label and human-readable reasons."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from rampwatch.functions.literals import double, text
from rampwatch.functions.logic import band, as_int_flag, is_true
from rampwatch.functions.numeric import fill_missing, smoothstep, unit
from rampwatch.operators.frames import with_columns
from rampwatch.schema import BOOST, BUFFER, FORECAST, POINTS

# (weight, SQL expression) for each index component. An expression equals 1 at maximum stress.
INDEX_COMPONENTS = (
    (0.4, "positive_departure_delay / 30"),
    (0.2, "ssr_per_pnr / 0.2D"),
    (0.2, "transfer_bags_per_pax / 0.6D"),
    (0.1, f"IF(turn_shortfall_flag, 1D, 1 - {BUFFER} / 60)"),
    (0.1, "1 - actual_ground_to_scheduled_ratio"),
)

# Maximum boost that the rules can add to a probability.
MAX_BOOST = 0.2

# (start, signed width) for each boost input. Its ramp goes from 0 at start to 1 at start + width.
BOOST_RAMPS = {
    BUFFER: (20, -10),
    "transfer_ratio": (0.45, 0.15),
    "ssr_per_pnr": (0.10, 0.05),
    "pnr_pressure_index": (0.5, 0.2),
    POINTS: (3, 2),
}

# Lower bound of each delay severity, in minutes. Shorter delays count as on time.
LATE_MINUTES = 15
SEVERITY_LOWER_BOUNDS = {LATE_MINUTES: "minor", 30: "moderate", 90: "major"}


@dataclass(frozen=True)
class DifficultyRules:
    """Thresholds for the difficulty label.

    Each band is a half-open interval ``[lower, upper)`` worth two points.
    Values beyond a band's high-stress end are handled by the acute triggers instead.
    """

    tight_buffer: tuple[int, int] = (10, 20)
    heavy_transfer: tuple[float, float] = (0.45, 0.6)
    heavy_service: tuple[float, float] = (0.10, 0.15)
    booking_pressure: float = 0.5
    watch_points: int = 3
    difficult_points: int = 5
    delay_risk_minutes: int = 25

    @classmethod
    def from_json(cls, overrides: Mapping[str, Any]) -> "DifficultyRules":
        """Build rules from JSON overrides of the defaults, converting list-valued bands to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULT_RULES = DifficultyRules()


def add_difficulty_index(flights: DataFrame) -> DataFrame:
    """Add a weighted sum of the five index components, in [0, 1]. It is null if the delay or buffer is null."""
    weighted_sum = " + ".join(
        f"{double(weight)} * {unit(component)}"
        for weight, component in INDEX_COMPONENTS
    )
    has_null_input = f"positive_departure_delay IS NULL OR {BUFFER} IS NULL"
    return with_columns(
        flights, difficulty_index=f"IF({has_null_input}, NULL, {unit(weighted_sum)})"
    )


def add_label(flights: DataFrame, rules: DifficultyRules = DEFAULT_RULES) -> DataFrame:
    """Label a flight difficult if it meets an acute trigger or the points threshold. Delays are not used."""

    def in_range(column: str, bounds: tuple[float, float]) -> str:
        return f"{column} >= {double(bounds[0])} AND {column} < {double(bounds[1])}"

    point_rules = [
        (2, in_range(BUFFER, rules.tight_buffer)),
        (2, in_range("transfer_ratio", rules.heavy_transfer)),
        (2, in_range("ssr_per_pnr", rules.heavy_service)),
        (1, f"pnr_pressure_index > {double(rules.booking_pressure)}"),
        (1, "is_international = 1 OR is_wide_body = 1"),
    ]
    evaluated = with_columns(
        flights,
        difficulty_points=" + ".join(
            f"IF({condition}, {points}, 0)" for points, condition in point_rules
        ),
        acute_turn=is_true(
            f"{BUFFER} < {rules.tight_buffer[0]} AND transfer_ratio > {double(rules.heavy_transfer[1])}"
        ),
        acute_service=is_true(f"ssr_per_pnr > {double(rules.heavy_service[1])}"),
    )
    is_difficult = (
        f"acute_turn OR acute_service OR {POINTS} >= {rules.difficult_points}"
    )
    return with_columns(evaluated, difficulty_actual_flag=as_int_flag(is_difficult))


def watch_condition_expr(rules: DifficultyRules = DEFAULT_RULES) -> str:
    """Build a predicate for flights with at least ``watch_points`` but fewer than ``difficult_points``."""
    return f"({POINTS} >= {rules.watch_points} AND {POINTS} < {rules.difficult_points})"


def delay_risk_source_expr(flights: DataFrame) -> str:
    """Return the external forecast column if it is in the schema, otherwise the actual delay column."""
    return FORECAST if FORECAST in flights.columns else "positive_departure_delay"


def add_reasons(
    flights: DataFrame, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Add human-readable trigger reasons, a delay risk flag and delay severity to labelled flights."""
    at_risk = f"{fill_missing(delay_risk_source_expr(flights), 0)} > {rules.delay_risk_minutes}"
    buffer_threshold = rules.tight_buffer[0]
    transfer_threshold = rules.heavy_transfer[1]
    # Map each condition to the message shown to staff.
    messages = {
        "acute_turn": text(
            f"Acute turn stress (<{buffer_threshold}m buffer & transfer >{transfer_threshold})"
        ),
        "acute_service": text(f"Acute service stress (SSR >{rules.heavy_service[1]})"),
        f"{POINTS} >= {rules.difficult_points}": f"concat('Compounded risk (points=', {POINTS}, ')')",
        watch_condition_expr(rules): f"concat('Difficulty points score ', {POINTS})",
        at_risk: text(f"Delay risk >{rules.delay_risk_minutes}m (secondary)"),
    }
    matched_messages = ", ".join(
        f"IF({condition}, {message}, NULL)" for condition, message in messages.items()
    )
    return with_columns(
        flights,
        delay_risk_secondary_flag=as_int_flag(at_risk),
        difficulty_trigger_reason=f"IF({' OR '.join(messages)}, concat_ws(', ', {matched_messages}), 'None')",
        delay_severity=band(
            "positive_departure_delay", SEVERITY_LOWER_BOUNDS, "on_time"
        ),
    )


def apply_rules(
    flights: DataFrame, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Add the difficulty index, label and reasons to flights that already have workload features."""
    return (
        flights.transform(add_difficulty_index)
        .transform(add_label, rules)
        .transform(add_reasons, rules)
    )


def add_rule_boost(flights: DataFrame, max_boost: float = MAX_BOOST) -> DataFrame:
    """Add a boost that rises smoothly as a flight nears any rule threshold, so borderline flights still rank high.

    A short buffer counts only in combination with transfers, as in the acute trigger. Null inputs contribute nothing.
    """

    def ramp_expr(column: str) -> str:
        start, width = BOOST_RAMPS[column]
        return smoothstep(f"({column} - {double(start)}) / {double(width)}")

    proximity_exprs = [
        ramp_expr("ssr_per_pnr"),
        ramp_expr("pnr_pressure_index"),
        f"{ramp_expr(BUFFER)} * {ramp_expr('transfer_ratio')}",
    ]
    if POINTS in flights.columns:
        proximity_exprs.append(ramp_expr(POINTS))
    boosted = with_columns(
        flights,
        rule_based_boost=f"{double(max_boost)} * greatest({', '.join(proximity_exprs)})",
    )
    return with_columns(boosted, rule_based_flag=as_int_flag(f"{BOOST} > 0"))
