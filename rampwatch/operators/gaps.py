"""Impute missing bag and booking features from each route's historical rates."""

from pyspark.sql import DataFrame

from rampwatch.functions.numeric import safe_divide
from rampwatch.operators.frames import (
    broadcast_if_small,
    with_columns,
    null_safe_join,
    select_columns,
    aggregate_by,
)
from rampwatch.operators.rules import DEFAULT_RULES, DifficultyRules, add_label
from rampwatch.schema import DAY, DESTINATION, FLIGHT_KEY, LABEL, ORIGIN

ROUTE_DAY_KEY = (ORIGIN, DESTINATION, DAY)
HISTORY_COUNTS = ("total_bags", "all_transfer_bags", "total_pnr", "total_ssr_requests")


def compute_historical_route_rates(features: DataFrame) -> DataFrame:
    """Compute transfer and request rates per route and day over all prior days.

    A rate is null if there are no prior bags or bookings to divide by. Duplicate flights count once.
    Counts are aggregated by day first, so each window partition has one row per calendar day.
    """
    flights = (
        features.filter(f"{DAY} IS NOT NULL")
        .select(*FLIGHT_KEY, *HISTORY_COUNTS)
        .distinct()
    )
    daily_totals = aggregate_by(
        flights, ROUTE_DAY_KEY, **{name: f"sum({name})" for name in HISTORY_COUNTS}
    )
    route_window = f"PARTITION BY {ORIGIN}, {DESTINATION} ORDER BY {DAY}"
    over_prior_days = (
        f"OVER ({route_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return select_columns(
        with_columns(
            daily_totals,
            **{name: f"sum({name}) {over_prior_days}" for name in HISTORY_COUNTS},
        ),
        *ROUTE_DAY_KEY,
        usual_transfers=safe_divide("all_transfer_bags", "total_bags"),
        usual_requests=safe_divide("total_ssr_requests", "total_pnr"),
    )


def impute_from_route_history(
    features: DataFrame, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Impute historical route rates for flights with no bags or no bookings, then recompute the label.

    ``bags_filled`` and ``requests_filled`` flag imputed rows, and ``label_before`` holds the original
    label. Imputed rates are never used to impute other flights. ``features`` is read twice, so pass
    a materialized DataFrame.
    """
    flagged = with_columns(
        null_safe_join(
            features,
            broadcast_if_small(compute_historical_route_rates(features)),
            ROUTE_DAY_KEY,
            "left",
        ),
        bags_filled="total_bags = 0 AND usual_transfers IS NOT NULL",
        requests_filled="total_pnr = 0 AND usual_requests IS NOT NULL",
        label_before=LABEL,
    )
    imputed = with_columns(
        flagged,
        transfer_ratio="IF(bags_filled, usual_transfers, transfer_ratio)",
        ssr_per_pnr="IF(requests_filled, usual_requests, ssr_per_pnr)",
    )
    return add_label(imputed.drop("usual_transfers", "usual_requests"), rules)
