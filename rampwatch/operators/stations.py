"""Metrics per departure station. Partial sums and fixed-size sketches limit skew from hub stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rampwatch.functions.literals import array, double
from rampwatch.operators.bags import BAG_TAG_COL
from rampwatch.operators.bookings import LEAD_TIME_COL
from rampwatch.operators.frames import (
    union_by_name,
    with_columns,
    aggregate_by,
    unpivot,
)
from rampwatch.schema import DAY, DELAY, FLIGHT_KEY, LABEL, ORIGIN

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog distinct counts use 2 ** SKETCH_BITS registers, for a standard error of 0.8%.
SKETCH_BITS = 14

PROFILED_FEATURES = (DELAY, "load_factor", "ssr_per_pnr")


def compute_daypart_workload(features: DataFrame) -> DataFrame:
    """Aggregate workload per station, day and daypart. Duplicate flights count once."""
    workload_exprs = {
        "difficult_flights": LABEL,
        "passengers": "total_pax",
        "bags": "total_bags",
        "hot_transfer_bags": "hot_transfer_bags",
        "unaccompanied_minor_bookings": "ssr_unaccompanied_minor",
        "wheelchair_bookings": "ssr_airport_wheelchair + ssr_manual_wheelchair + ssr_electric_wheelchair",
    }
    flights = aggregate_by(
        features,
        [*FLIGHT_KEY, "departure_daypart"],
        **{name: f"max({expr})" for name, expr in workload_exprs.items()},
    )
    return aggregate_by(
        flights,
        [ORIGIN, DAY, "departure_daypart"],
        flights="count(*)",
        **{name: f"sum({name})" for name in workload_exprs},
    )


def _percentile_exprs(value_col: str, percentiles: Sequence[int]) -> dict[str, str]:
    """Build aggregates named ``p<percentile>``. They share one expression, so Spark builds a single sketch."""
    sketch = f"percentile_approx({value_col}, {array(double(p / 100) for p in percentiles)}, {QUANTILE_ACCURACY})"
    return {
        f"p{percentile}": f"{sketch}[{index}]"
        for index, percentile in enumerate(percentiles)
    }


def estimate_feature_quantiles(
    features: DataFrame, columns: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Estimate quartiles and the 90th percentile per station and feature, with the exact count, min and max."""
    values = unpivot(
        features, [ORIGIN], "feature", "value", {name: name for name in columns}
    )
    return aggregate_by(
        values.filter("value IS NOT NULL"),
        [ORIGIN, "feature"],
        value_count="count(*)",
        min_value="min(value)",
        **_percentile_exprs("value", [25, 50, 75, 90]),
        max_value="max(value)",
    )


def estimate_lead_time_quantiles(bookings: DataFrame) -> DataFrame:
    """Estimate lead time p10, p50 and p90 per station, with total and late booking counts. Null lead times are excluded."""
    return aggregate_by(
        bookings.filter(f"{LEAD_TIME_COL} IS NOT NULL"),
        [ORIGIN],
        bookings="count(*)",
        short_lead_bookings="count_if(late_booking_flag)",
        **_percentile_exprs(LEAD_TIME_COL, [10, 50, 90]),
    )


def estimate_volumes(booking_rows: DataFrame, bag_rows: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct booking and bag tag counts per station."""

    def count_by_station(
        df: DataFrame, id_col: str, row_count_col: str, distinct_count_col: str
    ) -> DataFrame:
        # Hash the IDs first because the HLL sketch ignores empty strings.
        hashed = with_columns(
            df, _hash=f"IF({id_col} IS NULL, NULL, xxhash64({id_col}))"
        )
        distinct_count_expr = (
            f"hll_sketch_estimate(hll_sketch_agg(_hash, {SKETCH_BITS}))"
        )
        return aggregate_by(
            hashed,
            [ORIGIN],
            **{row_count_col: "count(*)", distinct_count_col: distinct_count_expr},
        )

    station_counts = union_by_name(
        [
            count_by_station(
                booking_rows, "record_locator", "booking_rows", "bookings"
            ),
            count_by_station(bag_rows, BAG_TAG_COL, "bag_rows", "bags"),
        ]
    )
    columns = ("booking_rows", "bag_rows", "bookings", "bags")
    return aggregate_by(
        station_counts,
        [ORIGIN],
        **{name: f"coalesce(max({name}), 0)" for name in columns},
    )
