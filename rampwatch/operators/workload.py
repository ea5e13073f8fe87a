"""Per-flight workload features: passenger and bag loads, load ratios, and fleet and route flags."""

from pyspark.sql import DataFrame

from rampwatch.functions.literals import double, quoted, text
from rampwatch.functions.logic import as_int_flag
from rampwatch.functions.numeric import safe_divide
from rampwatch.operators.frames import (
    union_by_name,
    with_columns,
    null_safe_join,
    select_columns,
    aggregate_by,
)
from rampwatch.schema import DESTINATION, FLIGHT_KEY

HOME_COUNTRY = "US"

# Twin-aisle aircraft families, matched as prefixes of ``fleet_type``.
WIDE_BODY_FAMILIES = ("B747", "B767", "B777", "B787", "A330", "A340", "A350", "A380")

# Weight of each booking share in a flight's booking pressure index.
PRESSURE_WEIGHTS = {
    "share_short_lead_pnr": 0.6,
    "share_ultra_short_lead_pnr": 1.2,
    "share_basic_economy_pnr": 0.3,
}

# A flight is flagged for transfer pressure when either ratio meets or exceeds its threshold.
TRANSFER_PRESSURE_THRESHOLDS = {"transfer_ratio": 0.7, "transfer_bags_per_pax": 0.5}


def combine_load_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge per-flight summaries into one row per flight key.

    This is cheap because the summaries are already partitioned by that key. The flights, whose join
    key can be skewed, then need a single join instead of one per summary.
    """
    unioned = union_by_name(summaries)
    agg_exprs = {
        name: f"max({quoted(name)})"
        for name in unioned.columns
        if name not in FLIGHT_KEY
    }
    return aggregate_by(unioned, FLIGHT_KEY, **agg_exprs)


def attach_loads(flights: DataFrame, loads: DataFrame) -> DataFrame:
    """Left join loads onto flights. Missing counts and bag ratios default to 0; missing shares stay null."""
    count_cols = [
        name
        for name, dtype in loads.dtypes
        if dtype == "bigint" and name not in FLIGHT_KEY
    ]
    fill_exprs = {
        name: f"coalesce({quoted(name)}, 0)"
        for name in (*count_cols, "transfer_ratio", "hot_transfer_ratio")
    }
    return with_columns(
        null_safe_join(flights, loads, FLIGHT_KEY, "left"), **fill_exprs
    )


def attach_countries(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the destination's country. Duplicate airport codes produce duplicate flight rows."""
    countries = select_columns(
        airports,
        **{DESTINATION: "airport_iata_code"},
        arrival_country_code="iso_country_code",
    )
    return null_safe_join(flights, countries, [DESTINATION], "left")


def add_workload_ratios(flights: DataFrame) -> DataFrame:
    """Add load ratios per seat, passenger and booking, and the booking pressure index."""
    return with_columns(
        flights,
        load_factor=safe_divide("total_pax", "total_seats"),
        bags_per_pax=safe_divide("total_bags", "total_pax"),
        transfer_bags_per_pax=safe_divide("all_transfer_bags", "total_pax"),
        hot_transfer_bags_per_pax=safe_divide("hot_transfer_bags", "total_pax"),
        ssr_per_pnr=safe_divide("total_ssr_requests", "total_pnr", 0),
        child_ratio=safe_divide("pnrs_with_children", "total_pax", 0),
        stroller_ratio=safe_divide("pnrs_with_strollers", "total_pax", 0),
        pnr_pressure_index=" + ".join(
            f"{double(weight)} * {name}" for name, weight in PRESSURE_WEIGHTS.items()
        ),
    )


def add_fleet_and_route_flags(
    flights: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Add carrier type, wide-body, international and transfer pressure flags, and load interaction features."""
    pressure_condition = " OR ".join(
        f"{name} >= {double(threshold)}"
        for name, threshold in TRANSFER_PRESSURE_THRESHOLDS.items()
    )
    flagged = with_columns(
        flights,
        carrier_mainline_flag=as_int_flag("lower(carrier) = 'mainline'"),
        carrier_express_flag=as_int_flag("lower(carrier) = 'express'"),
        is_wide_body=as_int_flag(
            " OR ".join(
                f"startswith(fleet_type, {text(family)})"
                for family in WIDE_BODY_FAMILIES
            )
        ),
        is_international=as_int_flag(f"arrival_country_code != {text(home_country)}"),
        transfer_pressure_flag=as_int_flag(pressure_condition),
    )
    return with_columns(
        flagged,
        international_service_intensity="is_international * ssr_per_pnr",
        wide_body_load_factor="is_wide_body * coalesce(load_factor, 0D)",
    )
