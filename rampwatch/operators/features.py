"""Build the feature table in three tiers so that each job computes only the features it needs.

* :func:`build_labelled_flights` computes the features that depend on a single flight.
* :func:`build_model_features` adds daily schedule positions, which requires sorting the flights.
* :func:`build_master_features` adds the daily difficulty index percentile, which requires a materialized table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from rampwatch.operators import bags, bookings, service_requests, workload
from rampwatch.operators.flights import add_flight_features, parse_times
from rampwatch.operators.frames import with_columns, select_columns, aggregate_by
from rampwatch.operators.ordering import rank_descending_per_day
from rampwatch.operators.rules import DEFAULT_RULES, DifficultyRules, apply_rules
from rampwatch.operators.schedule import add_schedule_positions
from rampwatch.schema import DAY, FEED_SCHEMAS, FLIGHT_KEY, INDEX
from rampwatch.session import checkpoint, run_concurrently

# Flights without bookings have zero counts but null shares, so one share column is retained to identify them.
_RETAINED_SHARE_COL = "share_pnr_with_strollers"

# Source columns from which the delays, time features, ratios and flags are derived.
_SOURCE_COLUMNS = (
    *FEED_SCHEMAS["flight_level"].names,
    *bookings.BOOKING_AGGREGATES,
    _RETAINED_SHARE_COL,
    "total_ssr_requests",
    "total_bags",
    *bags.BAG_TYPES,
    "arrival_country_code",
)


@dataclass(frozen=True)
class Feeds:
    """The five input DataFrames of the feature table."""

    flights: DataFrame
    bookings: DataFrame
    remarks: DataFrame
    bags: DataFrame
    airports: DataFrame

    def where_day(self, condition: str) -> "Feeds":
        """Filter the flight, booking and bag feeds to the days matching ``condition``.

        No feature spans multiple days, so this is equivalent to filtering the final feature table,
        but Spark cannot push that predicate down through the null-safe joins.
        """
        return replace(
            self,
            flights=self.flights.filter(condition),
            bookings=self.bookings.filter(condition),
            bags=self.bags.filter(condition),
        )


@dataclass(frozen=True)
class Rollups:
    """The booking, remark and bag feeds, aggregated to one row per flight key."""

    passengers: DataFrame  # bookings and their service requests
    bags: DataFrame

    @classmethod
    def of(
        cls, feeds: Feeds, request_types: Sequence[str] = (), by_flight: bool = True
    ) -> "Rollups":
        """Build the roll-up query plans, with a column for each of ``request_types`` in addition to the defaults.

        With ``by_flight``, bookings are counted first and then shuffled once by flight key, with skewed flights
        handled separately. Otherwise they are scanned only once but shuffled twice: by booking, then by flight.
        """

        def preaggregate(booking_rows: DataFrame) -> DataFrame:
            return service_requests.preaggregate_bookings(
                bookings.collapse_bookings(booking_rows), feeds.remarks
            )

        preaggregated_df = (
            bookings.roll_up_by_flight(feeds.bookings, preaggregate)
            if by_flight
            else preaggregate(feeds.bookings)
        )
        expanded_df = service_requests.expand_bookings_with_requests(
            preaggregated_df, feeds.remarks, unless="is_pool"
        )
        agg_exprs = {
            **bookings.BOOKING_FINAL_AGGREGATES,
            **service_requests.TYPE_COUNT_AGGREGATES,
        }
        totals_by_type = aggregate_by(
            expanded_df, [*FLIGHT_KEY, "is_request", "ssr_type"], **agg_exprs
        )
        booking_exprs = {
            name: f"max({name}) FILTER (WHERE NOT is_request)"
            for name in bookings.BOOKING_AGGREGATES
        }
        totals = aggregate_by(
            totals_by_type,
            FLIGHT_KEY,
            **booking_exprs,
            **service_requests.request_total_exprs(request_types),
        )
        return cls(totals, bags.summarise_bags(feeds.bags))

    @property
    def bookings(self) -> DataFrame:
        """The booking summary of each flight."""
        return bookings.add_booking_shares(
            self.passengers.select(*FLIGHT_KEY, *bookings.BOOKING_AGGREGATES)
        )

    def loads(self) -> DataFrame:
        """Combine the passenger and bag roll-ups into one row per flight key."""
        return workload.combine_load_summaries(
            bookings.add_booking_shares(self.passengers), self.bags
        )


def enrich_flights(
    flights: DataFrame,
    loads: DataFrame,
    airports: DataFrame,
    rules: DifficultyRules = DEFAULT_RULES,
) -> DataFrame:
    """Join loads and countries to flights, then add derived columns. Joining first keeps shuffled rows narrow."""
    return (
        flights.transform(workload.attach_loads, loads)
        .transform(workload.attach_countries, airports)
        .transform(_add_row_features)
        .transform(apply_rules, rules)
    )


def _add_row_features(loaded: DataFrame) -> DataFrame:
    return workload.add_fleet_and_route_flags(
        workload.add_workload_ratios(add_flight_features(loaded))
    )


def build_labelled_flights(
    feeds: Feeds, loads: DataFrame | None = None, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Lazily build feature rows without schedule positions. Pass ``loads`` to reuse existing roll-ups."""
    loads = Rollups.of(feeds, by_flight=False).loads() if loads is None else loads
    return enrich_flights(parse_times(feeds.flights), loads, feeds.airports, rules)


def _with_schedule_positions(flights: DataFrame) -> DataFrame:
    return add_schedule_positions(parse_times(flights))


def build_model_features(
    feeds: Feeds, loads: DataFrame | None = None, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Build feature rows with all model inputs and checkpoint them for reuse."""
    flights_with_positions, materialized_loads = run_concurrently(
        feeds.flights.sparkSession,
        partial(_with_schedule_positions, feeds.flights),
        lambda: checkpoint(Rollups.of(feeds).loads()) if loads is None else loads,
    )
    return checkpoint(
        enrich_flights(
            flights_with_positions, materialized_loads, feeds.airports, rules
        )
    )


def build_model_features_and_rollups(
    feeds: Feeds,
    rules: DifficultyRules = DEFAULT_RULES,
    request_types: Sequence[str] = (),
) -> tuple[DataFrame, Rollups]:
    """Like :func:`build_model_features`, but also return the roll-ups so jobs can publish them without recomputing."""
    lazy_rollups = Rollups.of(feeds, request_types)
    flights_with_positions, *materialized_dfs = run_concurrently(
        feeds.flights.sparkSession,
        partial(_with_schedule_positions, feeds.flights),
        *(
            partial(checkpoint, df)
            for df in (lazy_rollups.passengers, lazy_rollups.bags)
        ),
    )
    rollups = Rollups(*materialized_dfs)
    return (
        checkpoint(
            enrich_flights(
                flights_with_positions, rollups.loads(), feeds.airports, rules
            )
        ),
        rollups,
    )


def rank_with_pruned_columns(
    features: DataFrame, rank_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Compute ``rank_fn(features)`` with a smaller shuffle. The feature rows must be unmodified.

    Derived columns are dropped through the ``without`` argument of ``rank_fn`` and recomputed
    after ranking. Most are ratios, which compress poorly.
    """
    source_cols = [name for name in _SOURCE_COLUMNS if name in features.columns]
    derived_cols = [
        name
        for name in _recompute_derived_columns(features.select(*source_cols)).columns
        if name not in source_cols
    ]
    ranked_df = rank_fn(features, without=derived_cols)
    added_cols = [name for name in ranked_df.columns if name not in features.columns]
    return select_columns(
        _recompute_derived_columns(ranked_df), *features.columns, *added_cols
    )


def _recompute_derived_columns(df: DataFrame) -> DataFrame:
    share_exprs = {
        name: f"IF({_RETAINED_SHARE_COL} IS NULL, NULL, {expr})"
        for name, expr in bookings.BOOKING_SHARES.items()
    }
    return _add_row_features(with_columns(df, **share_exprs, **bags.TRANSFER_MEASURES))


def add_index_percentile(
    features: DataFrame, without: Sequence[str] = (), tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add the daily difficulty index percentile. Sorting scans ``features`` twice, so materialize it first."""
    day_expr = f"IF({INDEX} IS NULL, NULL, {DAY})"
    return rank_descending_per_day(
        features,
        INDEX,
        day_expr,
        "difficulty_index_rank",
        tie_breakers=tie_breakers,
        without=without,
    )


def build_master_features(
    feeds: Feeds, loads: DataFrame | None = None, rules: DifficultyRules = DEFAULT_RULES
) -> DataFrame:
    """Build the full feature table, range-sorted by day. Rows with a null index come last, also sorted by day."""
    return rank_with_pruned_columns(
        build_model_features(feeds, loads, rules),
        partial(add_index_percentile, tie_breakers=[DAY]),
    )
