"""Incrementally update delays, alerts and scores from a stream of flight updates."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rampwatch.functions.times import date_filter
from rampwatch.model.training import DifficultyModel
from rampwatch.operators.features import (
    Feeds,
    Rollups,
    build_labelled_flights,
    build_model_features,
)
from rampwatch.operators.flights import add_flight_features
from rampwatch.operators.frames import collect_distinct_days, semi_join
from rampwatch.operators.scoring import rank_within_days
from rampwatch.operators.updates import open_alerts, station_delays
from rampwatch.schema import (
    BLENDED,
    BOOST,
    CLASS,
    DAY,
    DEPARTURE,
    FLIGHT_KEY,
    LABEL,
    PREDICTION,
    PROBABILITY,
)
from rampwatch.session import new_checkpoint_path
from rampwatch.sources.day_tables import Days, DayTable
from rampwatch.sources.flight_store import FlightStore
from rampwatch.sources.outputs import OutputFolder
from rampwatch.streaming.plumbing import for_each_batch

DELAY_TABLE = "current_delays"
ALERT_TABLE = "open_alerts"
SCORE_TABLE = "current_scores"


class StaticFeeds:
    """Feeds that do not change as flights are updated. Each day is aggregated once, on first access."""

    def __init__(self, feeds: Feeds) -> None:
        spark = feeds.flights.sparkSession
        self.feeds = feeds
        self._table = DayTable(spark, new_checkpoint_path(spark))
        self._days_done: set[date | None] = set()

    def loads(self, days: Days) -> DataFrame:
        """Return the load aggregates for all flights on ``days``."""
        missing_days = set(days) - self._days_done
        if missing_days or not self._table.exists():
            self._table.replace_days(
                Rollups.of(self.feeds.where_day(date_filter(DAY, missing_days))).loads()
            )
            self._days_done |= missing_days
        return self._table.read(days)


def _create_stream_store(outputs: OutputFolder, name: str) -> FlightStore:
    """Create a per-stream flight store so that multiple streams can share an output folder."""
    return FlightStore(DayTable(outputs.spark, outputs.path(f"journals/{name}")))


def build_daily_delays_writer(
    updates: DataFrame, outputs: OutputFolder
) -> DataStreamWriter:
    """Build a writer that maintains delay metrics per day and station, using each flight's latest record."""
    store = _create_stream_store(outputs, DELAY_TABLE)
    table = DayTable(outputs.spark, outputs.path(DELAY_TABLE))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        days = store.merge(batch)
        table.publish_days(
            station_delays(add_flight_features(store.table.read(days))), days
        )

    return for_each_batch(updates, outputs, DELAY_TABLE, process_batch)


def build_flight_alerts_writer(
    updates: DataFrame, static_feeds: StaticFeeds, outputs: OutputFolder
) -> DataStreamWriter:
    """Build a writer that maintains one open alert per flight whose latest record the rules label as difficult.

    A flight's label does not depend on other flights, so only the flights in the batch are re-evaluated.
    """
    store = _create_stream_store(outputs, ALERT_TABLE)
    table = DayTable(outputs.spark, outputs.path(ALERT_TABLE))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        days = store.merge(batch)
        updated_flights = semi_join(store.table.read(days), batch, FLIGHT_KEY)
        labelled = build_labelled_flights(
            replace(static_feeds.feeds, flights=updated_flights),
            static_feeds.loads(days),
        )
        table.upsert(open_alerts(labelled), batch, FLIGHT_KEY, days)

    return for_each_batch(updates, outputs, ALERT_TABLE, process_batch)


def compute_ranked_scores(features: DataFrame, model: DifficultyModel) -> DataFrame:
    """Score versioned feature rows and rank them within each day. ``features`` must cover complete days."""
    columns = [
        *FLIGHT_KEY,
        DEPARTURE,
        "update_id",
        LABEL,
        BOOST,
        PROBABILITY,
        BLENDED,
        PREDICTION,
        CLASS,
    ]
    return rank_within_days(model.score(features).select(*columns))


def build_model_scores_writer(
    updates: DataFrame,
    static_feeds: StaticFeeds,
    model: DifficultyModel,
    outputs: OutputFolder,
) -> DataStreamWriter:
    """Build a writer that maintains every flight's score and daily rank, seeded from the original schedule.

    A single update affects the waves and ranks of its entire day, so each affected day is fully rescored.
    """
    store = _create_stream_store(outputs, SCORE_TABLE)
    table = DayTable(outputs.spark, outputs.path(SCORE_TABLE))

    def rescore(days: Days) -> None:
        current_feeds = replace(static_feeds.feeds, flights=store.table.read(days))
        features = build_model_features(
            current_feeds, static_feeds.loads(days), model.scorer.rules
        )
        table.publish_days(compute_ranked_scores(features, model), days)

    store.start_from(static_feeds.feeds.flights)
    if not table.exists():
        rescore(collect_distinct_days(store.table.read()))
    return for_each_batch(
        updates,
        outputs,
        SCORE_TABLE,
        lambda batch, _batch_id: rescore(store.merge(batch)),
    )
