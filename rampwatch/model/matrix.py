"""Model features, feature vector assembly and deterministic partitioning of MLlib training data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rampwatch.functions.literals import array
from rampwatch.functions.numeric import fill_missing
from rampwatch.operators.frames import with_columns, select_columns, aggregate_by
from rampwatch.operators.ordering import row_hash_expr
from rampwatch.schema import DAY, LABEL
from rampwatch.session import checkpoint

# Input features of the difficulty model. Feature vectors and attributions follow this order.
MODEL_FEATURES = (
    "total_seats",
    "scheduled_ground_time_minutes",
    "minimum_turn_minutes",
    "scheduled_vs_min_turn_buffer",
    "actual_vs_min_turn_buffer",
    "scheduled_ground_to_min_ratio",
    "actual_ground_to_scheduled_ratio",
    "turn_shortfall_flag",
    "departure_hour_local",
    "departure_minutes_from_midnight",
    "departure_daypart_code",
    "departure_hour_sin",
    "departure_hour_cos",
    "departure_wave_bucket_code",
    "station_departure_rank_pct",
    "minutes_since_first_departure",
    "minutes_since_bank_start",
    "is_station_first_departure",
    "is_station_last_departure",
    "is_first_departure_of_day",
    "day_of_week",
    "day_of_week_sin",
    "day_of_week_cos",
    "is_weekend",
    "red_eye_flag",
    "carrier_mainline_flag",
    "carrier_express_flag",
    "is_wide_body",
    "is_international",
    "international_service_intensity",
    "wide_body_load_factor",
    "total_pax",
    "load_factor",
    "avg_pnr_size",
    "share_pnr_with_children",
    "share_pnr_with_strollers",
    "share_basic_economy_pnr",
    "share_short_lead_pnr",
    "share_ultra_short_lead_pnr",
    "pnr_pressure_index",
    "transfer_pressure_flag",
    "total_ssr_requests",
    "ssr_per_pnr",
    "ssr_airport_wheelchair",
    "ssr_manual_wheelchair",
    "ssr_unaccompanied_minor",
    "ssr_electric_wheelchair",
    "total_bags",
    "origin_bags",
    "all_transfer_bags",
    "transfer_ratio",
    "hot_transfer_ratio",
    "bags_per_pax",
    "transfer_bags_per_pax",
    "hot_transfer_bags_per_pax",
    "lap_child_count",
    "pnr_short_lead_count",
    "pnr_ultra_short_lead_count",
    "child_ratio",
    "stroller_ratio",
    "positive_arrival_delay",
)

POST_DEPARTURE_FEATURES = (
    "actual_vs_min_turn_buffer",
    "actual_ground_to_scheduled_ratio",
    "positive_arrival_delay",
)
PRE_DEPARTURE_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in POST_DEPARTURE_FEATURES
)

# MLlib trees do not support missing values. This sentinel is below every real value, so a split can isolate it.
MISSING_SENTINEL = -1e30

VECTOR_COL = "_vector"

ROWS_PER_TASK = 20_000
_COPIES_PER_CHUNK = 1000


def feature_values(features: Sequence[str]) -> str:
    """Return a SQL expression for the features as an array of doubles, with missing values set to the sentinel."""
    return array(fill_missing(name, MISSING_SENTINEL) for name in features)


def add_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector column used as model input."""
    return df.withColumn(VECTOR_COL, array_to_vector(expr(feature_values(features))))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows of day, ``label`` and feature vector, shared by all fits in a run."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        flights: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        label: str = LABEL,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> "TrainingSet":
        """Build a training set from flights with a non-null ``label``, partitioned and sorted by content hash.

        MLlib samples and aggregates per partition, so the model is reproducible only if the partitioning
        is independent of input order and session configuration. Duplicate rows are distributed in chunks;
        unless some row spans more than one chunk, the vectors are shuffled only once.
        """
        examples_df = select_columns(
            flights, DAY, label=label, vector=feature_values(features)
        ).filter("label IS NOT NULL")
        hashed_df = with_columns(examples_df, content=row_hash_expr(examples_df))
        counts_df = aggregate_by(hashed_df, ["content"], copies="count(*)")
        num_rows, max_copies = aggregate_by(
            counts_df, size="sum(copies)", most="max(copies)"
        ).first()
        if not num_rows:
            raise ValueError(f"There is no training row with a known {label}.")

        if max_copies > _COPIES_PER_CHUNK:
            groups_df = aggregate_by(hashed_df, hashed_df.columns, copies="count(*)")
        else:
            groups_df = with_columns(hashed_df, copies="1L")
        chunks_df = with_columns(
            groups_df, chunk=f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))"
        )
        repartitioned_df = chunks_df.repartition(
            math.ceil(num_rows / rows_per_task), "content", "chunk"
        )
        exploded_df = with_columns(
            repartitioned_df.sortWithinPartitions("content", "chunk"),
            copy=f"explode(sequence(1, least(copies - chunk, {_COPIES_PER_CHUNK})))",
        )
        return cls(
            checkpoint(
                exploded_df.select(
                    DAY, "label", array_to_vector("vector").alias(VECTOR_COL)
                )
            ),
            tuple(features),
        )
