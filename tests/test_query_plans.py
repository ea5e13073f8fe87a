"""Tests for the physical plan properties that jobs need to scale to large, skewed inputs."""

import re

import pytest

from rampwatch.operators import bags, bookings, service_requests, workload
from rampwatch.operators.frames import broadcast_if_small, null_safe_join
from rampwatch.plans import evaluation, features, scoring
from rampwatch.schema import DAY, DESTINATION, ORIGIN
from tests.support import assert_same_rows
from tests.tables import make_booking, feeds, make_remark


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a query and returns its final adaptive physical plan."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def no_automatic_broadcast(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_hardest_flights_per_day_avoids_python_udfs_and_broadcasts(
    spark, odd_dir, final_plan, no_automatic_broadcast
):
    plan = final_plan(scoring.hardest_flights_per_day(spark, odd_dir))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_scans_prune_unused_columns(spark, odd_dir, final_plan):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)", final_plan(features.difficulty_labels(spark, odd_dir))
        )
    )
    assert "minimum_turn_minutes" in read_schemas and not re.search(
        "datetime|is_stroller_user|lap_child_count", read_schemas
    )


def test_bookings_are_scanned_once_and_aggregated_before_shuffle(
    spark, odd_dir, final_plan, no_automatic_broadcast
):
    for job in (features.difficulty_labels, features.link_remarks):
        plan_above_scan, _ = re.split(
            r"FileScan [^\n]*pnr_flight_level", final_plan(job(spark, odd_dir))
        )
        assert "Aggregate" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "job",
    [
        features.departure_waves,
        features.station_departure_order,
        scoring.daily_ranking,
        evaluation.score_curve,
    ],
)
def test_windows_run_within_partitions_or_over_partition_summaries(
    spark, odd_dir, final_plan, job
):
    windows = [
        line
        for line in final_plan(job(spark, odd_dir)).splitlines()
        if "Window [" in line
    ]
    assert all(
        re.search(r"windowspecdefinition\((_part#|[^)]*_slice#\d+ ASC)", window)
        for window in windows
    )


@pytest.mark.parametrize(
    ("max_bytes", "strategy"),
    [(10_000, "BroadcastHashJoin"), (100, "ShuffledHashJoin")],
)
def test_join_side_is_broadcast_only_within_size_limit(
    spark, final_plan, no_automatic_broadcast, max_bytes, strategy
):
    joined_df = null_safe_join(
        spark.range(1000), broadcast_if_small(spark.range(100), max_bytes), ["id"]
    )
    assert strategy in final_plan(joined_df) and joined_df.count() == 100


def test_attach_loads_uses_skew_join_for_hot_flight_key(
    spark, final_plan, configure, no_automatic_broadcast
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "'TT' AS company_id",
        "IF(id % 3 = 0, NULL, id) AS flight_number",
        f"DATE'2024-03-01' AS {DAY}",
        f"'AAA' AS {ORIGIN}",
        f"'BBB' AS {DESTINATION}",
        f"sha1(string(id)) AS {bags.BAG_TAG_COL}",
        "'Origin' AS bag_type",
    )
    joined_df = workload.attach_loads(
        skewed_df, workload.combine_load_summaries(bags.summarise_bags(skewed_df))
    )
    assert "skew=true" in final_plan(
        joined_df.selectExpr(f"max({bags.BAG_TAG_COL})", "sum(total_bags)")
    )


def test_hot_booking_key_is_aggregated_to_one_row_before_joining_remarks(
    spark, no_automatic_broadcast
):
    booking_rows = [make_booking(locator=None)] * 3000 + [
        make_booking(locator=f"LOC{number}") for number in range(6000)
    ]
    inputs = feeds(spark, [], booking_rows, [make_remark(locator=None)] * 3000)
    joined_df = service_requests.expand_bookings_with_requests(
        bookings.collapse_bookings(inputs.bookings), inputs.remarks
    )
    assert_same_rows(
        joined_df.filter("record_locator IS NULL").select("remarks"), [(None,), (3000,)]
    )
