"""Test rollup shuffle record counts when the remarks table is too large to broadcast. All data is synthetic."""

from functools import partial

import pytest

from rampwatch.operators import bags, bookings, service_requests
from rampwatch.operators.features import Rollups
from rampwatch.operators.frames import add_bloom_filter_flag, roll_up_by
from rampwatch.plans import features, modelling
from rampwatch.schema import FEED_SCHEMAS, FLIGHT_KEY
from rampwatch.sources.feeds import read_feeds
from tests.support import assert_same_rows, collect_single_row
from tests.tables import (
    make_bag,
    make_booking,
    day,
    feeds,
    make_flight,
    create_df,
    make_remark,
    table,
    write_tables,
)

NUM_BOOKINGS = 4000
NUM_REMARKS = 40
NUM_FLIGHTS = 100


@pytest.fixture(autouse=True)
def nothing_is_small(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "1")


@pytest.fixture(scope="module")
def few_remarks(tmp_path_factory) -> str:
    booking_rows = [make_booking(locator=f"LOC{i}") for i in range(NUM_BOOKINGS)]
    remark_rows = [make_remark(locator=f"LOC{i}") for i in range(NUM_REMARKS)]
    tables = dict.fromkeys(FEED_SCHEMAS, []) | {
        "pnr_flight_level": booking_rows,
        "pnr_remarks": remark_rows,
    }
    return write_tables(tmp_path_factory.mktemp("few_remarks"), **tables)


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def test_request_totals_shuffle_only_bookings_with_remarks(spark, few_remarks):
    totals_df = features.service_request_features(spark, few_remarks)
    assert NUM_REMARKS <= count_shuffled_rows(totals_df) < 10 * NUM_REMARKS
    assert collect_single_row(totals_df)["total_ssr_requests"] == NUM_REMARKS


@pytest.mark.parametrize("words", [1, 16, 1 << 21])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words):
    keys = [
        (None, None),
        (None, 1),
        ("", None),
        *((f"LOC{i}", i % 7) for i in range(500)),
    ]
    probe_df, build_df = (
        create_df(spark, "locator string, number long", rows)
        for rows in (keys, keys[:300])
    )
    flagged_rows = add_bloom_filter_flag(
        probe_df, build_df, probe_df.columns, "possible", words
    ).collect()
    assert len(flagged_rows) == len(keys)
    assert {(row.locator, row.number) for row in flagged_rows if row.possible} >= set(
        keys[:300]
    )


def test_bloom_filter_flags_keys_of_different_types_as_possible_matches(spark):
    flagged_df = add_bloom_filter_flag(
        create_df(spark, "id int", [(1,)]), spark.range(2), ["id"], "possible"
    )
    assert_same_rows(flagged_df, [(1, True)])


def test_type_counts_shuffle_only_bookings_with_remarks(spark, few_remarks):
    counts_df = features.service_request_type_counts(spark, few_remarks)
    assert NUM_REMARKS <= count_shuffled_rows(counts_df) < 10 * NUM_REMARKS
    assert_same_rows(
        counts_df.select("ssr_type", "bookings"), [("manual wheelchair", NUM_REMARKS)]
    )


def test_link_remarks_shuffles_only_bookings_with_remarks(spark, few_remarks):
    linked_df = features.link_remarks(spark, few_remarks)
    assert NUM_REMARKS <= count_shuffled_rows(linked_df) < 10 * NUM_REMARKS
    assert_same_rows(
        linked_df.select("record_locator"), [(f"LOC{i}",) for i in range(NUM_REMARKS)]
    )


def test_bookings_without_remarks_are_not_reshuffled_for_join(spark, few_remarks):
    passengers_df = Rollups.of(read_feeds(spark, few_remarks)).passengers
    assert (
        NUM_BOOKINGS
        <= count_shuffled_rows(passengers_df)
        < NUM_BOOKINGS + 10 * NUM_REMARKS
    )
    assert_same_rows(
        passengers_df.select("total_pnr", "total_ssr_requests"),
        [(NUM_BOOKINGS, NUM_REMARKS)],
    )


def test_preaggregated_bookings_preserve_totals_and_do_not_match_null_locator_remarks(
    spark,
):
    booking_rows = [
        make_booking(locator=f"LOC{i}", created=day(-i), total_pax=i) for i in range(5)
    ]
    booking_rows += [
        make_booking(locator="LOC9", created=None),
        make_booking(number=2, locator=None, created=None),
    ]
    inputs = feeds(
        spark,
        [],
        booking_rows,
        [
            make_remark(),
            make_remark(locator=None, request="pet"),
            make_remark(number=2, locator=None),
        ],
    )
    preaggregated_df = service_requests.preaggregate_bookings(
        bookings.collapse_bookings(inputs.bookings), inputs.remarks
    )
    assert_same_rows(
        preaggregated_df.filter("is_pool").select("flight_number", "total_pnr"),
        [(1, 5)],
    )
    rollups = Rollups.of(inputs)
    assert_same_rows(rollups.bookings, bookings.summarise_bookings(inputs.bookings))
    assert_same_rows(
        rollups.passengers.select("total_ssr_requests", "unique_ssr_types"),
        [(1, 1), (0, 1)],
    )


def test_bags_are_shuffled_once(spark):
    scans = [make_bag(number=i % 100, tag=f"{i:010}") for i in range(1000)]
    assert count_shuffled_rows(
        bags.summarise_bags(table(spark, "bag_level", scans))
    ) == len(scans)


def test_rescans_on_skewed_flight_are_aggregated_before_shuffle(spark):
    scans = [make_bag(number=None, tag=f"{i % 5:010}") for i in range(3000)] + [
        make_bag(),
        make_bag(),
        make_bag(number=2),
    ]
    summary_df = roll_up_by(
        table(spark, "bag_level", scans).coalesce(2),
        FLIGHT_KEY,
        lambda df: bags.roll_up_bags(bags.count_scans(df)),
        rows_per_task=100,
    )
    assert count_shuffled_rows(summary_df) < 100
    counts_df = summary_df.select("flight_number", "total_bags", "origin_bags")
    assert_same_rows(counts_df, [(None, 5, 3000), (1, 1, 2), (2, 1, 1)])


def test_read_feeds_lowers_only_unset_partition_size_configs(spark, few_remarks):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
    read_feeds(session, few_remarks)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "256m"


@pytest.fixture(scope="module")
def many_flights(tmp_path_factory) -> str:
    booking_rows = [
        make_booking(number=i % NUM_FLIGHTS, locator=f"LOC{i}")
        for i in range(NUM_BOOKINGS)
    ]
    tables = dict.fromkeys([*FEED_SCHEMAS, "flight_updates"], []) | {
        "flight_level": [make_flight(day=day(i)) for i in range(12)],
        "pnr_flight_level": booking_rows,
        "pnr_remarks": [make_remark()],
    }
    return write_tables(tmp_path_factory.mktemp("many_flights"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        features.run_sql_scripts,
        modelling.compare_model_settings,
        modelling.out_of_fold_scores,
        modelling.late_departure_model,
    ],
)
def test_bookings_for_each_flight_are_aggregated_in_one_task(
    spark, many_flights, many_slices, monkeypatch, job
):
    build_rollups, captured_rollups = Rollups.of, []

    def capture_rollups_and_abort(*args, **kwargs) -> None:
        captured_rollups.append(build_rollups(*args, **kwargs))
        raise InterruptedError

    monkeypatch.setattr(Rollups, "of", capture_rollups_and_abort)
    with pytest.raises(InterruptedError):
        job(spark, many_flights)
    # Three downstream shuffles each write one row per flight. Bookings not partitioned by flight
    # would add a partial aggregate per flight per task.
    assert (
        count_shuffled_rows(captured_rollups[0].passengers)
        < NUM_BOOKINGS + 4 * NUM_FLIGHTS
    )


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_shuffle_by_flight_preserves_edge_case_bookings_with_and_without_skew(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(
        bookings, "roll_up_by", partial(roll_up_by, rows_per_task=rows_per_task)
    )
    counts = [None, 0, 1, -1, 127, 128, 255, 256, -256, -257, 2**31 - 1, -(2**31), 3]
    creation_dates = [
        None,
        day(0),
        day(1),
        day(-2),
        day(-128),
        day(-255),
        day(-256),
        day(300),
        day(-45_000),
    ]
    flag_values = [None, "Y", "y", "N", "Yes", " Y", ""]
    booking_rows = [
        make_booking(
            number=[None, 1, 1, i][i % 4],
            day=day(0) if i % 10 else None,
            locator=f"LOC{i % 120}" if i % 31 else None,
            created=creation_dates[i % 9],
            total_pax=counts[i % 13],
            lap_child_count=counts[i // 13],
            is_child=flag_values[i % 7],
            is_stroller_user=flag_values[i // 7 % 7],
            basic_economy_ind=counts[i % 5],
        )
        for i in range(169)
    ]
    inputs = feeds(
        spark,
        [],
        booking_rows,
        [
            make_remark(),
            make_remark(locator=None),
            make_remark(number=None, locator="LOC4"),
        ],
    )
    collapsed_df = bookings.roll_up_by_flight(
        inputs.bookings, bookings.collapse_bookings
    )
    assert_same_rows(collapsed_df, bookings.collapse_bookings(inputs.bookings))
    assert_same_rows(
        Rollups.of(inputs).passengers, Rollups.of(inputs, by_flight=False).passengers
    )
