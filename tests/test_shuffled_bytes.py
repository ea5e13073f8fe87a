"""Test the shuffle bytes written per booking and per bag scan. All data is synthetic."""

from rampwatch.operators import bags, bookings
from rampwatch.operators.frames import with_columns, select_columns
from rampwatch.schema import DAY, DESTINATION, ORIGIN
from tests.support import assert_same_rows
from tests.tables import make_bag, table

NUM_ROWS = 60_000
ROWS_PER_FLIGHT = 40


def feed(spark, **column_exprs):
    key_exprs = {
        "company_id": "'TT'",
        "flight_number": f"id DIV {ROWS_PER_FLIGHT}",
        DAY: "DATE'2024-03-01'",
        ORIGIN: "'AAA'",
        DESTINATION: "'BBB'",
    }
    return select_columns(
        spark.range(NUM_ROWS, numPartitions=1), **key_exprs, **column_exprs
    ).localCheckpoint()


def measure_shuffle_bytes_per_row(df) -> float:
    """Execute the query and return the bytes written by its largest shuffle per input row."""

    def get_max_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return get_max_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                node_bytes,
                *(
                    get_max_shuffle_bytes(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    df.collect()
    return (
        get_max_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
        / NUM_ROWS
    )


def test_booking_shuffle_adds_little_overhead_beyond_locator_and_values(spark):
    bookings_df = feed(
        spark,
        record_locator="right(conv(xxhash64(id), 10, 36), 6)",
        pnr_creation_date="date_sub(DATE'2024-03-01', pmod(hash(id, 1), 200))",
        total_pax="1 + pmod(hash(id, 2), 6)",
        lap_child_count="int(pmod(hash(id, 3), 50) = 0)",
        is_child="IF(pmod(hash(id, 4), 10) = 0, 'Y', 'N')",
        is_stroller_user="IF(pmod(hash(id, 5), 30) = 0, 'Y', 'N')",
        basic_economy_ind="pmod(hash(id, 6), 2)",
    )
    assert (
        measure_shuffle_bytes_per_row(
            bookings.roll_up_by_flight(bookings_df, bookings.summarise_bookings)
        )
        < 14
    )


def test_shuffle_bytes_per_scan_are_below_tag_length(spark):
    bag_type_expr = "array('Origin', 'Transfer', 'Hot Transfer')[pmod(hash(id), 3)]"
    scans_df = feed(
        spark,
        **{bags.BAG_TAG_COL: "lpad(string(6 * id + pmod(hash(id, 1), 6)), 10, '0')"},
        bag_type=bag_type_expr,
    )
    assert measure_shuffle_bytes_per_row(bags.summarise_bags(scans_df)) < 9


def test_shuffle_preserves_edge_case_bag_tags_and_types(spark):
    tags = [None, "", "0", "1", "10", "11", "01", " 1", "é", "é1", "✈", "\0"]
    bag_types = [*bags.BAG_TYPES, None, "", "origin"]
    scans = [
        make_bag(number=number, tag=tag, bag_type=bag_type)
        for number, tag in enumerate(tags)
        for bag_type in bag_types
    ]
    scans_df = table(
        spark, "bag_level", scans + [scan | {"flight_number": None} for scan in scans]
    )
    # Simulate corruption: duplicate each tag with a truncated UTF-8 sequence appended.
    corrupted_df = with_columns(
        scans_df,
        **{bags.BAG_TAG_COL: f"string(concat(binary({bags.BAG_TAG_COL}), X'E2'))"},
    )
    combined_df = scans_df.union(corrupted_df)
    assert_same_rows(
        bags.summarise_bags(combined_df),
        bags.roll_up_bags(bags.count_scans(combined_df)),
    )
