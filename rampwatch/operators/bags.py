"""Aggregate bag scans into one summary row per flight."""

from pyspark.sql import DataFrame

from rampwatch.functions.literals import array, text
from rampwatch.functions.numeric import safe_divide
from rampwatch.operators.frames import (
    with_columns,
    select_columns,
    roll_up_by,
    aggregate_by,
)
from rampwatch.schema import FLIGHT_KEY

BAG_TAG_COL = "bag_tag_unique_number"

# Maps each count column to the exact ``bag_type`` value it counts.
BAG_TYPES = {
    "origin_bags": "Origin",
    "transfer_bags": "Transfer",
    "hot_transfer_bags": "Hot Transfer",
}
_BAG_TYPE_ARRAY = array(map(text, BAG_TYPES.values()))

# SQL expressions derived from the per-flight counts.
_TRANSFER_BAGS_EXPR = "transfer_bags + hot_transfer_bags"
TRANSFER_MEASURES = {
    "all_transfer_bags": _TRANSFER_BAGS_EXPR,
    "transfer_ratio": safe_divide(_TRANSFER_BAGS_EXPR, "total_bags", 0),
    "hot_transfer_ratio": safe_divide("hot_transfer_bags", _TRANSFER_BAGS_EXPR, 0),
}


def summarise_bags(bag_rows: DataFrame) -> DataFrame:
    """Compute bag counts and transfer ratios per flight.

    ``total_bags`` counts distinct tags while the per-type columns count scans, so rescans can push a ratio above 1.
    Scans are shuffled once by flight key; only skewed flights are partitioned by tag as well.
    """
    return roll_up_by(
        _pack_scans(bag_rows),
        FLIGHT_KEY,
        lambda packed_df: roll_up_bags(count_scans(_unpack_scans(packed_df))),
    )


def _pack_scans(bag_rows: DataFrame) -> DataFrame:
    """Append the bag type to the tag as one digit, keeping the varying bytes contiguous for shuffle compression."""
    tag_expr = f"coalesce(string({BAG_TAG_COL}), '')"
    type_code_expr = f"string(coalesce(array_position({_BAG_TYPE_ARRAY}, bag_type), 0))"
    return select_columns(
        bag_rows,
        *FLIGHT_KEY,
        _tagged=f"{BAG_TAG_COL} IS NOT NULL",
        _scan=f"concat(binary({tag_expr}), binary({type_code_expr}))",
    )


def _unpack_scans(packed_df: DataFrame) -> DataFrame:
    tag_expr = "IF(_tagged, string(substr(_scan, 1, length(_scan) - 1)), NULL)"
    return select_columns(
        packed_df,
        *FLIGHT_KEY,
        **{BAG_TAG_COL: tag_expr},
        bag_type=f"get({_BAG_TYPE_ARRAY}, int(string(substr(_scan, -1))) - 1)",
    )


def count_scans(bag_rows: DataFrame) -> DataFrame:
    """Count the scans of each bag type per flight and tag."""
    count_exprs = {
        name: f"count_if(bag_type = {text(bag_type)})"
        for name, bag_type in BAG_TYPES.items()
    }
    return aggregate_by(bag_rows, [*FLIGHT_KEY, BAG_TAG_COL], **count_exprs)


def roll_up_bags(scan_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_scans` output into the per-flight summary described in :func:`summarise_bags`."""
    counts = aggregate_by(
        scan_counts,
        FLIGHT_KEY,
        total_bags=f"count({BAG_TAG_COL})",
        **{name: f"sum({name})" for name in BAG_TYPES},
    )
    return with_columns(counts, **TRANSFER_MEASURES)
