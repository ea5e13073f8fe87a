"""Exact ranks, running totals and quantiles over groups too large for one task.

A window partitioned by day sends a whole day to one task. This module instead range-partitions and
sorts the rows, giving partitions of roughly equal size regardless of key skew. Each partition is
aggregated independently, and a table with one row per partition supplies the offsets.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from rampwatch.functions.literals import quoted
from rampwatch.operators.frames import (
    broadcast_if_small,
    with_columns,
    null_safe_join,
    select_columns,
    aggregate_by,
)
from rampwatch.session import checkpoint

PARTITION_ID = "_slice"
SEQUENCE_ID = "_sequence"
MEDIAN = Fraction(1, 2)


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def row_hash_expr(df: DataFrame) -> str:
    """Build a hash expression over all non-map columns, to break ties independently of input order."""
    hashable_cols = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    # xxhash64 skips nulls, so the IS NULL flags are needed to distinguish which column a value is in.
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in hashable_cols)})"


def sort_into_partitions(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, then checkpoint them with their partition and sequence IDs.

    Rows must be unique on ``sort_keys``.
    """
    return _checkpoint_order(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def _checkpoint_order(ordered: DataFrame) -> DataFrame:
    return checkpoint(
        with_columns(
            ordered,
            **{
                PARTITION_ID: "spark_partition_id()",
                SEQUENCE_ID: "monotonically_increasing_id()",
            },
        )
    )


def sort_into_partitions_with_ties(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Sort like :func:`sort_into_partitions`, allowing any number of ties and duplicate rows.

    Ties are broken by row hash, and duplicates get unique IDs so they can also span partitions. Sorting
    each partition before assigning IDs keeps them stable across task retries, unlike a random salt.
    """
    return sort_into_partitions(*_add_tie_breakers(df, sort_keys)).drop(
        "_content", "_copy"
    )


def _add_tie_breakers(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> tuple[DataFrame, list[Column | str]]:
    presorted = with_columns(df, _content=row_hash_expr(df)).sortWithinPartitions(
        "_content", *sort_keys
    )
    return with_columns(presorted, _copy="monotonically_increasing_id()"), [
        *sort_keys,
        "_content",
        "_copy",
    ]


def _cross_partition_sum_exprs(
    value_col: str, group_cols: Sequence[str]
) -> tuple[str, str]:
    """Build window sums over preceding partitions and all partitions, given one row per partition and group."""
    # With no group columns, a single window partition is intended: it has one row per range partition.
    # An explicit partition expression avoids Spark's unpartitioned window warning.
    partition_by = ", ".join(group_cols) or f"{PARTITION_ID} >= 0"
    window_prefix = f"PARTITION BY {partition_by} ORDER BY {PARTITION_ID} ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        f"coalesce(sum({value_col}) OVER ({window_prefix} AND 1 PRECEDING), 0)",
        f"sum({value_col}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING)",
    )


def add_group_row_numbers(
    partitioned: DataFrame, group_col: str, row_number_col: str, size_col: str
) -> DataFrame:
    """Add the 1-based row number within each group and the group size.

    ``group_col`` must be the leading sort key. The offset table's size is then bounded by the number
    of partitions plus groups, and as long as it can be broadcast the rows are not shuffled again.
    """
    with_offsets = null_safe_join(
        partitioned,
        broadcast_if_small(
            _compute_partition_offsets(partitioned, group_col, size_col)
        ),
        [PARTITION_ID, group_col],
    )
    return with_columns(
        with_offsets, **{row_number_col: f"{SEQUENCE_ID} + _offset"}
    ).drop("_offset")


def _compute_partition_offsets(
    partitioned: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    preceding_count, total_count = _cross_partition_sum_exprs("_rows", [group_col])
    partition_stats = aggregate_by(
        partitioned,
        [PARTITION_ID, group_col],
        _rows="count(*)",
        _start=f"min({SEQUENCE_ID})",
    )
    return select_columns(
        partition_stats,
        PARTITION_ID,
        group_col,
        _offset=f"{preceding_count} + 1 - _start",
        **{size_col: total_count},
    )


def rank_descending_per_day(
    df: DataFrame,
    value_col: str,
    day_expr: str,
    percentile_col: str,
    rank_col: str | None = None,
    tie_breakers: Sequence[str] = (),
    without: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within each day, returning them sorted by ``day_expr`` and descending ``value_col``.

    ``rank_col`` is the 1-based row number within the day. ``percentile_col`` is the ascending rank divided
    by the day's row count, with ties averaged. Both are null where the day is null, and those rows sort last.
    Columns in ``without`` still contribute to the tie-breaking hash, but are dropped before the shuffle.

    The rows are shuffled once. Each partition is numbered twice, once with its ties reversed, so the mean
    of a row's two numbers gives its average rank. Only ties that span partitions need correcting, at most
    one per partition, so both broadcast tables are bounded by the number of partitions and days.
    """
    leading_keys = [*ascending_nulls_last("_day"), desc(value_col)]
    keyed, sort_keys = _add_tie_breakers(
        with_columns(df, _day=day_expr),
        [*leading_keys, *ascending_nulls_last(*tie_breakers)],
    )
    reversed_tie_keys = [
        *leading_keys,
        *map(desc_nulls_first, [*tie_breakers, "_content", "_copy"]),
    ]
    ties_reversed = (
        keyed.drop(*without)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*reversed_tie_keys)
    )
    partitioned = _checkpoint_order(
        with_columns(
            ties_reversed, _mirror="monotonically_increasing_id()"
        ).sortWithinPartitions(*sort_keys)
    )

    with_offsets = null_safe_join(
        partitioned,
        broadcast(_compute_partition_offsets(partitioned, "_day", "_size")),
        [PARTITION_ID, "_day"],
    )
    row_number = f"({SEQUENCE_ID} + _offset)"
    cross_partition_rank = f"IF(min({PARTITION_ID}) < max({PARTITION_ID}), (min({row_number}) + max({row_number})) / 2, NULL)"
    cross_partition_ties = aggregate_by(
        with_offsets, ["_day", value_col], _middle=cross_partition_rank
    ).filter("_middle IS NOT NULL")
    mean_rank = f"coalesce(_middle, {row_number} + (_mirror - {SEQUENCE_ID}) / 2)"
    rank_exprs = ({rank_col: row_number} if rank_col else {}) | {
        percentile_col: f"(_size + 1 - {mean_rank}) / _size"
    }
    return select_columns(
        null_safe_join(
            with_offsets, broadcast(cross_partition_ties), ["_day", value_col], "left"
        ),
        *(
            name
            for name in df.columns
            if name not in rank_exprs and name not in without
        ),
        **{
            name: f"IF(_day IS NULL, NULL, {expr})" for name, expr in rank_exprs.items()
        },
    )


def add_running_totals(
    partitioned: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive running total, ``<column>_through``, and overall total, ``<column>_total``.

    ``group_cols`` need not be the leading sort keys. The join and window share one shuffle on partition ID and group.
    """
    join_key = f"struct({', '.join([PARTITION_ID, *group_cols])})"
    partition_window = (
        f"PARTITION BY _part ORDER BY {SEQUENCE_ID} ROWS UNBOUNDED PRECEDING"
    )
    cross_partition_exprs = {}
    running_total_exprs = {}
    for column in value_cols:
        (
            cross_partition_exprs[f"{column}_through"],
            cross_partition_exprs[f"{column}_total"],
        ) = _cross_partition_sum_exprs(column, group_cols)
        running_total_exprs[f"{column}_through"] = (
            f"{column}_through + sum({column}) OVER ({partition_window})"
        )
    subtotals = aggregate_by(
        partitioned,
        [PARTITION_ID, *group_cols],
        **{column: f"sum({column})" for column in value_cols},
    )
    with_offsets = with_columns(partitioned, _part=join_key).join(
        select_columns(subtotals, _part=join_key, **cross_partition_exprs),
        "_part",
        "left",
    )
    return with_columns(with_offsets, **running_total_exprs).drop("_part")


def compute_cumulative_distribution(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    weight: str = "count(*)",
    **extra_aggregates: str,
) -> DataFrame:
    """Compute the cumulative distribution of ``value_col``, with one row per group and distinct non-null value.

    ``weight`` and ``extra_aggregates`` are evaluated over the rows with that value, and each gets a running
    total in ascending value order. Ties are aggregated before the first shuffle, so they add no shuffle cost.
    """
    value_counts = aggregate_by(
        df, [*group_cols, value_col], weight=weight, **extra_aggregates
    ).withColumnRenamed(value_col, "value")
    partitioned = sort_into_partitions(value_counts, [*group_cols, "value"]).filter(
        "value IS NOT NULL"
    )
    return add_running_totals(
        partitioned, group_cols, ["weight", *extra_aggregates]
    ).drop(PARTITION_ID, SEQUENCE_ID)


def quantile(fraction: Fraction) -> str:
    """Build an exact, linearly interpolated quantile aggregate over :func:`compute_cumulative_distribution` output.

    The position uses integer arithmetic, so a quantile that falls on an observed value returns it exactly.
    """
    position_numerator = f"((weight_total - 1) * {fraction.numerator})"
    denominator = fraction.denominator
    lower = (
        f"min(IF(weight_through > {position_numerator} DIV {denominator}, value, NULL))"
    )
    upper = f"min(IF(weight_through > ({position_numerator} + {denominator - 1}) DIV {denominator}, value, NULL))"
    return f"({lower} + ({upper} - {lower}) * (max({position_numerator} % {denominator}) / {denominator}))"


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with an exact quantile of ``value_col`` for each entry in ``fractions``."""
    quantile_exprs = {name: quantile(fraction) for name, fraction in fractions.items()}
    return aggregate_by(
        compute_cumulative_distribution(df, value_col, group_cols),
        group_cols,
        **quantile_exprs,
    )


def rank_features(features: DataFrame, value_col: str) -> DataFrame:
    """Rank features from 1 by descending ``value_col``, with nulls last and ties broken by name.

    Expects one row per ``feature``. The feature list is small and fixed, so it is sorted as a single array.
    """
    sort_struct = f"struct({value_col} IS NULL, -{value_col}, feature, {value_col})"
    sorted_entries = aggregate_by(
        features, entries=f"sort_array(collect_list({sort_struct}))"
    )
    exploded = sorted_entries.selectExpr("posexplode(entries) AS (place, entry)")
    return exploded.selectExpr(
        "entry.feature", f"entry.{value_col}", "place + 1 AS position"
    )


def feature_rank_sort_keys(value_col: str) -> list[Column]:
    """Return sort keys that match the ordering of :func:`rank_features`."""
    return [desc_nulls_last(value_col), asc("feature")]
