"""Skew-resistant joins, group aggregates and sampling that spread hot keys across tasks.

Salts are deterministic hashes of row content, so a retried task partitions its rows the same way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rampwatch.operators.frames import broadcast_if_small, with_columns, aggregate_by

_SLOTS_PER_SAMPLE = 2


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, like a window function. Keys must not be null.

    Each aggregate pairs ``min``, ``max`` or ``sum`` with an expression. ``salt_by`` must vary within a group.
    """
    num_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # A single struct key gives the join its own shuffle, separate from the aggregation's keys.
    salted_df = with_columns(
        df,
        _part=f"struct({', '.join(keys)}, pmod(xxhash64({salt_by}), {num_salts}) AS salt)",
    )
    partial_df = aggregate_by(
        salted_df,
        ["_part"],
        **{name: f"{func}({expr})" for name, (func, expr) in aggregates.items()},
    )
    group_cols = ", ".join(f"_part.{key}" for key in keys)
    final_df = with_columns(
        partial_df,
        **{
            name: f"{func}({name}) OVER (PARTITION BY {group_cols})"
            for name, (func, _) in aggregates.items()
        },
    )
    return salted_df.join(final_df, "_part").drop("_part")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_by: str,
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Run an equi-join, salting each hot key of ``left_df`` into groups of about ``rows_per_salt`` rows.

    Only ``right_df`` rows with hot keys are replicated, once per salt. ``left_df`` is scanned twice.
    """
    salt_counts_df = aggregate_by(
        left_df, [join_key], _parts=f"ceil(count(*) / {rows_per_salt})"
    )
    hot_keys_df = broadcast_if_small(
        salt_counts_df.filter("_parts > 1").hint("rebalance")
    )
    salted_df = with_columns(
        left_df.join(hot_keys_df, join_key, "left"),
        _part=f"pmod(xxhash64({salt_by}), coalesce(_parts, 1))",
    )
    replicated_df = with_columns(
        right_df.join(hot_keys_df, join_key, "left"),
        _part="explode(sequence(0L, coalesce(_parts, 1) - 1))",
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [join_key, "_part"], how)
        .drop("_part")
    )


def sample_per_group(
    df: DataFrame, group_col: str, value_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct values per group by hash, numbered in the ``draw`` column.

    Values are first reduced to a fixed number of hash slots, which bounds the size of each window partition.
    """
    hash_expr = f"xxhash64({value_col})"
    slotted_df = with_columns(
        df, _slot=f"pmod({hash_expr}, {_SLOTS_PER_SAMPLE * sample_size})"
    )
    candidates_df = aggregate_by(
        slotted_df,
        [group_col, "_slot"],
        **{value_col: f"min_by({value_col}, {hash_expr})"},
    )
    ranked_df = with_columns(
        candidates_df,
        draw=f"row_number() OVER (PARTITION BY {group_col} ORDER BY _slot)",
    )
    return ranked_df.filter(f"draw <= {sample_size}").drop("_slot")
