"""Core DataFrame helpers for projections, aggregations and joins, shared by the other operators."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from rampwatch.functions.literals import quoted, text
from rampwatch.schema import DAY
from rampwatch.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of 64-bit words in a Bloom filter. The filter is sparse: only non-zero words are stored.
BLOOM_FILTER_WORDS = 1 << 21

# Number of narrow rows a task can aggregate in memory, and number of hash buckets used to detect skewed keys.
GROUPED_ROWS_PER_TASK = 400_000
_KEY_BUCKETS = 4096


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column per keyword. SQL expressions reference the input columns, not each other."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def select_columns(rows: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one aliased SQL expression per keyword."""
    return rows.selectExpr(*map(quoted, kept), *_alias_expressions(exprs))


def aggregate_by(
    rows: DataFrame, group_cols: Sequence[str] = (), /, **agg_exprs: str
) -> DataFrame:
    """Group by ``group_cols`` and compute one aggregate per keyword. With no grouping, return exactly one row."""
    return rows.groupBy(*group_cols).agg(*map(F.expr, _alias_expressions(agg_exprs)))


def roll_up_by(
    rows: DataFrame,
    keys: Sequence[str],
    roll_up: Callable[[DataFrame], DataFrame],
    rows_per_task: int = GROUPED_ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``roll_up``, a chain of aggregations whose groupings all include ``keys``, with a single shuffle.

    Rows are first counted per key hash bucket to size the partitions. Skewed buckets too large for one task skip
    the repartition and use the aggregations' own shuffles, which distribute them by the finer grouping keys.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(map(quoted, keys))}), {_KEY_BUCKETS})"
    bucket_sizes = dict(
        aggregate_by(
            select_columns(rows, bucket=bucket_expr), ["bucket"], size="count(*)"
        ).collect()
    )
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        math.ceil(total_rows / rows_per_task),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_buckets = [
        str(bucket_id)
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_task + total_rows / _KEY_BUCKETS
    ]
    if not skewed_buckets:
        return roll_up(rows.repartition(num_partitions, *keys))
    is_skewed = F.expr(f"{bucket_expr} IN ({', '.join(skewed_buckets)})")
    return union_by_name(
        map(
            roll_up,
            (
                rows.filter(~is_skewed).repartition(num_partitions, *keys),
                rows.filter(is_skewed),
            ),
        )
    )


def unpivot(
    rows: DataFrame,
    kept: Sequence[str],
    name_col: str,
    value_col: str,
    exprs: Mapping[str, str],
) -> DataFrame:
    """Unpivot ``exprs`` to long format, with each key in ``name_col`` and its value as a double in ``value_col``."""
    stack_args = ", ".join(
        f"{text(key)}, CAST({expr} AS DOUBLE)" for key, expr in exprs.items()
    )
    return rows.selectExpr(
        *map(quoted, kept),
        f"stack({len(exprs)}, {stack_args}) AS ({name_col}, {value_col})",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Unless one side is small enough to broadcast, both are shuffled specifically for this join. That plan
    shape lets adaptive query execution (AQE) split a skewed key across multiple tasks.
    """
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(condition), how
    ).drop(*right_key_aliases.values())


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose join key exists in ``lookup_df``, deduplicating the lookup keys first."""
    return null_safe_join(rows, lookup_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose join key does not exist in ``lookup_df``."""
    return null_safe_join(rows, lookup_df.select(*keys).distinct(), keys, "left_anti")


def add_bloom_filter_flag(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add ``flag_col`` without shuffling ``rows``. False means the key is definitely absent from ``lookup_df``.

    The lookup keys are broadcast as a Bloom filter of at most ``num_words`` rows, regardless of cardinality.
    False positives are possible, so an exact join must follow. Every row is flagged if broadcast joins are
    disabled, or if the two sides have different key types and would therefore hash differently.
    """
    broadcast_disabled = rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        broadcast_disabled
        or rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes
    ):
        return with_columns(rows, **{flag_col: "true"})
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    position_exprs = {"_word": f"pmod({hash_expr}, {num_words})", "_bits": bitmask_expr}
    bloom_filter = aggregate_by(
        select_columns(lookup_df, **position_exprs), ["_word"], _set="bit_or(_bits)"
    )
    joined_df = with_columns(rows, **position_exprs).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return select_columns(
        joined_df, *rows.columns, **{flag_col: "(_set & _bits) <=> _bits"}
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the estimated size is at most ``max_bytes``.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would shuffle the
    other side of the join before runtime statistics are available. Larger results use a regular shuffle join.
    """
    materialized_df = checkpoint(rows)
    size_bytes = aggregate_by(
        materialized_df, size="coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()["size"]
    return broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df


def collect_distinct_days(rows: DataFrame, day_col: str = DAY) -> list[date | None]:
    """Collect the distinct days, including None. The result is bounded by the date range, not the row count."""
    return [row[0] for row in rows.select(day_col).distinct().collect()]


def _alias_expressions(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
