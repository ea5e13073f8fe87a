"""Strict ingestion of CSV extracts whose column order may vary by file.

The input is one row per line: ``file_name`` (``<feed>/<file>``), ``line_no`` and ``line_text``.
Spark's CSV reader applies one header to all files and silently repairs malformed quoting.
This module joins each line to its own file's header and rejects malformed lines with a reason.
No file needs to be collected into a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType

from rampwatch.functions.literals import array, record, text
from rampwatch.functions.logic import lookup
from rampwatch.functions.statistics import sum_if
from rampwatch.functions.strings import (
    split_csv_fields,
    is_well_quoted,
    parse_strictly,
    unquote,
)
from rampwatch.operators.frames import (
    broadcast_if_small,
    union_by_name,
    with_columns,
    null_safe_join,
    select_columns,
    aggregate_by,
)
from rampwatch.operators.ordering import (
    SEQUENCE_ID,
    PARTITION_ID,
    add_group_row_numbers,
)
from rampwatch.schema import FEED_SCHEMAS
from rampwatch.session import checkpoint
from rampwatch.sources import files

QUARANTINE_TABLE = "quarantine"

_FEED = "substring_index(file_name, '/', 1)"
_IS_REJECTED = "verdict NOT IN ('header', 'skipped', 'accepted')"

# Aggregate expressions over a file's validated lines.
LINE_COUNT_AGGREGATES = {
    "loaded_rows": "count_if(verdict = 'accepted')",
    "rejected_lines": f"count_if({_IS_REJECTED})",
    "skipped_lines": "count_if(verdict = 'skipped')",
}

# Reference ``fields`` only once, since a filter on ``verdict`` would re-split the line for every reference.
_LINE_STATUS_EXPR = """
    CASE
        WHEN line_no = header_no THEN 'header'
        WHEN line_text = '' THEN 'skipped'
        WHEN width IS NULL THEN 'bad_header'
        ELSE coalesce(
            elt(2 + CAST(sign(array_size(fields) - width) AS INT), 'too_few_fields', 'accepted', 'too_many_fields'),
            'bad_quoting'
        )
    END
"""


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read ``<landing_dir>/<feed>/*.csv`` as one numbered row per line.

    Large files are read in parallel blocks. Block offsets serve as partition IDs, so numbering needs no sort.
    """
    lines = select_columns(
        spark.read.text(files.child(landing_dir, "*/*.csv")),
        file_name="url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B'))",
        line_text="value",
        **{
            PARTITION_ID: "_metadata.file_block_start",
            SEQUENCE_ID: "monotonically_increasing_id()",
        },
    )
    numbered = add_group_row_numbers(checkpoint(lines), "file_name", "line_no", "lines")
    return numbered.select("file_name", "line_no", "line_text")


def filter_feed_lines(lines: DataFrame, *feeds: str) -> DataFrame:
    """Filter lines to the given feeds (default: all five). The prefix predicate lets the scan skip other feeds."""
    predicates = (
        f"startswith(file_name, {text(feed)}) AND {_FEED} = {text(feed)}"
        for feed in feeds or FEED_SCHEMAS
    )
    return lines.filter(" OR ".join(predicates))


def parse_file_headers(lines: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per file with its feed, header line number, field count (``width``) and ``layout``.

    ``layout`` holds each feed column's 1-based position in the file, or 0 if the column is missing.
    ``width`` is null if the header cannot be parsed. ``aggregates`` are additional per-file aggregate expressions.
    """
    headers = aggregate_by(
        lines,
        ["file_name"],
        header_no="min(line_no)",
        header="min_by(line_text, line_no)",
        **aggregates,
    )
    parsed_headers = with_columns(
        headers,
        feed=_FEED,
        names=f"transform({split_csv_fields('header')}, field -> {unquote('field')})",
    )
    columns_expr = lookup(
        "feed",
        {feed: array(map(text, schema.names)) for feed, schema in FEED_SCHEMAS.items()},
    )
    return select_columns(
        parsed_headers,
        "file_name",
        "feed",
        "header_no",
        *aggregates,
        width=f"IF(header != '' AND {is_well_quoted('header')}, size(names), NULL)",
        layout=f"transform({columns_expr}, name -> CAST(array_position(names, name) AS INT))",
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to ``headers`` and add a ``verdict``: header, skipped, accepted, or a rejection reason."""
    parsed = with_columns(
        null_safe_join(lines, broadcast_if_small(headers), ["file_name"]),
        fields=f"IF({is_well_quoted('line_text')}, {split_csv_fields('line_text')}, NULL)",
    )
    return with_columns(parsed, verdict=_LINE_STATUS_EXPR)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their original text and rejection reason."""
    rejected = validated_lines.filter(_IS_REJECTED).withColumnRenamed(
        "verdict", "reason"
    )
    return rejected.select("file_name", "line_no", "feed", "reason", "line_text")


def has_column_expr(feed: str, column: str) -> str:
    """Build a predicate on validated ``feed`` lines that checks whether the file's header contains ``column``."""
    return f"layout[{FEED_SCHEMAS[feed].names.index(column)}] > 0"


def _field_text_expr(position: str) -> str:
    """Build an expression for the text at a ``layout`` position; null if the field is empty or the column is missing."""
    return f"nullif({unquote(f'get(fields, {position} - 1)')}, '')"


def parse_records(validated_lines: DataFrame, feed: str) -> DataFrame:
    """Return a feed's accepted lines with its typed columns added. Unparseable values become null."""
    schema = FEED_SCHEMAS[feed]
    accepted = filter_feed_lines(validated_lines, feed).filter("verdict = 'accepted'")
    raw_fields = with_columns(
        accepted,
        **{
            name: _field_text_expr(f"layout[{index}]")
            for index, name in enumerate(schema.names)
        },
    )
    return with_columns(
        raw_fields,
        **{field.name: parse_strictly(field.name, field.dataType) for field in schema},
    )


def build_feed_table(validated_lines: DataFrame, feed: str) -> DataFrame:
    """Return a feed's accepted records, projected to the feed's schema."""
    return parse_records(validated_lines, feed).select(*FEED_SCHEMAS[feed].names)


def _canonical_value_expr(value: str, data_type: DataType) -> str:
    """Build an expression for a typed value's canonical string, so 7 and 007, or 0.0 and -0.0, compare equal."""
    parsed_expr = parse_strictly(value, data_type)
    return (
        f"CAST({parsed_expr} + 0D AS STRING)"
        if isinstance(data_type, DoubleType)
        else f"CAST({parsed_expr} AS STRING)"
    )


def profile_columns(validated_lines: DataFrame) -> DataFrame:
    """Count loaded rows and null, invalid and distinct values per feed and column, including empty feeds."""
    column_metadata = {
        feed: array(
            record(
                feed=text(feed),
                column_name=text(field.name),
                kind=text(field.dataType.simpleString()),
            )
            for field in schema
        )
        for feed, schema in FEED_SCHEMAS.items()
    }
    data_types = {
        field.dataType.simpleString(): field.dataType
        for schema in FEED_SCHEMAS.values()
        for field in schema
    }

    column_positions = validated_lines.filter("verdict = 'accepted'").selectExpr(
        "feed", "fields", "posexplode(layout) AS (number, place)"
    )
    raw_values = select_columns(
        column_positions,
        about=f"({lookup('feed', column_metadata)})[number]",
        raw=_field_text_expr("place"),
    )
    canonical_values = with_columns(
        raw_values.select("about.*", "raw"),
        value=lookup(
            "kind",
            {
                name: _canonical_value_expr("raw", data_type)
                for name, data_type in data_types.items()
            },
        ),
    )
    value_counts = aggregate_by(
        canonical_values,
        ["feed", "column_name", "value"],
        cells="count(*)",
        filled="count(raw)",
    )
    all_columns = validated_lines.sparkSession.sql(
        f"SELECT inline(concat({', '.join(column_metadata.values())}))"
    ).drop("kind")
    return aggregate_by(
        union_by_name([value_counts, all_columns]),
        ["feed", "column_name"],
        loaded_rows="coalesce(sum(cells), 0)",
        null_values=sum_if("value IS NULL", "cells"),
        bad_values=sum_if("value IS NULL", "filled"),
        distinct_values="count(value)",
    )
