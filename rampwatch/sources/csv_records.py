"""Strict, lossless reader for all CSV feeds that can split any file across tasks.

Spark's CSV reader either splits multiline records into separate rows or reads each file in one task,
and it silently repairs malformed records. This reader loads file blocks as lines instead. A line break
is inside quotes if and only if an odd number of quotes precede it, which a running total detects.
"""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.functions.literals import array, quoted, text
from rampwatch.functions.logic import case_when
from rampwatch.functions.strings import split_csv_fields, is_well_quoted, unquote
from rampwatch.operators.frames import (
    broadcast_if_small,
    with_columns,
    select_columns,
    aggregate_by,
)
from rampwatch.operators.ordering import SEQUENCE_ID, PARTITION_ID, add_running_totals
from rampwatch.session import checkpoint

MAX_HEADERS = 1000
MAX_RECORD_BYTES = 64 * 1024 * 1024

_MALFORMED_RECORD_CHECKS = {
    "fields IS NULL": "an unclosed or stray quote",
    "size(fields) != size(names)": "the wrong number of fields",
}
_TOGGLES_QUOTING = """IF(contains(line, '"'), (octet_length(line) - octet_length(replace(line, '"', ''))) % 2, 0)"""


def read_csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, set[str]]:
    """Read a CSV file or directory as string columns; return the records and the columns common to all files.

    Each file uses its own header; duplicate column names resolve to the first occurrence. Unquoted empty fields
    are null, quoted ones are empty strings, and whitespace is preserved. Empty lines and repeated headers
    are skipped. An unclosed or stray quote, or a wrong field count, fails the job that reads the record.
    """
    raw = spark.read.text(path, lineSep="\n")
    position_exprs = {
        PARTITION_ID: "_metadata.file_block_start",
        SEQUENCE_ID: "monotonically_increasing_id()",
    }
    lines = select_columns(
        raw, file="_metadata.file_path", line="value", **position_exprs
    )
    first_line_expr = rf"min_by(line, struct({PARTITION_ID}, {SEQUENCE_ID})) FILTER (WHERE line NOT IN ('', '\r'))"
    file_summaries = aggregate_by(
        lines,
        ["file"],
        header=_strip_carriage_return_expr(first_line_expr),
        has_breaks=f"max({_TOGGLES_QUOTING}) = 1",
    )
    names_expr = f"transform({split_csv_fields('header')}, field -> {unquote('field')})"
    headers = broadcast_if_small(
        with_columns(file_summaries.filter("header IS NOT NULL"), names=names_expr)
    )

    layouts = aggregate_by(headers, ["names"], has_breaks="bool_or(has_breaks)").take(
        MAX_HEADERS + 1
    )
    if len(layouts) > MAX_HEADERS:
        raise ValueError(
            f"The files in {path} have more than {MAX_HEADERS} different headers."
        )
    columns = list(
        dict.fromkeys(
            name for layout in sorted(layouts) for name in layout.names if name
        )
    )
    common_columns = set(columns).intersection(*(layout.names for layout in layouts))

    records = (
        _merge_multiline_records(lines)
        if any(layout.has_breaks for layout in layouts)
        else lines
    )
    column_positions = with_columns(
        headers,
        places=f"transform({array(map(text, columns))}, name -> int(array_position(names, name)))",
    )
    data_lines = (
        with_columns(records, line=_strip_carriage_return_expr("line"))
        .join(column_positions, "file")
        .filter("line NOT IN ('', header)")
    )
    # Wrap the split in explode() so it is evaluated once per line, however many filters and columns use the fields.
    parsed = with_columns(
        data_lines,
        fields=f"explode(array(IF({is_well_quoted('line')}, {split_csv_fields('line')}, NULL)))",
    )
    validated = parsed.filter(
        case_when(
            (
                (condition, _raise_error_expr(reason))
                for condition, reason in _MALFORMED_RECORD_CHECKS.items()
            ),
            "true",
        )
    )
    raw_fields = select_columns(
        validated,
        **{
            name: f"get(fields, places[{index}] - 1)"
            for index, name in enumerate(columns)
        },
    )
    value_exprs = {
        name: f"IF({quoted(name)} = '', NULL, {unquote(quoted(name))})"
        for name in columns
    }
    return select_columns(raw_fields, **value_exprs), common_columns


def _raise_error_expr(reason: str) -> str:
    return (
        f"raise_error(concat(file, ' has a record with {reason}: ', left(line, 200)))"
    )


def _strip_carriage_return_expr(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one ``line``. The k-th such record spans quote-state toggles 2k - 1 to 2k."""
    with_totals = add_running_totals(
        checkpoint(with_columns(lines, toggles=_TOGGLES_QUOTING)), ["file"], ["toggles"]
    )
    record_id_expr = (
        "IF(toggles = 1 OR toggles_through % 2 = 1, (toggles_through + 1) DIV 2, NULL)"
    )
    tagged = checkpoint(
        select_columns(
            with_totals,
            "file",
            PARTITION_ID,
            SEQUENCE_ID,
            "line",
            long_record=record_id_expr,
        )
    )
    fragments = tagged.filter("long_record IS NOT NULL")
    record_key = ["file", "long_record"]
    record_sizes = aggregate_by(
        fragments, record_key, size="sum(octet_length(line) + 1)"
    )
    if oversized := record_sizes.filter(f"size > {MAX_RECORD_BYTES}").first():
        raise ValueError(
            f"{oversized.file} has a quote that is still unclosed after {MAX_RECORD_BYTES} bytes."
        )
    sorted_lines_expr = (
        f"sort_array(collect_list(struct({PARTITION_ID}, {SEQUENCE_ID}, line))).line"
    )
    merged = aggregate_by(
        fragments, record_key, line=rf"array_join({sorted_lines_expr}, '\n')"
    )
    return (
        tagged.filter("long_record IS NULL")
        .select("file", "line")
        .union(merged.select("file", "line"))
    )
