"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import csv
import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def get_shared_tables_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as naive UTC regardless of the session or system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(_to_naive_utc(value) for value in row) for row in zip(*columns)]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats match within a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, rows = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def collect_column(df: DataFrame, column: str, order_by: str = "flight_number") -> list:
    """Return the values of ``column``, sorted by ``order_by``."""
    return [
        row[1]
        for row in collect_rows(
            df.selectExpr(f"{order_by} AS place", column).orderBy("place")
        )
    ]


def collect_single_row(df: DataFrame) -> dict:
    """Return the only row of ``df`` as a dict."""
    (row,) = df.collect()
    return row.asDict(recursive=True)


def read_csv_parts(output_dir: str) -> list[dict]:
    """Read the records of all CSV part files in filename order, without Spark."""
    records = []
    for part_file in sorted(Path(output_dir).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def read_json_report(report_dir: str) -> dict:
    """Read the single JSON document in a report directory, without Spark."""
    (part_file,) = Path(report_dir).glob("*.json")
    return json.loads(part_file.read_text(encoding="utf-8"))
