"""Ingest CSV extracts as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rampwatch.operators.frames import (
    with_columns,
    null_safe_join,
    select_columns,
    aggregate_by,
    anti_join,
)
from rampwatch.schema import FEED_SCHEMAS
from rampwatch.session import run_concurrently
from rampwatch.sources import extracts
from rampwatch.sources.day_tables import BatchLog
from rampwatch.sources.outputs import OutputFolder
from rampwatch.streaming.plumbing import for_each_batch

LOAD_LOG_TABLE = "load_log"


def build_feed_tables_writer(
    lines: DataFrame, outputs: OutputFolder
) -> DataStreamWriter:
    """Build a writer that appends each new file to its typed feed table, the quarantine table and the load log.

    Files are deduplicated by name and content digest, so neither a restart nor a redelivery loads a file
    twice. New lines under an already logged name, as when a file is split across two batches, arrive without
    their header. They are quarantined with the reason ``late_line`` and logged as rejected.
    """

    def get_table(name: str) -> BatchLog:
        return BatchLog(outputs.spark, outputs.path(f"{name}.parquet"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_log = get_table(LOAD_LOG_TABLE).before(
            batch_id, "file_name string, digest long"
        )
        headers = extracts.parse_file_headers(
            batch, digest="bit_xor(xxhash64(line_no, line_text))"
        )
        seen_files = select_columns(load_log, "file_name", is_late="true").distinct()
        pending_files = null_safe_join(
            anti_join(headers, load_log, ["file_name", "digest"]),
            seen_files,
            ["file_name"],
            "left",
        )
        validated = with_columns(
            extracts.validate_lines(batch, pending_files),
            verdict="IF(is_late, 'late_line', verdict)",
        )
        dfs_by_table = {
            **{
                feed: extracts.build_feed_table(validated, feed)
                for feed in FEED_SCHEMAS
            },
            extracts.QUARANTINE_TABLE: extracts.get_rejected_lines(validated),
            LOAD_LOG_TABLE: aggregate_by(
                validated,
                ["file_name", "feed", "digest"],
                **extracts.LINE_COUNT_AGGREGATES,
            ),
        }
        run_concurrently(
            outputs.spark,
            *(
                partial(get_table(name).record, df, batch_id)
                for name, df in dfs_by_table.items()
            ),
        )

    return for_each_batch(
        extracts.filter_feed_lines(lines), outputs, LOAD_LOG_TABLE, process_batch
    )


def read_load_log(outputs: OutputFolder) -> DataFrame:
    """Return the loaded, rejected and skipped line counts per file, counting only lines after the header."""
    entries = outputs.spark.read.parquet(outputs.path(f"{LOAD_LOG_TABLE}.parquet"))
    return aggregate_by(
        entries,
        ["file_name", "feed"],
        **{name: f"sum({name})" for name in extracts.LINE_COUNT_AGGREGATES},
    )
