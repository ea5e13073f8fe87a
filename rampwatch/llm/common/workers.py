"""Python worker utilities for shipping the library to executors and processing text in bounded batches."""

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rampwatch.llm.common.arrays import lengths_to_bounds, run_bounds
from rampwatch.session import new_checkpoint_path
from rampwatch.sources import files

MEGABYTE = 1 << 20

TextMetricsFn = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]]

_LIBRARY_DIR = Path(__file__).parents[2]
_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers. No-op if already shipped or submitted as a zip file."""
    if spark.sparkContext in _shipped_to or not _LIBRARY_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_LIBRARY_DIR.parent).as_posix(), source.read_bytes()
            )
    temp_dir = new_checkpoint_path(spark)
    path = files.child(temp_dir, f"rampwatch-{uuid.uuid4().hex}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    files.remove_temp_dir_at_exit(spark, temp_dir)
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(spark.sparkContext)


def release_arrow_memory() -> None:
    """Return unused Arrow memory to the OS. Otherwise the pool retains it and NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()


def sanitised_text() -> Column:
    """Return the ``text`` column for workers, with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def estimate_partition_count(df: DataFrame, partition_bytes: int) -> int:
    """Return the partition count (at least one) that gives about ``partition_bytes`` of text per partition."""
    total_bytes = df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def even_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of similar total size. Only a slice's last item may take it over ``limit``."""
    bounds = lengths_to_bounds(sizes + 1)
    num_slices = math.ceil(bounds[-1] / limit)
    return (
        slice(*endpoints)
        for endpoints in pairwise(
            run_bounds(bounds[:-1] * num_slices // max(bounds[-1], 1)).tolist()
        )
    )


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = MEGABYTE
) -> Iterator[pa.Array]:
    """Yield whole texts in batches of about ``batch_bytes``. Word-level processing needs many times that memory."""
    return (
        texts[batch_slice]
        for batch_slice in even_slices(pc.binary_length(texts).to_numpy(), batch_bytes)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to roughly ``batch_bytes`` of text. Texts are never split."""
    pending: list[pa.RecordBatch] = []

    def flush() -> Iterator[pa.RecordBatch]:
        combined = pa.concat_batches(pending) if len(pending) > 1 else pending[0]
        pending.clear()
        return (
            combined[batch_slice]
            for batch_slice in even_slices(
                pc.binary_length(combined["text"]).to_numpy(), batch_bytes
            )
        )

    for batch in batches:
        pending.append(batch)
        if 2 * sum(buffered.nbytes for buffered in pending) >= batch_bytes:
            yield from flush()
    if pending:
        yield from flush()


def compute_text_metrics(
    spark: SparkSession,
    metrics_factory: Callable[[], TextMetricsFn],
    schema_ddl: str,
    batch_bytes: int,
) -> Column:
    """Compute a struct of metrics matching ``schema_ddl`` from the ``text`` column alone.

    Each task calls ``metrics_factory`` once and applies the returned function to batches of about ``batch_bytes``.
    """
    ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metrics_fn = metrics_factory()
        for texts in batches:
            for metrics in map(metrics_fn, iter_text_batches(texts, batch_bytes)):
                columns = [
                    pa.array(metrics[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return compute_metrics.asNondeterministic()(sanitised_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of that name."""
    temp_col = unique_temp_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: struct_df[temp_col][field] for field in fields}
    ).drop(temp_col)


def unique_temp_name() -> str:
    """Generate a temporary name that does not collide with the caller's columns or tables."""
    return f"rampwatch_{uuid.uuid4().hex}"
