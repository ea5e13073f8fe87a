"""Read and write named outputs in a directory. Rewriting an output overwrites only that output."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, NullType, StructType

from rampwatch.functions.literals import quoted
from rampwatch.operators.frames import with_columns
from rampwatch.session import new_checkpoint_path
from rampwatch.sources import files
from rampwatch.sources.dialects import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Writes outputs under ``root``. Each write method returns a DataFrame read back from the written files."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "OutputFolder":
        """Use ``output_dir`` as the root, defaulting to a new path in the shared checkpoint directory."""
        return cls(
            spark, new_checkpoint_path(spark) if output_dir is None else str(output_dir)
        )

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return files.child(self.root, name)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet``."""
        path = self._target(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Write ``<name>.csv`` as part files with headers, sorted by ``order_by`` when read in filename order."""
        path = self._target(f"{name}.csv")
        csv_df = _serialise_for_csv(df.orderBy(*order_by) if order_by else df)
        # A null in a single-column output would be written as an empty line, which readers skip.
        null_options = {"nullValue": '""'} if len(csv_df.columns) == 1 else {}
        csv_df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, **null_options).csv(
            path
        )
        return (
            self.spark.read.schema(csv_df.schema).options(**CSV_READ_OPTIONS).csv(path)
        )

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a single-row, possibly nested report as ``<name>.json``, including null fields."""
        path = self._target(f"{name}.json")
        report.write.mode("overwrite").json(path, ignoreNullFields=False)
        return self.spark.read.schema(report.schema).json(path)

    def read_report(self, name: str, schema: str) -> DataFrame | None:
        """Read an existing report using the DDL string ``schema``. Return None if the report is missing."""
        path = self.path(f"{name}.json")
        if not files.exists(self.spark, path):
            log.warning("There is no report at %s.", path)
            return None
        return self.spark.read.schema(schema).json(path, multiLine=True)

    def read_csv(self, name: str, columns: Sequence[str]) -> DataFrame | None:
        """Read ``columns`` from a CSV output as strings. Return None if the output or any column is missing."""
        path = self.path(f"{name}.csv")
        if any(entry.endswith(".csv") for entry in files.list_names(self.spark, path)):
            df = self.spark.read.options(**CSV_READ_OPTIONS).csv(path)
            if set(columns) <= set(df.columns):
                return df.select(*columns)
        log.warning(
            "There is no result with the columns %s at %s.", ", ".join(columns), path
        )
        return None

    def _target(self, name: str) -> str:
        log.info("Writing %s", self.path(name))
        return self.path(name)


def _serialise_for_csv(df: DataFrame) -> DataFrame:
    """Convert nested columns to JSON and NullType columns to strings, since CSV supports neither type."""
    exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            exprs[field.name] = f"to_json({quoted(field.name)})"
        elif isinstance(field.dataType, NullType):
            exprs[field.name] = "CAST(NULL AS STRING)"
    return with_columns(df, **exprs) if exprs else df
