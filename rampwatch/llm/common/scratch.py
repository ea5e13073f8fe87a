"""Intermediate tables written to shared storage so they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.llm.common.workers import MEGABYTE, unique_temp_name
from rampwatch.session import new_checkpoint_path
from rampwatch.sources import files

# Rows can be megabytes wide, so make the Parquet writer check its buffer size from the first row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


class Scratch:
    """A temporary directory of tables, deleted on leaving a ``with`` block or otherwise at application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_checkpoint_path(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove_temp_dir(self.spark, self.folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet. Unlike a checkpoint, it is compressed and supports column pruning."""
        path = files.child(self.folder, unique_temp_name())
        df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
        files.remove_temp_dir_at_exit(self.spark, self.folder)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`store`, but bucketed so that grouping or joining by ``key`` does not shuffle this table."""
        table_name = unique_temp_name()
        conf = self.spark.conf
        limit_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        writer = df.write.bucketBy(
            min(int(conf.get(limit_key)) for limit_key in limit_keys), key
        )
        path = files.qualify_path(self.spark, files.child(self.folder, table_name))
        writer.saveAsTable(table_name, "parquet", path=path, **_WIDE_ROW_WRITE_OPTIONS)
        files.remove_temp_dir_at_exit(self.spark, self.folder)
        # Bucketing requires a catalog entry. The DataFrame retains the bucket spec, so the entry can be dropped now.
        bucketed_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df
