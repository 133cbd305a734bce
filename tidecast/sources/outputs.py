"""Storage for job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidecast import workspace
from tidecast.sources.csv import read_csv, write_csv
from tidecast.sources.keyed_table import KeyedTable


class OutputStore:
    """Stores named outputs in one directory. Writing an existing name overwrites only that output.

    Each write method returns the data read back from storage, so downstream steps do not recompute
    it. Without an ``output_dir``, outputs go to a new directory in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str) -> None:
        self.spark = spark
        self.folder = output_dir or workspace.generate_scratch_path(spark, job)
        self.checkpoint = self.path(f"checkpoints/{job}")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table, which may be empty, with its columns in ``schema`` order."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table. ``compression`` defaults to the session's codec."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(
            self.path(name), compression=compression
        )
        return self.read(name, df.schema)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a directory of CSV files with headers."""
        write_csv(df, self.path(name))
        return read_csv(self.spark, self.path(name), df.schema.toNullable().toDDL())

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: str, partition_expr: Column
    ) -> KeyedTable:
        """Open a table that supports upserts, keeping any data from previous runs."""
        return KeyedTable(
            self.spark, self.path(name), tuple(keys), schema, partition_expr
        )
