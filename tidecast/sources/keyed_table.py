"""Idempotent, crash-safe upserts into a plain partitioned Parquet table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, pmod, xxhash64, year

from tidecast.operators.bitmaps import Bitmap
from tidecast.operators.columns import append
from tidecast.operators.skew import get_max_group_rows
from tidecast.sources import filesystem
from tidecast.workspace import ScratchTables, setting

# Concurrent writers let a task keep one file open per output partition, which avoids a sort.
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16


def partition_by_month(time_col: str) -> Column:
    """Return a partition expression for the calendar month (``yyyyMM``) of a key column."""
    return year(time_col) * 100 + month(time_col)


def partition_by_bucket(*keys: str, num_buckets: int = 16) -> Column:
    """Return a partition expression that hashes the given key columns into buckets."""
    return pmod(xxhash64(*keys), num_buckets).cast("int")


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A standard Parquet table with one row per non-null key, partitioned into ``part=N`` directories.

    An upsert runs an anti-join and a union over the affected partitions, then replaces them using
    dynamic partition overwrite. The overwrite cannot read the data it replaces and is not atomic,
    so the new partitions are first staged next to the table, and an interrupted upsert is recovered
    from the staged data. Concurrent writes to a table are not supported.

    Attributes:
        partition: an integer partition expression derived from the key columns.
        parts: the partitions that reads and writes are restricted to; see :meth:`around`.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: str
    partition: Column
    parts: tuple[int, ...] | None = None

    def exists(self) -> bool:
        """Return whether any write to the table has completed."""
        return any(
            filesystem.exists(self.spark, marker)
            for marker in (f"{self.path}/_SUCCESS", self._receipt(""))
        )

    def around(self, df: DataFrame) -> KeyedTable:
        """Return a view of the table that reads and writes only the partitions that ``df`` maps to."""
        return replace(
            self,
            parts=tuple(
                part for (part,) in df.select(self.partition).distinct().collect()
            ),
        )

    def read(self) -> DataFrame:
        """Read the current rows. The result is only valid until the next write."""
        self._apply_staged()
        paths = [self.path] if self.exists() else []
        df = self.spark.read.schema(f"{self.schema}, part int").parquet(*paths)
        return (
            df if self.parts is None else df.filter(col("part").isin(list(self.parts)))
        ).drop("part")

    def split(
        self, df: DataFrame, scratch: ScratchTables
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into possible key matches for ``df`` and the rest, which can skip the join shuffle."""
        existing_df = self.read()
        if _is_small(existing_df):
            return existing_df, existing_df.limit(0)
        keys_df = df.select(
            *[col(key).cast(existing_df.schema[key].dataType) for key in self.keys]
        )
        return Bitmap.of_keys(keys_df, self.keys, scratch).split(existing_df)

    def replace(self, df: DataFrame, compact: bool = True) -> None:
        """Overwrite the entire table with ``df``. ``compact`` writes fewer files at the cost of a shuffle."""
        self._apply_staged()
        self._overwrite(df, "static", compact)

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert ``updates_df``, replacing existing rows with the same keys. Its keys must be unique.

        Streaming jobs pass their ``batch_id`` so that a replayed batch is not applied twice.
        """
        upsert_id = uuid.uuid4().hex if batch_id is None else f"batch-{batch_id}"
        pruned_table = self.around(updates_df) if self.parts is None else self
        staging_path = self._staging(upsert_id)
        self._apply_staged()
        if not filesystem.exists(self.spark, self._receipt(upsert_id)):
            with ScratchTables("upsert") as scratch:
                candidates_df, unmatched_df = pruned_table.split(updates_df, scratch)
                unchanged_df = append(
                    candidates_df.join(updates_df, list(self.keys), "left_anti"),
                    unmatched_df,
                )
                updates_df.unionByName(unchanged_df).write.mode("overwrite").parquet(
                    staging_path
                )
            self._apply_staged()
            filesystem.remove(self.spark, staging_path)

    def _staging(self, upsert_id: str) -> str:
        return f"{self.path}.upserts/staged/{upsert_id}"

    def _receipt(self, upsert_id: str) -> str:
        return f"{self.path}.upserts/applied/{upsert_id}"

    def _apply_staged(self) -> None:
        for marker in filesystem.glob(self.spark, f"{self._staging('*')}/_SUCCESS"):
            if not filesystem.exists(
                self.spark, self._receipt(upsert_id := marker.split("/")[-2])
            ):
                staged_df = self.spark.read.schema(self.schema).parquet(
                    self._staging(upsert_id)
                )
                self._overwrite(staged_df, "dynamic", _is_small(staged_df))
                filesystem.touch(self.spark, self._receipt(upsert_id))

    def _overwrite(self, df: DataFrame, overwrite_mode: str, compact: bool) -> None:
        df = df.withColumn("part", self.partition)
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        writer = (df.hint("rebalance", "part") if compact else df).write.partitionBy(
            "part"
        )
        with setting(
            df.sparkSession, _MAX_CONCURRENT_WRITERS_KEY, str(_MAX_CONCURRENT_WRITERS)
        ):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            ).parquet(self.path)


def _is_small(df: DataFrame) -> bool:
    return df.count() <= get_max_group_rows(df)
