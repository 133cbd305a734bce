"""Shared storage for checkpoints and scratch tables that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidecast.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master", "").startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without one gets a temporary folder. A cluster without one is refused, because
    its executors could not see each other's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidecast-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory, if unset, so iterative MLlib trainers can truncate lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tidecast/{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory that lasts until the application ends."""
    return TemporaryFolder(spark, generate_scratch_path(spark, f"scratch-{label}")).path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Blocks in different threads may exit in any order. The most recent active override takes
    precedence, and the last block to exit restores the original value.
    """
    # Per config key, the session stores the original value followed by the active overrides.
    lock, overrides = vars(spark).setdefault(
        "_tidecast_overrides", (threading.Lock(), {})
    )
    with lock:
        values = overrides.setdefault(name, [spark.conf.get(name, None)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with lock:
            del values[-1 - values[::-1].index(value)]
            if len(values) == 1:
                del overrides[name]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, clean up its shuffle files, and read it back."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that lasts until the application ends.

    Unlike a cache, the table survives executor loss, and downstream queries get column pruning,
    filter pushdown and accurate size statistics for join planning.
    """
    return write_table(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


class ScratchTables:
    """Context manager for temporary tables, such as the intermediate state of an iterative algorithm.

    The tables are dropped on exit. Call :func:`materialize` on any DataFrame that depends on them
    and is used after the ``with`` block.
    """

    def __init__(self, label: str) -> None:
        self._label = label
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` as a scratch table, then drop the ``replacing`` table if one is given."""
        temp_dir = TemporaryFolder(
            df.sparkSession,
            generate_scratch_path(df.sparkSession, f"scratch-{self._label}"),
        )
        stored = write_table(df, f"{temp_dir.path}/rows")
        self._folders[stored] = temp_dir
        if replacing is not None:
            self.drop(replacing)
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Drop tables returned by :meth:`store`."""
        for table in tables:
            self._folders.pop(table).remove()
