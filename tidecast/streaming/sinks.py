"""Streaming sinks that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidecast.sources.keyed_table import KeyedTable
from tidecast.sources.outputs import OutputStore
from tidecast.workspace import ScratchTables

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def _start_query(writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def for_each_batch(
    stream: DataFrame, outputs: OutputStore, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_fn`` with each new micro-batch and its id.

    ``batch_fn`` must be idempotent, because the last batch may be replayed.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            batch_fn(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    _start_query(
        stream.writeStream.foreachBatch(process_cached_batch), outputs.checkpoint
    ).awaitTermination()


def accumulate_totals(
    stream: DataFrame,
    outputs: OutputStore,
    table: KeyedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    **derived_columns: Column,
) -> DataFrame:
    """Add each batch's sums and counts to the stored totals, recompute ``derived_columns`` and return the table.

    Late-arriving rows are always included, and no state is held in memory between batches.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchTables("totals") as scratch:
            batch_totals = scratch.store(aggregate_fn(batch))
            keys = list(table.keys)
            affected_partitions = table.around(batch_totals)
            total_columns = batch_totals.drop(*keys).columns
            stored_totals = affected_partitions.read().select(
                *keys, struct(*total_columns).alias("earlier")
            )
            sums = [
                (col(name) + zeroifnull(f"earlier.{name}")).alias(name)
                for name in total_columns
            ]
            affected_partitions.upsert(
                batch_totals.join(stored_totals, keys, "left")
                .select(*keys, *sums)
                .withColumns(derived_columns),
                batch_id,
            )

    _start_query(
        stream.writeStream.foreachBatch(upsert_batch), outputs.checkpoint
    ).awaitTermination()
    return table.read()


def merge_batches(
    stream: DataFrame, outputs: OutputStore, table: KeyedTable, merge_fn: MergeFunction
) -> DataFrame:
    """Upsert ``merge_fn(batch, stored)`` for each batch and return the table.

    ``stored`` holds the existing rows of the affected partitions; the table is the job's only state.
    Unlike a stateful operator, which shuffles every row of a key to one task, ``merge_fn`` builds a
    batch plan that can pre-aggregate a hot key before the shuffle.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        affected_partitions = table.around(batch)
        affected_partitions.upsert(
            merge_fn(batch, affected_partitions.read()), batch_id
        )

    for_each_batch(stream, outputs, upsert_batch)
    return table.read()


def append_streams(
    streams: Mapping[str, DataFrame], outputs: OutputStore
) -> dict[str, DataFrame]:
    """Append each stream to the Parquet table of the same name and return the tables."""
    queries = []
    try:
        for name, stream in streams.items():
            writer = stream.writeStream.format("parquet").option(
                "path", outputs.path(name)
            )
            queries.append(_start_query(writer, f"{outputs.checkpoint}/{name}"))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return {name: outputs.read(name, stream.schema) for name, stream in streams.items()}
