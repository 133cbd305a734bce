"""Run a vectorized kernel over every (series, candidate) pair of a packed table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, inline, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tidecast.functions import ColumnOrName
from tidecast.operators.skew import task_count

Kernel = Callable[
    [np.ndarray, np.ndarray, dict[str, np.ndarray]], Mapping[str, np.ndarray]
]

# Values per kernel call: enough to amortize NumPy's per-operation overhead, at 16 MB per array.
_VALUES_PER_CALL = 2_000_000


def repartition_across_cores(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Hash-partition rows across all cores. By default, Spark sizes tasks by bytes rather than fitting cost."""
    return df.repartition(task_count(df), *columns)


def fit_candidates(
    packed: DataFrame,
    candidates: Column,
    status: Column,
    kernel: Kernel,
    result_ddl: str,
    num_steps: Column | None = None,
) -> DataFrame:
    """Fit every (series, candidate) pair, returning one row each with ``n_obs``, ``status`` and the results.

    Args:
        packed: packed series. All columns except ``history`` are passed through.
        candidates: an array of structs whose fields are the kernel's parameters and are passed through.
            It is exploded inside the task, so each series is sent to Python once for all candidates.
        status: 'ok' if the series can be fitted, otherwise the reason to skip it. Skipped series get
            null results and are never passed to the kernel.
        result_ddl: the DDL schema of the kernel's output. Non-finite values become null.
        num_steps: the number of steps the kernel runs for a row, if less than its history length.
    """
    length = array_size("history")
    status = when(length.isNull(), "incomplete").otherwise(status)
    input_df = packed.withColumns(
        {"n_obs": length, "status": status, "_candidates": candidates}
    )
    param_schema = input_df.schema["_candidates"].dataType.elementType
    num_steps = when(
        col("status") == "ok", length if num_steps is None else num_steps
    ).otherwise(0)
    input_df = input_df.withColumn("_span", num_steps).drop(*param_schema.names)
    passthrough = input_df.drop("history", "_candidates", "_span").schema
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(
        [
            *passthrough,
            StructField(
                "_fits", ArrayType(StructType([*param_schema, *result_schema]))
            ),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    result_fields = list(to_arrow_schema(result_schema))

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_indices, params, can_fit in _iter_kernel_batches(batch):
                if can_fit:
                    results = _run(kernel, batch["history"], series_indices, params)
                    columns = [
                        to_arrow(results[field.name]).cast(field.type)
                        for field in result_fields
                    ]
                else:
                    columns = [
                        pa.nulls(len(series_indices), field.type)
                        for field in result_fields
                    ]
                fits = pa.StructArray.from_arrays(
                    [*params.flatten(), *columns],
                    [*param_schema.names, *result_schema.names],
                )
                offsets = np.flatnonzero(
                    np.diff(series_indices, prepend=-1, append=-1)
                ).astype("int32")
                series = batch.select(passthrough.names).take(
                    series_indices[offsets[:-1]]
                )
                yield pa.record_batch(
                    [*series.columns, pa.ListArray.from_arrays(offsets, fits)],
                    schema=arrow_schema,
                )

    return input_df.mapInArrow(fit_batches, schema).select(
        *passthrough.names, inline("_fits")
    )


def _iter_kernel_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, pa.StructArray, bool]]:
    """Split a batch's candidates into size-limited kernel calls, longest series first."""
    candidates = batch["_candidates"].flatten()
    series_indices = batch["_candidates"].value_parent_indices().to_numpy()
    num_steps = batch["_span"].to_numpy()[series_indices]
    pending, skipped = np.split(
        np.argsort(-num_steps, kind="stable"), [np.count_nonzero(num_steps)]
    )
    while len(pending):
        chunk, pending = np.split(
            pending, [max(1, _VALUES_PER_CALL // num_steps[pending[0]])]
        )
        yield series_indices[chunk], candidates.take(chunk), True
    if len(skipped):
        yield series_indices[skipped], candidates.take(skipped), False


def _run(
    kernel: Kernel,
    histories: pa.ListArray,
    series_indices: np.ndarray,
    candidates: pa.StructArray,
) -> Mapping[str, np.ndarray]:
    unique_indices, inverse = np.unique(series_indices, return_inverse=True)
    histories = histories.take(unique_indices)
    lengths = histories.value_lengths().to_numpy().astype(int)
    padded = np.zeros((len(unique_indices), lengths.max()))
    padded[np.arange(lengths.max()) < lengths[:, None]] = np.asarray(
        histories.flatten()
    )
    params = {
        field.name: np.asarray(candidates.field(field.name))
        for field in candidates.type
    }
    # An overflow in one fit must not affect the other fits in the batch.
    with np.errstate(all="ignore"):
        return kernel(padded.T.take(inverse, axis=1), lengths[inverse], params)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert kernel output to an Arrow array with one value or list per fit. Non-finite values become null."""
    flat = values.T.ravel()
    array = pa.array(flat, mask=~np.isfinite(flat))
    if values.ndim == 1:
        return array
    return pa.ListArray.from_arrays(
        len(values) * np.arange(values.shape[1] + 1, dtype="int32"), array
    )
