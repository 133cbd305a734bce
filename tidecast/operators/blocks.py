"""Split long series into overlapping blocks so window functions can run in parallel.

Rows are numbered in panel order and split into equal-sized blocks. Each block also gets copies of
the preceding rows that its windows need, and the copies are dropped afterwards. Results match those
of a window over the whole series, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, when

from tidecast.operators.ordering import number_rows
from tidecast.operators.skew import get_max_group_rows
from tidecast.series import SeriesSpec

IS_CORE_ROW = "_is_own"
_ROW = "_row"
_BLOCK = "_block"


def window(spec: SeriesSpec) -> WindowSpec:
    """Return a window partitioned by series and block, in time order."""
    return Window.partitionBy(*spec.keys, _BLOCK).orderBy(_ROW)


def split(
    df: DataFrame, spec: SeriesSpec, lookback: int, ffill_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign rows to blocks and add overlap rows. ``IS_CORE_ROW`` is true for the original rows.

    Each block gets the ``lookback`` rows preceding it. For each of ``ffill_columns`` it also gets the
    last non-null value before those rows, along with the ``lookback`` rows preceding that value.
    """
    block_size = get_max_group_rows(df)
    numbered = number_rows(df, spec.row_key, _ROW)
    row = col(_ROW)
    # A forward-filled value at the start of the overlap needs its own lookback.
    overlap = 2 * lookback if ffill_columns else lookback
    target_blocks = explode(
        sequence(_block_id(row, block_size), _block_id(row + overlap, block_size))
    )
    replicated = numbered.withColumn(_BLOCK, target_blocks)
    if ffill_columns:
        extra_rows = [
            _rows_before_null_runs(numbered, spec, name, block_size, lookback)
            for name in ffill_columns
        ]
        replicated = replicated.unionByName(
            numbered.join(reduce(DataFrame.union, extra_rows).distinct(), _ROW)
        )
    return replicated.withColumn(IS_CORE_ROW, col(_BLOCK) == _block_id(row, block_size))


def _block_id(row: Column, block_size: int) -> Column:
    return floor(row / block_size)


def _rows_before_null_runs(
    numbered: DataFrame, spec: SeriesSpec, column: str, block_size: int, lookback: int
) -> DataFrame:
    """Return the (block, row) pairs needed beyond the overlap when a block starts in a run of nulls."""
    row, block = col(_ROW), col(_BLOCK)
    last_non_null = numbered.groupBy(
        *spec.keys, _block_id(row + lookback, block_size).alias(_BLOCK)
    ).agg(F.max(when(col(column).isNotNull(), row)).alias("_last_value"))
    preceding_blocks = (
        spec.whole_series().orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    )
    anchors = last_non_null.select(
        block, F.max("_last_value").over(preceding_blocks).alias("_anchor")
    )
    lookback_rows = explode(sequence(col("_anchor") - lookback, "_anchor")).alias(_ROW)
    return anchors.select(block, lookback_rows).filter(
        row < block * block_size - 2 * lookback
    )
