"""One-hot encoding. Fitted categories are stored in a DataFrame to support high-cardinality columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

from tidecast.operators.ordering import number_rows
from tidecast.operators.skew import join_lookup

MAX_INDICATOR_COLUMNS = 5000


def indicator_name(column: str, value: object) -> str:
    """Return the indicator name for a value, such as ``store_7``. Booleans are lowercased, as in SQL."""
    return f"{column}_{str(value).lower() if isinstance(value, bool) else value}"


def indicator_columns(categories: Mapping[str, Sequence[object]]) -> dict[str, Column]:
    """Build a 0/1 indicator for each category of each column. Nulls encode as all zeros."""
    return {
        indicator_name(column, value): col(column).eqNullSafe(lit(value)).cast("int")
        for column, values in categories.items()
        for value in values
    }


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct non-null value of each column, in a single pass over ``df``.

    Each value keeps its original column and type, and the other columns are null. ``slot`` is that
    column's index in ``columns``, ``name`` is the indicator name and ``rows`` is the row count.
    """
    counts = df.groupingSets([[c] for c in columns], *columns).agg(
        F.count("*").alias("rows")
    )
    slots = [when(col(c).isNotNull(), slot) for slot, c in enumerate(columns)]
    names = [concat(lit(f"{c}_"), col(c).cast("string")) for c in columns]
    named_counts = counts.withColumns(
        {"slot": coalesce(*slots), "name": coalesce(*names)}
    )
    return named_counts.filter(col("slot").isNotNull())


def _group_categories_by_column(
    categories: DataFrame, columns: Sequence[str]
) -> dict[str, list[object]]:
    rows = categories.select(*columns).collect()
    return {
        name: sorted(row[name] for row in rows if row[name] is not None)
        for name in columns
    }


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoding, with indicators indexed from 0 by column and then by ascending value.

    Attributes:
        indicators: the :func:`count_categories` rows for the encoded categories, plus their ``position``.
    """

    columns: tuple[str, ...]
    indicators: DataFrame
    size: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> OneHotEncoding:
        """Fit the encoding on ``df``. ``drop_first`` omits each column's smallest category."""
        indicators = number_rows(
            count_categories(df, columns), ["slot", *columns], "position"
        )
        slot_stats = (
            indicators.groupBy("slot").agg(F.min("position"), F.count("*")).collect()
        )
        size = sum(count for _, _, count in slot_stats)
        if drop_first:
            position = col("position")
            dropped_positions = [start for _, start, _ in slot_stats]
            dropped_before = sum(
                (position > start).cast("int") for start in dropped_positions
            )
            retained = indicators.filter(~position.isin(dropped_positions))
            indicators = retained.withColumn("position", position - dropped_before)
            size = size - len(slot_stats)
        return cls(tuple(columns), indicators, size)

    @cached_property
    def spans(self) -> list[range]:
        """The range of indicator positions for each column that has indicators."""
        slot_stats = (
            self.indicators.groupBy("slot")
            .agg(F.min("position"), F.count("*"))
            .collect()
        )
        return [range(start, start + count) for _, start, count in sorted(slot_stats)]

    def only(self, names: Collection[str]) -> OneHotEncoding:
        """Return an encoding restricted to the indicators in ``names``, reindexed from 0."""
        selected = self.indicators.filter(
            col("name").isin(list(names))
        ).withColumnRenamed("position", "_before")
        indicators = number_rows(selected, ["_before"], "position").drop("_before")
        return OneHotEncoding(self.columns, indicators, indicators.count())

    def categories(self) -> DataFrame:
        """Return each encoded category with its ``column``, 0-based index in that column (``place``) and ``name``."""
        slot_starts = dict(
            self.indicators.groupBy("slot").agg(F.min("position")).collect()
        )
        start = lit([slot_starts.get(slot, 0) for slot in range(len(self.columns))])[
            col("slot")
        ]
        column = lit(list(self.columns))[col("slot")].alias("column")
        return self.indicators.select(
            column,
            *self.columns,
            (col("position") - start).cast("int").alias("place"),
            "name",
        )

    def sparse(self, df: DataFrame) -> DataFrame:
        """Add ``hot_names`` and ``hot_positions`` for the active indicators, and the total ``indicator_count``.

        Null and unseen values activate no indicator.
        """
        encoded = df
        for column in self.columns:
            lookup = self.indicators.filter(col(column).isNotNull()).select(
                column,
                col("name").alias(f"_name_{column}"),
                col("position").cast("int").alias(f"_position_{column}"),
            )
            encoded = join_lookup(encoded, lookup, [column], "left", self.size)

        def build_non_null_array(field: str) -> Column:
            entries = [col(f"_{field}_{column}") for column in self.columns]
            return concat(
                *[when(e.isNotNull(), array(e)).otherwise(array()) for e in entries]
            )

        hot_cols = {
            "hot_names": build_non_null_array("name"),
            "hot_positions": build_non_null_array("position"),
        }
        return encoded.withColumns(hot_cols).select(
            *df.columns, *hot_cols, lit(self.size).alias("indicator_count")
        )

    def dense(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with 0/1 indicator columns; raise above ``MAX_INDICATOR_COLUMNS``."""
        if self.size > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.size} indicators are too many for columns; use sparse()"
            )
        return df.withColumns(
            indicator_columns(
                _group_categories_by_column(self.indicators, self.columns)
            )
        ).drop(*self.columns)
