"""Bitmap sets for filtering a wide table without shuffling it.

Each bitmap row encodes 256 integers, so a bitmap can be broadcast when a plain list would be too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from tidecast.operators.skew import join_lookup
from tidecast.workspace import ScratchTables, materialize

_CHUNK_BITS = 8
_WORD_BITS = 6
_WORDS_PER_CHUNK = 1 << _CHUNK_BITS - _WORD_BITS
_BITS_PER_KEY = 32
# Caps the bitmap at 16 MB, with few enough rows to broadcast.
_MAX_HASH_BITS = 1 << 27


@dataclass(frozen=True, eq=False)
class Bitmap:
    """The distinct values of the non-negative integer expression ``number``, stored in ``size`` rows."""

    table: DataFrame
    size: int
    number: Column

    @classmethod
    def of(
        cls, df: DataFrame, number: Column, scratch: ScratchTables | None = None
    ) -> Bitmap:
        """Build an exact bitmap of ``number``. Without ``scratch``, it persists until the application ends."""
        chunk, word, bit = _bit_position(number)
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
        words = array(
            *[
                bit_or(when(word == i, mask).otherwise(0))
                for i in range(_WORDS_PER_CHUNK)
            ]
        )
        table = df.groupBy(chunk.alias("_run")).agg(words.alias("_words"))
        table = scratch.store(table) if scratch else materialize(table, "bitmap")
        return cls(table, table.count(), number)

    @classmethod
    def of_keys(
        cls, df: DataFrame, keys: tuple[str, ...], scratch: ScratchTables | None = None
    ) -> Bitmap:
        """Build a size-capped bitmap of key hashes. It has no false negatives; false positives grow with key count."""
        num_bits = min(_BITS_PER_KEY * df.count() + 1, _MAX_HASH_BITS)
        return cls.of(df, pmod(xxhash64(*keys), num_bits), scratch)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into matched and unmatched rows. Column types must match those used to build the bitmap."""
        chunk, word, bit = _bit_position(self.number)
        joined = join_lookup(
            df.withColumn("_run", chunk), self.table, ["_run"], "left", self.size
        )
        is_member = getbit(zeroifnull(col("_words")[word]), bit) == 1
        return joined.filter(is_member).drop("_run", "_words"), joined.filter(
            ~is_member
        ).drop("_run", "_words")


def _bit_position(number: Column) -> tuple[Column, Column, Column]:
    word = shiftright(number, _WORD_BITS) % _WORDS_PER_CHUNK
    bit = number % (1 << _WORD_BITS)
    return shiftright(number, _CHUNK_BITS), word.cast("int"), bit.cast("int")
