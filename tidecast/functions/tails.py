"""Two-sided p-values of test statistics."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    atan2,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
)


def two_sided_normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score. Uses a UDF because Spark has no built-in error function."""

    @arrow_udf("double")
    def erfc(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if x is None else math.erfc(x) for x in values.to_pylist()],
            pa.float64(),
        )

    return erfc(F.abs(z) / math.sqrt(2))


def two_sided_f_p_value(ratio: Column, dof: Column) -> Column:
    """Return twice the smaller tail of F(dof, dof), using the finite series for the equivalent Student's t tail."""
    sine = F.abs(ratio - 1) / (ratio + 1)
    cosine = 2 * sqrt(ratio) / (ratio + 1)
    is_odd = dof % 2 == 1
    # The series contains every second power of the cosine below dof - 1 and is evaluated with Horner's rule.
    powers = F.filter(sequence(dof - 2, lit(-2), lit(-2)), lambda power: power >= 0)
    series = aggregate(
        powers,
        lit(0.0),
        lambda acc, power: 1 + acc * cosine**2 * (power + 1) / (power + 2),
    )
    central_prob = when(
        is_odd, (atan2(sine, cosine) + sine * cosine * series) * 2 / math.pi
    ).otherwise(sine * series)
    return when(ratio.isNotNull(), greatest(1 - central_prob, lit(0.0)))
