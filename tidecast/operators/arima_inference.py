"""Inference for fitted ARIMA models: coefficient and forecast standard errors, and residual diagnostics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    col,
    exp,
    floor,
    get,
    inline,
    kurtosis,
    lit,
    posexplode,
    skewness,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tidecast.functions.tails import two_sided_f_p_value, two_sided_normal_p_value
from tidecast.kernels import inference
from tidecast.kernels.arima import FACTORS
from tidecast.operators.arima import ORDERS, Arima
from tidecast.operators.fitting import Kernel, fit_candidates
from tidecast.series import SeriesSpec

# Standard normal critical value for a two-sided 95% interval.
Z_SCORE_95 = 1.959964
RESIDUAL_TESTS = (
    "skew",
    "kurtosis",
    "jarque_bera",
    "jarque_bera_p",
    "ljung_box",
    "ljung_box_p",
    "variance_ratio",
    "variance_ratio_p",
)
# A term is unidentifiable if its gradients are collinear with the others' to within this relative tolerance.
_SINGULARITY_TOLERANCE = 1e-13


def _invert_matrices(df: DataFrame, size: int) -> DataFrame:
    """Invert each positive definite, row-major ``matrix`` with the sweep operator. Singular matrices become nulls."""

    def sweep(matrix: Column, pivot: Column) -> Column:
        diag_index = pivot * (size + 1)
        divisor = when(
            matrix[diag_index] > _SINGULARITY_TOLERANCE * col("matrix")[diag_index],
            matrix[diag_index],
        )

        def update_entry(entry: Column, index: Column) -> Column:
            row = floor(index / size).cast("int")
            column = index % size
            pivot_col_entry = when(row == pivot, -1.0).otherwise(
                matrix[row * size + pivot]
            )
            pivot_row_entry = when(column == pivot, 1.0).otherwise(
                matrix[pivot * size + column]
            )
            return (
                when((row == pivot) | (column == pivot), 0.0).otherwise(entry)
                - pivot_col_entry * pivot_row_entry / divisor
            )

        return transform(matrix, update_entry)

    return df.withColumn("matrix", aggregate(lit(list(range(size))), "matrix", sweep))


def _confidence_interval(estimate_col: str, prefix: str) -> dict[str, Column]:
    margin = Z_SCORE_95 * col("std_error")
    return {
        f"{prefix}_low": col(estimate_col) - margin,
        f"{prefix}_high": col(estimate_col) + margin,
    }


@dataclass(frozen=True)
class ArimaInference:
    """Per-series ARIMA models that share the same orders, each stored with its training data.

    A model's mean, if it has one, is treated as known.
    """

    family: Arima
    spec: SeriesSpec
    orders: Mapping[str, int]
    models: DataFrame

    @classmethod
    def fit(
        cls,
        family: Arima,
        packed: DataFrame,
        spec: SeriesSpec,
        steps: int = 0,
        **orders: int,
    ) -> ArimaInference:
        """Fit the models with :meth:`Arima.fit`, retaining each series' history."""
        models = family.fit(
            packed.withColumn("_fitted", col("history")), spec, steps, **orders
        )
        return cls(
            family,
            spec,
            dict.fromkeys(ORDERS, 0) | orders,
            models.withColumnRenamed("_fitted", "history"),
        )

    def coefficient_errors(self) -> DataFrame:
        """Return ``estimate``, ``std_error``, ``z``, ``p_value`` and a 95% interval per 'ok' model and ``term``.

        Terms have names like ``ar1``, ``sma2`` and ``sigma2``. Standard errors use the outer product of gradients
        (OPG) of each observation's exact log-likelihood, and are null if the summed matrix is singular.
        """
        keys = self.spec.keys
        term_names = inference.term_names(self.orders)
        gradient_cols = [f"{name}_slope" for name in term_names]
        opg_matrix = array(
            *[
                F.sum(col(left) * col(right))
                for left, right in product(gradient_cols, repeat=2)
            ]
        )
        opg_df = (
            self._by_period(inference.gradients, gradient_cols)
            .groupBy(*keys, *term_names)
            .agg(opg_matrix.alias("matrix"))
        )
        terms = [
            struct(
                lit(name).alias("term"),
                col(name).alias("estimate"),
                sqrt(col("matrix")[index * (len(term_names) + 1)]).alias("std_error"),
            )
            for index, name in enumerate(term_names)
        ]
        rows = _invert_matrices(opg_df, len(term_names)).select(
            *keys, inline(array(*terms))
        )
        z = try_divide("estimate", "std_error")
        return rows.withColumns(
            {
                "z": z,
                "p_value": two_sided_normal_p_value(z),
                **_confidence_interval("estimate", "ci"),
            }
        )

    def residual_tests(self) -> DataFrame:
        """Return each 'ok' model's terms, number of ``residuals`` and ``RESIDUAL_TESTS`` results.

        The standardized one-step errors are tested for normality (Jarque-Bera), lag-1 autocorrelation
        (Ljung-Box), and heteroskedasticity (variance of the last third against the first third).
        """
        window = self.spec.whole_series()
        model_cols = [*self.spec.keys, *inference.term_names(self.orders), "residuals"]
        error = col("error")
        centered = col("centred")
        n = col("residuals").cast("bigint")
        third = floor((n + 1) / 3)
        rows = self._by_period(inference.one_step_errors, ["error"])
        rows = rows.withColumn("centred", error - avg(error).over(window))
        rows = rows.withColumn(
            "previous", F.lag(centered).over(window.orderBy("period"))
        )
        sum_of_squares = F.sum(centered**2)
        moments = rows.groupBy(*model_cols).agg(
            skewness(error).alias("skew"),
            (kurtosis(error) + 3).alias("kurtosis"),
            try_divide(F.sum(centered * col("previous")), sum_of_squares).alias(
                "correlation"
            ),
            try_divide(
                F.sum(when(col("period") >= n - third, error**2)),
                F.sum(when(col("period") < third, error**2)),
            ).alias("variance_ratio"),
        )
        jarque_bera = n * (col("skew") ** 2 + (col("kurtosis") - 3) ** 2 / 4) / 6
        ljung_box = try_divide(n * (n + 2) * col("correlation") ** 2, n - 1)
        tests = {
            "jarque_bera": jarque_bera,
            "jarque_bera_p": exp(-jarque_bera / 2),
            "ljung_box": ljung_box,
            "ljung_box_p": two_sided_normal_p_value(sqrt(ljung_box)),
            "variance_ratio_p": two_sided_f_p_value(col("variance_ratio"), third),
        }
        return moments.withColumns(tests).select(*model_cols, *RESIDUAL_TESTS)

    def intervals(self, steps: int, keep: Sequence[str] = ()) -> DataFrame:
        """Extend :meth:`Arima.forecast` with the exact ``std_error``, a 95% prediction interval and ``is_covered``.

        ``is_covered`` flags actual values that fall within the interval. Parameter estimates are treated as known.
        """
        rows = self._run(
            partial(inference.forecast_errors, steps=steps), "std_errors array<double>"
        )
        rows = self.family.forecast(rows, self.spec, steps, ["std_errors", *keep])
        rows = rows.withColumn("std_error", get("std_errors", col("step") - 1)).drop(
            "std_errors"
        )
        is_covered = col("actual").between(col("yhat_low"), col("yhat_high"))
        return rows.withColumns(_confidence_interval("yhat", "yhat")).withColumn(
            "is_covered", is_covered
        )

    def _by_period(self, kernel: Kernel, result_cols: Sequence[str]) -> DataFrame:
        """Explode the kernel's ``result_cols`` to one row per 'ok' model and zero-based ``period`` with a residual."""
        num_residuals = (
            col("n_obs") - self.orders["d"] - self.orders["sd"] * self.family.period
        )
        rows = self._run(
            kernel, ", ".join(f"{name} array<double>" for name in result_cols)
        ).filter("status = 'ok'")
        model_cols = [*self.spec.keys, *inference.term_names(self.orders)]
        periods = posexplode(F.slice(arrays_zip(*result_cols), 1, num_residuals)).alias(
            "period", "found"
        )
        return rows.select(
            *model_cols, num_residuals.alias("residuals"), periods
        ).select(*model_cols, "residuals", "period", "found.*")

    def _run(self, kernel: Kernel, result_schema: str) -> DataFrame:
        coefficients = [
            get(name, lag).alias(f"{name}{lag + 1}")
            for name, order in FACTORS.items()
            for lag in range(self.orders[order])
        ]
        estimates = array(struct(*coefficients, "sigma2", "mu"))
        bound_kernel = partial(kernel, orders=self.orders, period=self.family.period)
        return fit_candidates(
            self.models, estimates, col("status"), bound_kernel, result_schema
        )
