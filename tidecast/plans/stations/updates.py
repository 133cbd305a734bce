"""Incremental updates of each station's Holt-Winters model as new months arrive, without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, inline, when, year

from tidecast.operators.columns import drop_nulls
from tidecast.operators.packing import has_history, pack_series
from tidecast.operators.resample import resample
from tidecast.plans.stations import panel
from tidecast.plans.stations.panel import MIN_MONTHS, HOLDOUT_START, STATIONS
from tidecast.plans.stations.smoothing import HOLT_WINTERS, untuned
from tidecast.sources.keyed_table import partition_by_bucket
from tidecast.sources.outputs import OutputStore
from tidecast.workspace import ScratchTables

# Start date of each batch that the job replays. The last batch is open-ended.
BATCH_BOUNDARY_DATES = (HOLDOUT_START, date(1998, 2, 1), date(2000, 1, 1))

_MODEL_SCHEMA = (
    "station_id bigint, start date, n_obs int, alpha double, beta double, gamma double,"
    " final_level double, final_trend double, final_season array<double>"
)
_FORECAST_LOG_SCHEMA = (
    "station_id bigint, month_start date, yhat double, actual double, trend double"
)


class StationModelStore:
    """Manages the ``models`` and ``forecast_log`` tables in an output directory."""

    def __init__(self, outputs: OutputStore) -> None:
        self.models = outputs.keyed_table(
            "models", STATIONS.keys, _MODEL_SCHEMA, partition_by_bucket("station_id")
        )
        self.log = outputs.keyed_table(
            "forecast_log", STATIONS.row_key, _FORECAST_LOG_SCHEMA, year("month_start")
        )

    def fit(self, series_df: DataFrame) -> None:
        """Fit models on the packed series, overwrite the stored models and clear the forecast log."""
        spark = series_df.sparkSession
        self.models.replace(
            untuned(HOLT_WINTERS, series_df).to(
                spark.createDataFrame([], _MODEL_SCHEMA).schema
            )
        )
        self.log.replace(spark.createDataFrame([], _FORECAST_LOG_SCHEMA))

    def update(self, samples_df: DataFrame) -> None:
        """Update the models with a batch of complete months, logging each month's forecast first.

        Months that a model has already processed are ignored and log rows are upserted by key,
        so the update is idempotent and safe to retry after an interruption.
        """
        monthly_means_df = resample(
            drop_nulls(samples_df, ["co2"]), STATIONS, co2=avg("co2")
        )
        models_df = self.models.read()
        with ScratchTables("update") as scratch:
            updated_df = scratch.store(
                HOLT_WINTERS.advance(models_df, monthly_means_df, STATIONS)
            )
            self.log.upsert(updated_df.select("station_id", inline("steps")))
            self.models.upsert(updated_df.select(*models_df.columns))


def station_model_update_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: Sequence[date] = BATCH_BOUNDARY_DATES,
) -> DataFrame:
    """Fit each station's model on the samples before the first batch, then apply the batches in order.

    Writes ``skipped_stations``, ``models`` and the returned ``forecast_log`` of one-month-ahead forecasts.
    """
    outputs = OutputStore(spark, output_dir, "station-updates")
    month_start = col("month_start")
    samples_df = panel.load_samples(spark, data_dir)
    model_store = StationModelStore(outputs)
    series_df = pack_series(
        panel.resample_and_backfill(samples_df.filter(month_start < deliveries[0])),
        STATIONS,
    )
    skip_reason = when(~has_history(MIN_MONTHS), "too_short")
    outputs.table(
        "skipped_stations",
        panel.find_skipped_stations(spark, data_dir, series_df, skip_reason),
    )
    model_store.fit(series_df.filter(skip_reason.isNull()))
    for batch_start, batch_end in pairwise([*deliveries, date.max]):
        model_store.update(
            samples_df.filter((month_start >= batch_start) & (month_start < batch_end))
        )
    return model_store.log.read()
