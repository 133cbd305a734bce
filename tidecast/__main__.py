"""Run a job from the command line: ``python -m tidecast JOB --data DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tidecast.plans.demand.baselines import demand_baseline_export
from tidecast.plans.demand.boosting import demand_forecast_job
from tidecast.plans.demand.model_reuse import (
    demand_model_reuse_job,
    demand_saved_model_forecast,
)
from tidecast.plans.demand.revisions import (
    demand_feature_refresh,
    demand_revision_upsert,
)
from tidecast.plans.load.boosting import load_forecast_job
from tidecast.plans.load.day_ahead import load_day_ahead_forecast, load_day_ahead_job
from tidecast.plans.merchants.boosting import (
    merchant_event_effect_job,
    merchant_forecast_job,
)
from tidecast.plans.routes.adjustment import route_seasonal_adjustment_job
from tidecast.plans.routes.studies import (
    classical_model_comparison,
    passenger_forecast_job,
)
from tidecast.plans.stations.arima import arima_study_job
from tidecast.plans.stations.smoothing import (
    single_series_study_job,
    smoothing_study_job,
)
from tidecast.plans.stations.updates import station_model_update_job
from tidecast.session import build_session
from tidecast.streaming.demand import (
    stream_demand_error_monitor,
    stream_revision_upsert,
)
from tidecast.streaming.load import (
    stream_load_latest_features,
    stream_load_sliding_means,
)
from tidecast.streaming.merchants import (
    stream_merchant_ingest,
    stream_merchant_ses_level,
)
from tidecast.streaming.stations import stream_station_monthly_means

JOBS = (
    demand_forecast_job,
    demand_model_reuse_job,
    demand_saved_model_forecast,
    merchant_forecast_job,
    merchant_event_effect_job,
    load_forecast_job,
    load_day_ahead_job,
    load_day_ahead_forecast,
    smoothing_study_job,
    single_series_study_job,
    station_model_update_job,
    arima_study_job,
    passenger_forecast_job,
    classical_model_comparison,
    route_seasonal_adjustment_job,
    demand_baseline_export,
    demand_revision_upsert,
    demand_feature_refresh,
    stream_demand_error_monitor,
    stream_revision_upsert,
    stream_load_latest_features,
    stream_load_sliding_means,
    stream_merchant_ingest,
    stream_merchant_ses_level,
    stream_station_monthly_means,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tidecast", description="Forecast panels of time series on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's results"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on so many cores of this machine"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.local_cores), args.data, args.output)


if __name__ == "__main__":
    main()
