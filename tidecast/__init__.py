"""Profiling, feature engineering and forecasting for large time series panels on Spark."""

import sys

from pyspark import cloudpickle

from tidecast.series import DAILY, HOURLY, MONTHLY, WEEKLY, Frequency, SeriesSpec

__all__ = ["DAILY", "HOURLY", "MONTHLY", "WEEKLY", "Frequency", "SeriesSpec"]

# Pickle this package's code by value with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
