"""Tests for the boosted-tree operators, using a direct traversal of MLlib's tree debug string as the reference."""

from __future__ import annotations

import re
import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from tidecast.workspace import setting


def predict_subtree(lines, vectors):
    """Parse the next subtree from the debug string lines and return its prediction for each feature vector."""
    line = next(lines)
    if line.startswith("Predict: "):
        return np.full(len(vectors), float(line.removeprefix("Predict: ")))
    feature, threshold, categories = re.fullmatch(
        r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)", line
    ).groups()
    values = vectors[:, int(feature)]
    left_mask = (
        values <= float(threshold)
        if threshold
        else np.isin(values, [*map(float, categories.split(","))])
    )
    return np.where(
        left_mask, predict_subtree(lines, vectors), predict_subtree(lines, vectors)
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows whose label depends on x, on whether x is missing, and on one category."""
    rng = np.random.default_rng(0)
    x = rng.uniform(-2, 2, 3000)
    kind = rng.choice([1, 2, 3], 3000)
    x[::10], kind[0] = np.nan, 99
    y = np.where(np.isnan(x), -3, x**2) + 2 * (kind == 2) + rng.normal(0, 0.2, 3000)
    return spark.createDataFrame(
        pa.table(
            {"id": range(3000), "x": x, "flat": [1.0] * 3000, "kind": kind, "y": y}
        )
    )


def test_overlapping_config_overrides_restore_original_value(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    original = spark.conf.get(conf_key)
    first = setting(spark, conf_key, "5")
    second = setting(spark, conf_key, "7")
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "7"
    second.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original
