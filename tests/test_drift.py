import json
import math

import numpy as np
import pytest

from plumbline import schemas
from plumbline.plans import drift as plans
from plumbline.plans.drift_sql import DRIFT_WASSERSTEIN
from plumbline.sources.frames import create_dataframe
from plumbline.sources.tables import load
from tests.builders import time_at
from tests.comparing import run_sql, collect_sorted_tuples


def make_numeric_df(spark, **columns):
    num_rows = max(map(len, columns.values()))
    padded = [
        [*values, *[None] * (num_rows - len(values))] for values in columns.values()
    ]
    return create_dataframe(spark, zip(*padded), schemas.columns_ddl(columns, "double"))


@pytest.fixture(scope="module")
def pair(spark):
    invalid_values = [None, math.nan, math.inf]
    reference_df = make_numeric_df(
        spark,
        moved=[1, 2, 3, 4, *invalid_values],
        same=[1, 2],
        constant=[0.1] * 3,
        lost=[1, 2],
        none=invalid_values,
    )
    current_df = make_numeric_df(
        spark,
        moved=[2, 3, 4, 9],
        same=[1, 2] * 3,
        constant=[0.2],
        lost=invalid_values,
        none=[],
    )
    return reference_df, current_df


def test_approx_wasserstein_is_within_tolerance_of_exact(spark, medium_data):
    exact = {
        row["feature"]: row["normed_distance"]
        for row in run_sql(DRIFT_WASSERSTEIN, medium_data).to_pylist()
    }
    estimates = collect_sorted_tuples(
        plans.drift_wasserstein_approx(spark, medium_data), "feature", "normed_distance"
    )
    assert dict(estimates) == pytest.approx(exact, abs=0.009)
