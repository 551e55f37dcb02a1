"""Check that models with default settings meet their accuracy targets on 25,000 training rows.

Tests marked ``slow`` take minutes each and run only with ``-m slow``.
"""

import numpy as np
import pytest

from tests.support import r_squared
from thumbcast.plans import end_to_end


def slow_param(job, *values):
    return pytest.param(job, *values, marks=pytest.mark.slow)


@pytest.mark.parametrize(
    ("job", "scale", "goal"),
    [
        (end_to_end.raw_to_predictions, "log", 0.5),
    ],
)
def test_r_squared_exceeds_goal_on_test_split(spark, large_data, job, scale, goal):
    test_pdf = job(spark, large_data).where("split = 'test'").toPandas()
    assert r_squared(test_pdf[f"actual_{scale}"], test_pdf[f"predicted_{scale}"]) > goal
