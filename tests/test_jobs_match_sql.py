"""Check that each job with a reference SQL query returns the same rows as DuckDB, including edge cases."""

import importlib
import importlib.util

import pytest

from tests.support import assert_same_rows, run_sql
from thumbcast.cli import available_jobs


def find_jobs_with_sql():
    for name, job in available_jobs().items():
        module_name = f"{job.__module__}_sql"
        statements = (
            vars(importlib.import_module(module_name))
            if importlib.util.find_spec(module_name)
            else {}
        )
        if name.upper() in statements:
            yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, odd_data, job, sql):
    assert_same_rows(job(spark, odd_data), run_sql(sql, odd_data))
