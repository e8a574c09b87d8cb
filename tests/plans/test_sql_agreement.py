"""Check every job that has a SQL equivalent against its reference query."""

import importlib
import importlib.util
import inspect

import pytest

from crashmart.catalog import discover_jobs
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

# Physical plan nodes that evaluate Python UDFs or compare all pairs of rows.
UNSCALABLE_NODES = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def get_job_sql(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if missing."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert_same_rows(result_df, run_sql(get_job_sql(job), data_dir))
    assert [
        node for node in UNSCALABLE_NODES if node in get_physical_plan(result_df)
    ] == []


def test_every_job_has_docstring():
    assert [
        name for name, job in discover_jobs().items() if not inspect.getdoc(job)
    ] == []
