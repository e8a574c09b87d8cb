"""Fixtures that load the sample reports as pandas DataFrames for validating predictions."""

import pytest

from crashmart.plans.common_sql import with_bounds
from crashmart.schema import CATEGORY_COLUMNS
from tests.comparison import run_sql


def with_normalized_labels(table_name, data_dir):
    """Load a table with its damage bounds, trimming and upper-casing the category labels."""
    reports = run_sql(f"FROM {with_bounds(table_name)}", data_dir).to_pandas()
    return reports.assign(
        **{name: reports[name].str.strip().str.upper() for name in CATEGORY_COLUMNS}
    )


@pytest.fixture(scope="package")
def raw(sample_dir):
    """Return the raw sample reports."""
    return with_normalized_labels("raw_accidents", sample_dir)


@pytest.fixture(scope="package")
def typed(sample_dir):
    """Return the typed sample reports, indexed by id."""
    return with_normalized_labels("typed_accidents", sample_dir).set_index("id")


@pytest.fixture(scope="package")
def earlier(typed):
    """Return the training set: reports of crashes before 2024."""
    return typed[typed.crash_date < "2024"]


@pytest.fixture(scope="package")
def later(typed):
    """Return the held-out set: reports of crashes from 2024 onward."""
    return typed[typed.crash_date >= "2024"]
