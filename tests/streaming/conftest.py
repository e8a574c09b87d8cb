"""Fixtures for running streaming jobs against a file source."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crashmart.schema import DELIVERY_SCHEMA
from crashmart.streaming.arrivals import FileStreamSource
from tests.builders import to_arrow_table
from tests.faults import inject_failure


@pytest.fixture
def feed(spark, tmp_path):
    """Return a file stream source with an empty landing directory and an output path."""
    (tmp_path / "source").mkdir()
    return FileStreamSource(spark, str(tmp_path / "source"), str(tmp_path / "output"))


@pytest.fixture
def deliver_with_crash(feed):
    """Return a helper that streams two batches, failing between the first batch's ``final_write`` and its commit."""

    def write_batch(name, reports):
        pq.write_table(
            to_arrow_table(reports, DELIVERY_SCHEMA), f"{feed.source}/{name}.parquet"
        )

    def run_with_restart(job, first_batch, second_batch, final_write):
        write_batch("first", first_batch)
        with inject_failure(*final_write, after_running=True), pytest.raises(
            StreamingQueryException, match="InjectedError"
        ):
            job.start().awaitTermination()
        write_batch("second", second_batch)
        job.start().awaitTermination()

    return run_with_restart
