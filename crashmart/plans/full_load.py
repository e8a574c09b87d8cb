"""Daily entry point that loads CSV files into the raw table, clean table and star schema."""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from crashmart.errors import LoadFailedError
from crashmart.operators.keys import require_rows
from crashmart.operators.profile import count_rows
from crashmart.plans.cleaning import clean
from crashmart.plans.ingest import load_raw, raw_table
from crashmart.plans.star import FULL_BATCH, Star, as_batch
from crashmart.schema import (
    CLEAN_SCHEMA,
    CLEAN_TABLE,
    FACT_TABLE,
    RAW_TABLE,
    get_layer_entry,
)
from crashmart.sources import filesystem
from crashmart.sources.tables import Table

# The main table of each layer.
LAYER_TABLES = {"raw": RAW_TABLE, "clean": CLEAN_TABLE, "model": FACT_TABLE}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerPaths:
    """Directory paths of the raw, clean and model layers."""

    raw: str
    clean: str
    model: str

    @classmethod
    def under(cls, base_dir: str) -> Self:
        """Return paths with each layer in its own subdirectory of ``base_dir``."""
        return cls(f"{base_dir}/raw", f"{base_dir}/clean", f"{base_dir}/model")

    def tables(self, spark: SparkSession) -> dict[str, Table]:
        """Return all eight tables, keyed by name."""
        return {
            RAW_TABLE: raw_table(spark, self.raw),
            CLEAN_TABLE: Table(spark, f"{self.clean}/{CLEAN_TABLE}", CLEAN_SCHEMA),
            **Star(spark, self.model).tables,
        }

    def table_of(self, spark: SparkSession, layer: str) -> Table:
        """Return the main table of the ``raw``, ``clean`` or ``model`` layer."""
        return self.tables(spark)[get_layer_entry(layer, LAYER_TABLES)]


def full_load(
    spark: SparkSession,
    source: str,
    layers: LayerPaths,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Update all three layers from the CSV files in ``source`` and return each table's row count.

    Every stage is idempotent, so an interrupted run can be restarted and a second complete run
    changes nothing. ``on_stage`` is called after each stage: ``raw``, ``clean``, ``dimensions`` and
    ``facts``. Each run writes a status file to ``runs`` in the raw layer. Any failure raises
    :class:`LoadFailedError`.
    """
    status_path = f"{layers.raw}/runs/{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    completed_stages: list[str] = []

    def record_status(status: str, error: str | None = None) -> None:
        log.info("Full load %s; finished stages: %s", status, completed_stages)
        progress = {"status": status, "finished": completed_stages, "error": error}
        filesystem.write_note(spark, status_path, json.dumps(progress))

    try:
        for stage in _run_stages(spark, source, layers):
            completed_stages.append(stage)
            record_status("running")
            if on_stage:
                on_stage(stage)
    except Exception as error:
        record_status("failed", repr(error))
        raise LoadFailedError(
            f"The full load stopped after the stages {completed_stages}: {error}"
        ) from error
    record_status("succeeded")
    return count_rows(
        {name: table.read() for name, table in layers.tables(spark).items()}
    )


def _run_stages(spark: SparkSession, source: str, layers: LayerPaths) -> Iterator[str]:
    load_raw(spark, source, layers.raw)
    yield "raw"

    clean_table = layers.table_of(spark, "clean")
    clean_table.replace(clean(layers.table_of(spark, "raw").read()))
    yield "clean"

    batch = as_batch(require_rows(clean_table.read(), "The clean table"), FULL_BATCH)
    star = Star(spark, layers.model)
    dimension_members = star.add_members(batch).used
    yield "dimensions"

    star.add_facts(batch, dimension_members)
    yield "facts"
