"""Incremental refresh of the clean table from daily batches, without recleaning or rewriting existing rows.

Any batch can change the fill values, and therefore the imputed damage bounds of all earlier reports.
Reports are thus stored once, without imputation, and a ledger records the fill values after each batch. The latest
are applied on read. A refresh writes only new reports and commits by appending its ledger entries.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from crashmart.functions.money import parse_money_bounds
from crashmart.operators.columns import project, create_small_dataframe, sum_measures
from crashmart.operators.duplicates import (
    count_occurrences,
    group_rows,
    prefilter_existing_rows,
)
from crashmart.plans.cleaning import (
    DamageFillValues,
    derive_columns,
    compute_fills_from_labels,
    normalize_labels,
    with_damage_bounds,
)
from crashmart.schema import CLEAN_COLUMNS, REPORT_COLUMNS, WHOLE, build_schema
from crashmart.session import run_concurrently
from crashmart.sources.tables import InsertOnlyTable, read_input, store
from crashmart.sources.workspace import new_temp_path

_LEDGER_SCHEMA = (
    "step BIGINT, batch_id STRING, fill_min DOUBLE, fill_max DOUBLE, files STRING"
)
_STEP_REPORTS_SCHEMA = build_schema(REPORT_COLUMNS).add("step", WHOLE)
_STEP_LABELS_SCHEMA = (
    build_schema(["damage"]).add("step", WHOLE).add("frequency", WHOLE)
)


class IncrementalCleanTable:
    """A clean table built from an initial load (step 0) and incremental batches (one step each)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = InsertOnlyTable(
            spark, f"{folder}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
        )
        self._ledger.create_if_absent()

    def start(self, history_df: DataFrame) -> None:
        """Run the initial load of historical raw reports, unless the table is already initialized."""
        if not self._steps():
            self._apply(
                history_df.withColumn("step", lit(0).cast("bigint")), [None], []
            )

    def refresh(self, deliveries: DataFrame) -> list[str]:
        """Apply batches not yet in the ledger, in ascending order and in a single pass, and return their ids."""
        steps = self._steps()
        if not steps:
            raise ValueError("The table must be started before it is refreshed")
        incoming_ids = {
            row.batch_id for row in deliveries.select("batch_id").distinct().collect()
        }
        new_ids = sorted(incoming_ids - {step.batch_id for step in steps})
        if new_ids:
            step = array_position(lit(new_ids), col("batch_id")) + (len(steps) - 1)
            self._apply(
                deliveries.filter(col("batch_id").isin(new_ids)).withColumn(
                    "step", step
                ),
                new_ids,
                steps,
            )
        return new_ids

    def read(self) -> DataFrame:
        """Return each clean row with the batch that added it and the last later batch that revised its bounds."""
        steps = self._steps()
        batch_ids = lit([step.batch_id for step in steps]).cast("array<string>")

        def get_last_change_step(bound: Column, fill_field: str) -> Column:
            change_steps = (
                curr.step
                for prev, curr in pairwise(steps)
                if prev[fill_field] != curr[fill_field]
            )
            return when(bound.isNull(), max(change_steps, default=0))

        revised_step = greatest(
            *map(
                get_last_change_step,
                parse_money_bounds("damage"),
                DamageFillValues._fields,
            )
        )
        reports_df = self._stored(steps, "reports", _STEP_REPORTS_SCHEMA).withColumn(
            "revised", revised_step
        )
        return derive_columns(
            reports_df, DamageFillValues(steps[-1].fill_min, steps[-1].fill_max)
        ).select(
            *CLEAN_COLUMNS,
            get(batch_ids, expr("int(step)")).alias("added_batch"),
            get(batch_ids, expr("IF(revised > step, revised, NULL)")).alias(
                "revised_batch"
            ),
        )

    def _apply(
        self, df: DataFrame, batch_ids: Sequence[str | None], prior_steps: Sequence[Row]
    ) -> None:
        """Write batches to a directory unique to this attempt, then commit by recording it in the ledger."""
        attempt_dir = f"steps-{len(prior_steps)}-{uuid.uuid4().hex}"
        incoming_df = normalize_labels(project(df, _STEP_REPORTS_SCHEMA.names))
        existing_df = prefilter_existing_rows(
            self._stored(prior_steps, "reports", _STEP_REPORTS_SCHEMA),
            incoming_df,
            REPORT_COLUMNS,
        )
        first_seen_df = group_rows(
            incoming_df.union(existing_df), REPORT_COLUMNS, F.min("step").alias("step")
        )
        datasets = {
            "reports": first_seen_df.filter(col("step") >= len(prior_steps)),
            "labels": count_occurrences(df, ["damage", "step"], "frequency"),
        }
        writes = (
            partial(store, dataset, f"{self._folder}/{attempt_dir}/{name}")
            for name, dataset in datasets.items()
        )
        _, label_counts_df = run_concurrently(self._spark, writes)

        affected_steps = sequence(
            greatest("step", lit(len(prior_steps))),
            lit(len(prior_steps) + len(batch_ids) - 1),
        )
        cumulative_df = label_counts_df.union(
            self._stored(prior_steps, "labels", _STEP_LABELS_SCHEMA)
        ).withColumn("step", explode(affected_steps))
        cumulative_df = cumulative_df.groupBy("step", "damage").agg(
            *sum_measures("frequency")
        )
        steps_df = create_small_dataframe(
            self._spark,
            enumerate(batch_ids, len(prior_steps)),
            "step BIGINT, batch_id STRING",
        )
        entries_df = steps_df.join(
            compute_fills_from_labels(with_damage_bounds(cumulative_df), by=["step"]),
            "step",
            "left",
        )
        self._ledger.append(entries_df.withColumn("files", lit(attempt_dir)))

    def _steps(self) -> list[Row]:
        return sorted(self._ledger.read().collect())

    def _stored(
        self, steps: Sequence[Row], dataset_name: str, schema: StructType
    ) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *{f"{self._folder}/{step.files}/{dataset_name}" for step in steps}
        )


def refresh_clean_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the clean table to match a full rebuild from the raw table and all deliveries, with batch lineage.

    The deliveries are submitted twice to simulate a retry; the second refresh is a no-op.
    """
    table = IncrementalCleanTable(spark, output or new_temp_path(spark, "clean"))
    table.start(read_input(spark, data_dir, "raw_accidents"))
    for _ in range(2):
        table.refresh(read_input(spark, data_dir, "crash_deliveries"))
    return table.read()
