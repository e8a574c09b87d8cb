"""Full and incremental load jobs for the star schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crashmart.errors import IntegrityError
from crashmart.functions.dates import year_of
from crashmart.operators.columns import sum_or_zero, union_all
from crashmart.operators.keys import require_rows
from crashmart.plans.cleaning import clean_each_batch, clean_records
from crashmart.plans.dimensions import (
    value_by_dimension,
    read_prior_dimensions,
    union_dimensions,
    with_natural_keys,
)
from crashmart.plans.star import FULL_BATCH, Star, as_batch, in_batches
from crashmart.schema import CLEAN_COLUMNS, NATURAL_KEY_COLUMNS, TIME, build_schema
from crashmart.session import run_concurrently
from crashmart.sources.tables import Table, read_input
from crashmart.sources.workspace import checkpoint, new_temp_path, scratch_folder


@contextmanager
def cleaned_batches(deliveries: DataFrame) -> Iterator[DataFrame]:
    """Clean the deliveries per batch and stage them for a star schema load until the context exits."""
    with scratch_folder(deliveries.sparkSession) as staging_dir:
        staging_table = Table(
            deliveries.sparkSession,
            staging_dir,
            build_schema((*CLEAN_COLUMNS, "batch_id")),
            ("batch_id",),
        )
        staging_table.append(clean_each_batch(deliveries))
        yield staging_table.read()


def build_star(clean_df: DataFrame, folder: str) -> Star:
    """Build a star schema in ``folder`` from an entire stored clean table."""
    star = Star(clean_df.sparkSession, folder)
    batch_df = as_batch(clean_df, FULL_BATCH)
    star.add_facts(batch_df, star.add_members(batch_df).used)
    return star


def build_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five dimension tables from the raw reports and return all their members."""
    star = Star(spark, output or new_temp_path(spark, "star"))
    star.add_members(with_natural_keys(read_input(spark, data_dir, "raw_accidents")))
    return union_dimensions(star.dimensions())


def build_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw table, build a star schema from it and return one fact per clean row."""
    output = output or new_temp_path(spark, "star")
    return (
        build_star(clean_records(spark, data_dir, output), output)
        .facts()
        .drop("batch_id")
    )


def load_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: str = FULL_BATCH,
) -> DataFrame:
    """Load the cleaned raw table into a copy of the prior star schema as one batch, and return the batch's facts.

    The load is idempotent for a given ``output``.
    """
    output = output or new_temp_path(spark, "star")
    require_rows(read_input(spark, data_dir, "raw_accidents"), "The batch")
    star = Star(spark, output)
    prior_tables = read_prior_dimensions(spark, data_dir), read_input(
        spark, data_dir, "prior_facts"
    )
    clean_df, _ = run_concurrently(
        spark,
        [
            partial(clean_records, spark, data_dir, output),
            partial(star.take_over, *prior_tables),
        ],
    )
    star.load(as_batch(clean_df, batch_id))
    return star.facts([batch_id]).drop("batch_id")


def load_star_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every delivered batch into the star schema in ascending order, and return all facts with their batch id.

    The latest batch is then resubmitted to simulate a retry; it is already complete, so this is a no-op.
    """
    star = Star(spark, output or new_temp_path(spark, "star"))
    star.create_missing_tables()
    with cleaned_batches(read_input(spark, data_dir, "crash_deliveries")) as batches_df:
        latest_batch_id = batches_df.agg(F.max("batch_id")).first()[0]
        if latest_batch_id is not None:
            star.load(batches_df)
            star.load(in_batches(batches_df, [latest_batch_id]))
    return star.facts()


def merge_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new members from the deliveries to copies of the prior dimensions, and return all members."""
    star = Star(spark, output or new_temp_path(spark, "star"))
    star.take_over(read_prior_dimensions(spark, data_dir))
    merge_result = star.add_members(
        with_natural_keys(read_input(spark, data_dir, "crash_deliveries"))
    )
    is_new = col("member_id") > value_by_dimension(merge_result.highest_id)
    return union_dimensions(star.dimensions()).select(
        "dimension", "member_id", is_new.alias("is_new"), *NATURAL_KEY_COLUMNS
    )


def reconcile(raw_df: DataFrame, clean_df: DataFrame, star: Star) -> DataFrame:
    """Return row counts and injury totals per layer and crash year. Raise if the layers do not reconcile."""

    def aggregate_layer(df: DataFrame, layer: str, group_column: str) -> DataFrame:
        return df.groupBy(group_column).agg(
            count("*").alias(f"{layer}_rows"),
            F.sum("injuries_total").alias(f"{layer}_injuries"),
        )

    layer_totals = [
        aggregate_layer(
            raw_df.withColumn("crash_year", year_of("crash_date")), "raw", "crash_year"
        ),
        aggregate_layer(clean_df, "clean", "crash_year"),
        aggregate_layer(star.facts(), "fact", TIME.id_column).join(
            star.dimensions()[TIME], TIME.id_column, "left"
        ),
    ]
    measures = [
        f"{layer}_{measure}"
        for measure in ("rows", "injuries")
        for layer in ("raw", "clean", "fact")
    ]
    yearly_df = checkpoint(
        union_all(layer_totals)
        .groupBy("crash_year")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .selectExpr(
            "crash_year",
            "raw_rows",
            "raw_rows - clean_rows AS removed_rows",
            *measures[1:],
        )
    )
    mismatches_df = yearly_df.filter(
        "fact_rows != clean_rows OR fact_injuries != clean_injuries OR removed_rows < 0"
    )
    if (example := mismatches_df.first()) is not None:
        raise IntegrityError(f"The layers disagree, for example in {example.asDict()}")
    return yearly_df


def reconcile_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the clean table and star schema, and reconcile by year to show that only duplicates were dropped."""
    output = output or new_temp_path(spark, "layers")
    clean_df = clean_records(spark, data_dir, output)
    return reconcile(
        read_input(spark, data_dir, "raw_accidents"),
        clean_df,
        build_star(clean_df, output),
    )
