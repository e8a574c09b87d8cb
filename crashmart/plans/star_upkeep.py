"""Star schema maintenance: integrity checks, dimension deduplication and denormalization."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull

from crashmart.operators.columns import melt, project
from crashmart.operators.joins import lookup
from crashmart.operators.keys import dangling_keys, flag_bad_keys
from crashmart.operators.sizing import measure_stored
from crashmart.plans.dimensions import (
    Dimensions,
    index_by_foreign_key,
    join_surrogate_keys,
    join_dimension_attributes,
    distinct_members,
    read_prior_dimensions,
    union_dimensions,
    with_natural_keys,
)
from crashmart.schema import DIMENSIONS, FACT_TABLE, FOREIGN_KEYS, NATURAL_KEY_COLUMNS
from crashmart.session import run_concurrently
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import new_temp_path


def compact_star(facts: DataFrame, dimensions: Dimensions, folder: str) -> DataFrame:
    """Write the star schema to a new folder with one surrogate key per member, and return its facts.

    The facts' foreign keys are remapped first. The remapped keys exist both before and after the dimensions
    are deduplicated, so no fact ever references a removed key.
    """
    spark = facts.sparkSession
    deduped_dims, sized_dims = run_concurrently(
        spark,
        [partial(distinct_members, dimensions), partial(measure_stored, dimensions)],
    )
    for dimension, members in sized_dims.items():
        key = dimension.id_column
        key_mapping_df = join_surrogate_keys(
            members.df.withColumnRenamed(key, "removed_id"),
            {dimension: deduped_dims[dimension]},
        )
        key_mapping_df = (
            key_mapping_df.filter(col("removed_id") != col(key))
            .select("removed_id", key)
            .toDF(key, "kept_id")
        )
        facts = lookup(facts, members.reduced_to(key_mapping_df), [key], "left")
        facts = facts.withColumn(key, coalesce("kept_id", key)).drop("kept_id")
    remapped_df = store(facts, f"{folder}/{FACT_TABLE}")
    run_concurrently(
        spark,
        (
            partial(store, members.df, f"{folder}/{d.name}")
            for d, members in deduped_dims.items()
        ),
    )
    return remapped_df


def broken_references(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return ``fact_id``, ``key_column`` and ``key_value`` for each non-null foreign key with no dimension row."""
    return dangling_keys(
        facts.withColumnRenamed("id", "fact_id"),
        index_by_foreign_key(dimensions),
        keep=["fact_id"],
    )


def store_wide_facts(
    facts: DataFrame, dimensions: Dimensions, folder: str
) -> DataFrame:
    """Write ``wide_facts``, replacing each fact's five foreign keys with the dimension attributes."""
    return store(
        join_dimension_attributes(facts, dimensions).drop(*FOREIGN_KEYS),
        f"{folder}/wide_facts",
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts with a null or duplicate id, along with the violation type and occurrence count."""
    return flag_bad_keys(read_input(spark, data_dir, "prior_facts"), ["id"])


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null foreign key in the stored facts that has no matching dimension row."""
    return broken_references(
        read_input(spark, data_dir, "prior_facts"),
        read_prior_dimensions(spark, data_dir),
    )


def dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the facts reference each dimension, to detect key skew and the need for compaction.

    ``stored_rows`` exceeds ``members`` when reruns inserted duplicates. ``unused_members`` have no
    fact referencing any of their ids, and ``top_share`` is the most referenced member's share of matched ``facts``.
    """
    facts = read_input(spark, data_dir, "prior_facts").withColumnsRenamed(
        {d.id_column: d.name for d in DIMENSIONS}
    )
    references_df = melt(facts, [d.name for d in DIMENSIONS]).toDF(
        "dimension", "member_id"
    )
    return (
        union_dimensions(read_prior_dimensions(spark, data_dir))
        .join(
            references_df.groupBy("dimension", "member_id").count(),
            ["dimension", "member_id"],
            "left",
        )
        .groupBy("dimension", *NATURAL_KEY_COLUMNS)
        .agg(expr("count(*) AS ids"), expr("coalesce(sum(count), 0) AS facts"))
        .groupBy("dimension")
        .agg(
            expr("sum(ids) AS stored_rows"),
            expr("count(*) AS members"),
            expr("count_if(facts = 0) AS unused_members"),
            expr("sum(facts) AS facts"),
            expr("try_divide(max(facts), sum(facts)) AS top_share"),
        )
    )


def lookup_stored_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the surrogate keys of typed reports that match all five dimensions. The dimensions are not modified.

    Writes ``report_keys``, whose ``lacks_member=true`` partition quarantines the remaining reports with a null
    for each unmatched key.
    """
    output = output or new_temp_path(spark, "lookup")
    reports_df = with_natural_keys(read_input(spark, data_dir, "typed_accidents"))
    members = distinct_members(read_prior_dimensions(spark, data_dir))
    keys_df = project(
        join_surrogate_keys(reports_df, members, "left"), ["id", *FOREIGN_KEYS]
    )
    flagged_df = keys_df.withColumn(
        "lacks_member", greatest(*map(isnull, FOREIGN_KEYS))
    )
    stored_df = store(
        flagged_df, f"{output}/report_keys", partitioned_by=["lacks_member"]
    )
    return stored_df.filter("NOT lacks_member").drop("lacks_member")


def compact_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate dimension members left by reruns, and return the facts with remapped foreign keys."""
    facts = read_input(spark, data_dir, "prior_facts")
    return compact_star(
        facts,
        read_prior_dimensions(spark, data_dir),
        output or new_temp_path(spark, "star"),
    )


def flatten_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table that replaces each fact's five foreign keys with the dimension attributes."""
    output = output or new_temp_path(spark, "flat")
    return store_wide_facts(
        read_input(spark, data_dir, "prior_facts"),
        read_prior_dimensions(spark, data_dir),
        output,
    )
