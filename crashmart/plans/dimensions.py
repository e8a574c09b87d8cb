"""Match reports to dimension members and assign surrogate keys to new members.

Natural keys are compared with exact, null-safe equality. A member stored under several ids resolves to the
lowest. Dimensions are unioned into one table with a ``dimension`` discriminator column, so a single Spark
action processes all five.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when, zeroifnull

from crashmart.functions.dates import year_of
from crashmart.operators.columns import union_all
from crashmart.operators.joins import lookup
from crashmart.operators.keys import Targets
from crashmart.operators.ordering import add_row_number
from crashmart.operators.sizing import SizedTable, materialize, measure_stored
from crashmart.plans.cleaning import normalize_labels
from crashmart.schema import DIMENSIONS, Dimension
from crashmart.sources.tables import read_input

type Dimensions = Mapping[Dimension, DataFrame]
# Deduplicated dimension tables, ready to be joined.
type Members = Mapping[Dimension, SizedTable]


@dataclass(frozen=True)
class ResolvedMembers:
    """The members ``used`` by the reports, the new ones to be ``added``, and each dimension's prior ``highest_id``."""

    used: Members
    added: Dimensions
    highest_id: Mapping[Dimension, int]


def read_prior_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Iterable[Dimension] = DIMENSIONS
) -> Dimensions:
    """Read the dimension tables written to ``data_dir`` by previous loads."""
    return {
        dimension: read_input(spark, data_dir, f"prior_{dimension.name}")
        for dimension in dimensions
    }


def index_by_foreign_key(dimensions: Dimensions) -> Targets:
    """Map each foreign key column to the dimension table it references."""
    return {dimension.id_column: df for dimension, df in dimensions.items()}


def with_natural_keys(reports: DataFrame) -> DataFrame:
    """Derive the same natural keys that cleaning produces. Imputation and deduplication do not affect them."""
    return normalize_labels(reports).withColumn("crash_year", year_of("crash_date"))


def union_dimensions(dimensions: Dimensions) -> DataFrame:
    """Union the dimensions into one table with ``dimension`` and ``member_id``. Other dimensions' columns are null."""
    return union_all(
        df.select(lit(dimension.name).alias("dimension"), "*").withColumnRenamed(
            dimension.id_column, "member_id"
        )
        for dimension, df in dimensions.items()
    )


def belongs_to_dimension(dimension: Dimension) -> Column:
    """Return a predicate matching this dimension's rows in a unioned table."""
    return col("dimension") == dimension.name


def value_by_dimension(values: Mapping[Dimension, int]) -> Column:
    """Return a column that maps each row of a unioned table to its dimension's entry in ``values``."""
    return coalesce(
        *(
            when(belongs_to_dimension(dimension), value)
            for dimension, value in values.items()
        )
    )


def distinct_members(dimensions: Dimensions) -> Members:
    """Deduplicate stored members by natural key, keeping the lowest id."""
    deduplicated = (
        union_dimensions(dimensions)
        .groupBy("dimension", *_key_columns(dimensions))
        .agg(_min_id("member_id"))
    )
    return _split_by_dimension(materialize(deduplicated), dimensions)


def resolve_members(
    reports: DataFrame, existing: Dimensions, load_order: Column | int = 0
) -> ResolvedMembers:
    """Look up the surrogate key of every member the reports reference, and assign keys to new members.

    New ids continue from the dimension's highest id. They are ordered by the lowest ``load_order`` among
    the member's reports, such as a batch number, and then by natural key with nulls first.
    """
    reports = reports.withColumn("turn", lit(load_order))
    merged = union_dimensions(
        {
            dimension: _merge_members(dimension, reports, df)
            for dimension, df in existing.items()
        }
    )
    observation = Observation()
    max_ids = (
        zeroifnull(F.max(when(belongs_to_dimension(d), col("highest_id")))).alias(
            d.name
        )
        for d in existing
    )
    referenced_df = merged.observe(observation, *max_ids).filter(
        "first_turn IS NOT NULL"
    )
    referenced = materialize(referenced_df, unseen=count_if(isnull("member_id")))
    highest_id = {dimension: observation.get[dimension.name] for dimension in existing}
    if not referenced.metrics["unseen"]:
        return ResolvedMembers(
            _split_by_dimension(referenced, existing), {}, highest_id
        )

    unmatched = referenced.reduced_to(referenced.df.filter("member_id IS NULL"))
    ranked = add_row_number(
        unmatched, ["dimension"], ["first_turn", *_key_columns(existing)], "place"
    )
    with_ids = ranked.withColumn(
        "member_id", value_by_dimension(highest_id) + col("place")
    ).drop("place")
    new = materialize(
        with_ids,
        **{
            dimension.name: count_if(belongs_to_dimension(dimension))
            for dimension in existing
        },
    )
    added = {
        dimension: _extract_dimension(new.df, dimension)
        for dimension in existing
        if new.metrics[dimension.name]
    }
    used = referenced.reduced_to(
        referenced.df.filter("member_id IS NOT NULL").unionByName(new.df)
    )
    return ResolvedMembers(_split_by_dimension(used, existing), added, highest_id)


def join_surrogate_keys(
    reports: DataFrame, members: Members, how: str = "inner"
) -> DataFrame:
    """Add each dimension's surrogate key to the reports. With a ``left`` join, unmatched reports get null.

    Small dimensions are joined first, so a shuffle for a large one carries their ids instead of their labels.
    """
    for dimension in sorted(members, key=lambda dimension: members[dimension].bytes):
        reports = lookup(
            reports, members[dimension], dimension.key_columns, how, nulls_match=True
        )
    return reports


def join_dimension_attributes(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's natural key columns to the facts, counting unmatched keys in ``unresolved_keys``."""
    match_flags = {dimension: f"_in_{dimension.name}" for dimension in dimensions}
    for dimension, table in measure_stored(dimensions).items():
        flagged = table.reduced_to(
            table.df.withColumn(match_flags[dimension], lit(True))
        )
        facts = lookup(facts, flagged, [dimension.id_column], "left")
    unresolved_count = sum(isnull(flag).cast("bigint") for flag in match_flags.values())
    return facts.withColumn("unresolved_keys", unresolved_count).drop(
        *match_flags.values()
    )


def _merge_members(
    dimension: Dimension, reports: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return one row per member in either input. Grouping instead of joining combines hot keys before the shuffle."""
    return (
        union_all([reports.selectExpr(*dimension.key_columns, "turn"), existing])
        .groupBy(*dimension.key_columns)
        .agg(
            _min_id(dimension.id_column),
            F.max(dimension.id_column).alias("highest_id"),
            F.min("turn").alias("first_turn"),
        )
    )


def _min_id(id_column: str) -> Column:
    return F.min(id_column).alias(id_column)


def _key_columns(dimensions: Iterable[Dimension]) -> list[str]:
    return [name for dimension in dimensions for name in dimension.key_columns]


def _extract_dimension(unioned: DataFrame, dimension: Dimension) -> DataFrame:
    dimension_df = unioned.filter(belongs_to_dimension(dimension))
    return dimension_df.selectExpr(
        f"member_id AS {dimension.id_column}", *dimension.key_columns
    )


def _split_by_dimension(
    unioned: SizedTable, dimensions: Iterable[Dimension]
) -> Members:
    """Split a unioned table by dimension. If it is large, measure each part so small ones are still broadcast."""
    parts = {
        dimension: _extract_dimension(unioned.df, dimension) for dimension in dimensions
    }
    if unioned.is_small:
        return {
            dimension: unioned.reduced_to(part) for dimension, part in parts.items()
        }
    return measure_stored(parts)
