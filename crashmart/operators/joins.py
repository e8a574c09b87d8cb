"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from crashmart.functions.names import as_column, quoted
from crashmart.operators.columns import columns_of_type, project
from crashmart.operators.sizing import SizedTable, ensure_sized, fixed_row_bytes
from crashmart.session import get_rows_per_task, get_small_table_bytes
from crashmart.sources.workspace import checkpoint


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    has_hot_keys: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If the table's measured size is small enough, it is
    broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled, and each hot key is salted across
    as many tasks as it needs. ``nulls_match`` enables null-safe equality. If ``rows`` cannot be skewed on the
    join key, pass ``has_hot_keys=False`` to skip the scan that detects hot keys.
    """
    table = ensure_sized(table)
    if table.is_small:
        return _join(rows, broadcast(table.df), on, how, nulls_match)
    if not has_hot_keys:
        return _join(rows, table.df.hint("merge"), on, how, nulls_match)
    salted_rows, salted_table = _salt_hot_keys(rows, table.df, on)
    return _join(
        salted_rows, salted_table.hint("merge"), [*on, "_salt"], how, nulls_match
    ).drop("_salt")


def split_by_match(
    rows: DataFrame, table: SizedTable, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``inner`` (checkpointed) and ``anti`` :func:`lookup` results. Assumes ``rows`` has no hot keys.

    If the table is too large to broadcast, a bitmap of its key hashes is broadcast as a prefilter. Rows whose bit
    is not set cannot match and skip the shuffle. The remaining rows are shuffled once for an exact key comparison.
    """
    if table.is_small:
        return checkpoint(lookup(rows, table, on)), lookup(rows, table, on, "anti")
    candidates, non_candidates = split_by_bitmap(rows, table.df, on)
    flagged_table = table.reduced_to(table.df.withColumn("_has_match", lit(True)))
    joined = checkpoint(
        lookup(candidates, flagged_table, on, "left", has_hot_keys=False)
    )
    false_positives = project(joined.filter("_has_match IS NULL"), rows.columns)
    return joined.filter("_has_match").drop("_has_match"), non_candidates.union(
        false_positives
    )


def split_by_bitmap(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``table`` and definite non-matches, without shuffling either input.

    Broadcasts a bitmap of the key hashes. The number of bits is fixed, regardless of table size.
    """
    key_hash = _key_hash(rows, on)
    slot = pmod(shiftright(key_hash, 6), _max_broadcast_slots(rows))
    bit = pmod(key_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap = broadcast(
        checkpoint(table.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits")))
    )
    is_set = (slot == col("_slot")) & (getbit("_bits", bit) == 1)
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")


def false_positive_rate(table: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the false positive rate of :func:`split_by_bitmap`."""
    return count("*") / 64 / _max_broadcast_slots(table)


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(on)}
    equals = equal_null if nulls_match else operator.eq
    condition = reduce(
        operator.and_,
        (equals(as_column(key), col(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, spreading a hot key's rows across salts and replicating its lookup row for each.

    The salt hashes a row's integer columns and partition id, so it also spreads exact duplicates. It is
    deterministic, so a retried task assigns the same salts. Hot keys are tracked in as many hash slots as can be
    broadcast. A key that collides with a hot key's slot is also salted, which is harmless.
    """
    key_hash = _key_hash(rows, on)
    num_slots = _max_broadcast_slots(rows)
    tasks_per_key = ceil(count("*") / get_rows_per_task(rows.sparkSession)).cast("int")
    hot_slots = checkpoint(
        rows.groupBy(key_hash.alias("_key"))
        .agg(tasks_per_key.alias("_ways"))
        .filter("_ways > 1")
        .groupBy(pmod("_key", num_slots).alias("_slot"))
        .agg(F.max("_ways").alias("_ways"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_slots), pmod(key_hash, num_slots) == col("_slot"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_slot", "_ways")

    num_salts = coalesce("_ways", lit(1))
    salt_hash = F.hash(
        spark_partition_id(), *map(quoted, columns_of_type(rows, IntegralType))
    )
    return add_salt(rows, pmod(salt_hash, num_salts)), add_salt(
        table, explode(sequence(lit(0), num_salts - 1))
    )


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting it to the types in ``rows``, so both sides of a join hash identically."""
    return xxhash64(*(as_column(key).try_cast(rows.schema[key].dataType) for key in on))


def _max_broadcast_slots(rows: DataFrame) -> Column:
    """Return how many hash slots, each holding one number, fit within the broadcast threshold."""
    return lit(max(1, get_small_table_bytes(rows.sparkSession) // fixed_row_bytes(2)))
