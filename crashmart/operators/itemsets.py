"""Frequent itemset mining over categorical columns, with at most one item per column.

MLlib's FP-growth sends all rows containing an item to one task. Here every step is a sum by key, which avoids
skew from hot labels. Each block of columns is packed into a bigint with one bit field per column, and subsets
are generated by applying bitmasks, one block at a time. An itemset can only be frequent if its subset in that
block is frequent, so all other candidates are pruned before each shuffle and the result remains exact.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    when,
    zeroifnull,
)

from crashmart.functions.names import quoted
from crashmart.operators.columns import sum_measures
from crashmart.operators.vocabulary import Vocabulary, least_count
from crashmart.sources.workspace import checkpoint

_COLUMNS_PER_BLOCK = 5
_BITS_PER_BLOCK = 63


class _BitField(NamedTuple):
    """Bit offset and mask of a column's label code within a packed block."""

    column: str
    shift: int
    mask: int

    def packed(self) -> Column:
        return shiftleft(zeroifnull(quoted(self.column)).cast("bigint"), self.shift)

    def code_in(self, block: Column) -> Column:
        return shiftright(block.bitwiseAND(self.mask), self.shift)


def frequent_itemsets(
    df: DataFrame,
    columns: Sequence[str],
    min_support: Fraction,
    target: Column | None = None,
) -> DataFrame:
    """Find all non-empty sets of ``column=LABEL`` items that meet ``min_support`` among the target rows.

    Target rows match the ``target`` predicate (all rows by default). Returns the sorted ``items`` with
    the counts of ``rows`` and ``target_rows`` that contain them.
    """
    target = lit(True) if target is None else target
    vocabulary = Vocabulary.learn(df.filter(target), columns, min_support)
    blocks = _build_bit_layout(vocabulary)
    counts = sum_measures("rows", "target_rows")
    is_frequent = col("target_rows") >= least_count(vocabulary.total, min_support)

    transactions = checkpoint(
        vocabulary.encode(df.withColumn("_is_target", target))
        .groupBy(
            *(
                sum(field.packed() for field in fields).alias(block)
                for block, fields in blocks.items()
            )
        )
        .agg(count("*").alias("rows"), count_if("_is_target").alias("target_rows"))
    )
    itemsets = transactions
    for block, fields in blocks.items():
        # Each column combination has at most 1 / min_support frequent subsets, which bounds the broadcast size.
        frequent_subsets = (
            _expand_subsets(transactions, block, fields)
            .groupBy(block)
            .agg(*counts)
            .filter(is_frequent)
            .select(block)
        )
        candidates = _expand_subsets(itemsets, block, fields).join(
            broadcast(frequent_subsets), block, "semi"
        )
        itemsets = candidates.groupBy(*blocks).agg(*counts)

    codes = {
        field.column: field.code_in(col(block))
        for block, fields in blocks.items()
        for field in fields
    }
    items = sort_array(
        array_compact(array(*(vocabulary.item(*entry) for entry in codes.items())))
    )
    has_items = greatest(lit(0), *blocks) > 0
    return itemsets.filter(is_frequent & has_items).select(
        items.alias("items"), "rows", "target_rows"
    )


def _build_bit_layout(vocabulary: Vocabulary) -> dict[str, list[_BitField]]:
    """Assign a bit field to each column and return the fields keyed by their bigint block's column name."""
    blocks, shift = [[]], 0
    for column, labels in vocabulary.labels.items():
        width = len(labels).bit_length()
        if len(blocks[-1]) == _COLUMNS_PER_BLOCK or shift + width > _BITS_PER_BLOCK:
            blocks.append([])
            shift = 0
        blocks[-1].append(_BitField(column, shift, (2**width - 1) << shift))
        shift += width
    return {f"block_{index}": fields for index, fields in enumerate(blocks)}


def _expand_subsets(
    itemsets: DataFrame, block: str, fields: Sequence[_BitField]
) -> DataFrame:
    """Explode each itemset into one row per subset of its items in ``block``."""
    codes = col(block)
    masks = [field.mask for field in fields]
    subset_masks = {
        sum(subset)
        for size in range(len(masks) + 1)
        for subset in combinations(masks, size)
    }
    empty_fields = sum(
        when(codes.bitwiseAND(mask) == 0, mask).otherwise(0).cast("bigint")
        for mask in masks
    )
    return (
        itemsets.withColumn("empty_fields", empty_fields)
        .withColumn("choice", explode(lit(sorted(subset_masks))))
        .filter("choice & empty_fields = 0")
        .withColumn(block, codes.bitwiseAND(col("choice")))
    )
