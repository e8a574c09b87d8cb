import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import col

from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.itemsets import frequent_itemsets

COLUMNS = list("abcdefg")


def enumerate_itemsets(labels, columns=COLUMNS):
    items = [
        f"{name}={label.strip().upper()}"
        for name, label in zip(columns, labels, strict=True)
        if label
    ]
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def test_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    labels = [
        rng.choices(["x", " X", "y", "rare", " ", None], [9, 3, 4, 0.3, 1, 1], k=7)
        for _ in range(200)
    ]
    rows = [(*row, i % 2 == 0) for i, row in enumerate([*labels, *[labels[0]] * 100])]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} STRING" for name in COLUMNS) + ", hurt BOOLEAN"
    )
    total_counts = Counter(
        subset for *row, _ in rows for subset in enumerate_itemsets(row)
    )
    target_counts = Counter(
        subset
        for *row, is_target in rows
        if is_target
        for subset in enumerate_itemsets(row)
    )
    itemsets = frequent_itemsets(
        df, COLUMNS, Fraction(1, 50), target=col("hurt")
    ).collect()
    assert sorted((tuple(items), *counts) for items, *counts in itemsets) == sorted(
        (subset, total_counts[subset], count)
        for subset, count in target_counts.items()
        if count >= 3
    )


def test_supports_label_encodings_wider_than_64_bits(spark):
    columns = list("abcdefghijklm")
    # Each of the 17 labels appears in every pair of adjacent columns, so each column needs five bits.
    pairs = [
        (start, str(label)) for start in range(len(columns) - 1) for label in range(17)
    ]
    rows = [
        [label if i - start in (0, 1) else None for i in range(len(columns))]
        for start, label in pairs
    ]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} STRING" for name in columns)
    )
    itemsets = frequent_itemsets(df, columns, Fraction(1, len(rows))).collect()
    assert {tuple(items): count for items, count, _ in itemsets} == Counter(
        subset for row in rows for subset in enumerate_itemsets(row, columns)
    )


def test_all_null_input_has_no_itemsets(spark):
    assert frequent_itemsets(
        create_small_dataframe(spark, [(None,)], "a STRING"), ["a"], Fraction(1, 50)
    ).isEmpty()
