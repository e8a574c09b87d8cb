"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for synthetic languages with little character n-gram overlap.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu ta ti tu".split(),
    "bb": "sch ber ung lich heit ver ge ten pf ö".split(),
    "cc": "eau oi que ç é ment eux ier ou ré".split(),
    "dd": "до ра ми ко жи ст ны ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    "  Leading, trailing\tand\x0b\x0c\r\nmixed   white space \n",
    "ÉCOLE Straße İstanbul no-break\u00a0em\u3000wide\u0085next \x1cfile",
    "日本語のテキスト 😀😀 𝒜𝒷𝒸 \x00 \uffff",
    "12345 678 !?",
    "it's they'll \"quoted\" don't...'s ''t",
    "a" * 700,
    "ab " * 300,
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of documents. Omitted trailing columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(a: str, b: str) -> int:
    """Compute the edit distance by evaluating the full dynamic programming matrix."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text
