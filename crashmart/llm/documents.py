"""Document keys, and helpers for applying Arrow UDFs to document text."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.llm.arrays import iter_blocks
from crashmart.llm.runtime import prepare_workers

# Composite key that identifies a document and defines the document sort order.
KEY = ("doc", "variant")

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents with the names of its integer id column and its text column."""

    rows: DataFrame
    id_column: str
    text_column: str

    @property
    def id(self) -> Column:
        """The original id, cast to bigint."""
        return as_column(self.id_column).cast("bigint")

    @property
    def text(self) -> Column:
        """The text as valid UTF-8, never null."""
        return normalize_utf8(self.text_column)

    @property
    def has_text(self) -> Column:
        """Whether the original text is non-null."""
        return as_column(self.text_column).isNotNull()

    @property
    def key(self) -> dict[str, Column]:
        """Non-null expressions for the :data:`KEY` columns."""
        return {"doc": coalesce(self.id, lit(_MAX_ID)), "variant": xxhash64(self.text)}

    def keyed(self, *columns: Column) -> DataFrame:
        """Select the key columns, followed by ``columns``."""
        return self.rows.select(
            *(value.alias(name) for name, value in self.key.items()), *columns
        )

    def annotated(
        self, annotations_df: DataFrame, build_result: Callable[[Column], Column]
    ) -> DataFrame:
        """Left-join annotations on the document key and add the struct fields returned by ``build_result``.

        ``annotations_df`` must have at most one row per key. ``build_result`` receives that row as a struct, or
        null if there is no match. Annotations grow with the corpus and Spark can only estimate their size, so
        they are never broadcast.
        """
        temp_name = f"note_{uuid.uuid4().hex}"
        annotation = col(temp_name)
        join_conditions = [
            value == annotation[key_name] for key_name, value in self.key.items()
        ]
        joined_df = self.rows.join(
            annotations_df.select(struct("*").alias(temp_name)).hint("merge"),
            join_conditions,
            "left",
        )
        return with_struct_fields(joined_df, build_result(annotation)).drop(temp_name)


def normalize_utf8(text: ColumnOrName) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_values(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that takes one array per column and returns one value per row."""
    prepare_workers(SparkSession.active())

    def apply_to_batch(*values: pa.Array) -> pa.Array:
        return func(*values)

    return arrow_udf(apply_to_batch, return_type)(*columns)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = 2**19,
) -> Column:
    """Apply ``func`` to blocks of complete, non-null texts, returning one value per text."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(texts, block_bytes)]
        )

    return map_values(apply_to_blocks, return_type, normalize_utf8(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if a downstream filter uses a field."""
    field_names = df.select(struct_col).schema[0].dataType.names
    temp_names = [f"field_{uuid.uuid4().hex}" for _ in field_names]
    expanded_df = df.select("*", inline(array(struct_col)).alias(*temp_names))
    return expanded_df.withColumns(
        dict(zip(field_names, map(col, temp_names), strict=True))
    ).drop(*temp_names)
