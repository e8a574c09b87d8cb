"""Helpers for referencing columns by exact name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return the column with this exact name. A ``Column`` is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value
