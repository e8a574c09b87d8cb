"""An incrementally updated aggregate table that applies each change exactly once."""

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashmart.sources import filesystem
from crashmart.sources.tables import Table
from crashmart.sources.workspace import checkpoint

_COMMIT_MARKER_PREFIX = "_change-"


class SummaryTable:
    """Per-key aggregates stored in ``<folder>/current``, updated by merging in the aggregates of new rows.

    ``merges`` maps each measure to the aggregate function (sum, min or max) that combines it; the other
    columns form the key. With ``partitioned_by``, a non-null, low-cardinality key column such as a
    date, a change rewrites only the affected partitions.

    Merged rows are staged in ``pending`` with a commit marker and then published, after which the marker moves
    to ``applied``. Publishing is idempotent, so a failure at any point neither loses nor duplicates a change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merges: Mapping[str, Callable[[str], Column]],
        partitioned_by: str | None = None,
    ) -> None:
        table_schema = StructType.fromDDL(schema)
        self._spark = spark
        self._merges = merges
        self._keys = [name for name in table_schema.names if name not in merges]
        self._partition = partitioned_by
        self._current = Table(
            spark,
            f"{folder}/current",
            table_schema,
            (partitioned_by,) if partitioned_by else (),
        )
        self._pending = Table(spark, f"{folder}/pending", table_schema)
        self._applied = f"{folder}/applied"
        self._current.create_if_absent()

    def read(self) -> DataFrame:
        """Return the current summary, which is empty until the first change is applied."""
        return self._current.read()

    def apply(self, change_id: str, change_df: DataFrame) -> bool:
        """Merge ``change_df`` unless ``change_id`` has already been applied. Return whether the change was new."""
        self._publish_pending()
        marker = _COMMIT_MARKER_PREFIX + quote(change_id, safe="")
        if filesystem.exists(self._spark, f"{self._applied}/{marker}"):
            return False
        self._pending.replace(self._merged(change_df))
        filesystem.write_note(self._spark, f"{self._pending.path}/{marker}", change_id)
        self._publish_pending()
        return True

    def _merged(self, change_df: DataFrame) -> DataFrame:
        if self._partition:
            change_df = checkpoint(change_df)
            partition_values = [
                row[0] for row in change_df.select(self._partition).distinct().collect()
            ]
            existing_df = self._current.read_partitions(partition_values)
        else:
            existing_df = self._current.read()
        aggregations = [
            agg_func(name).alias(name) for name, agg_func in self._merges.items()
        ]
        return (
            existing_df.unionByName(change_df).groupBy(*self._keys).agg(*aggregations)
        )

    def _publish_pending(self) -> None:
        for marker in filesystem.list_names(
            self._spark, self._pending.path, f"{_COMMIT_MARKER_PREFIX}*"
        ):
            self._current.replace_partitions(self._pending.read())
            filesystem.make_folder(self._spark, self._applied)
            filesystem.rename(
                self._spark,
                f"{self._pending.path}/{marker}",
                f"{self._applied}/{marker}",
            )
