"""Spark session helpers for the corpus operators: shipping code to executors and staging tables between passes."""

import io
import os
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import crashmart
from crashmart.session import session_settings
from crashmart.sources import filesystem
from crashmart.sources.workspace import new_temp_path

# Spark's default Arrow batch size would keep several copies of 10,000 documents in off-heap executor memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and set the Arrow batch size limit if it is not already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId not in _prepared_app_ids:
        archive_path = f"{new_temp_path(spark, crashmart.__name__)}.zip"
        filesystem.write_bytes(spark, archive_path, _zip_library())
        sc.addPyFile(archive_path)
        _prepared_app_ids.add(sc.applicationId)


def write_staging_table(df: DataFrame, staging_dir: str) -> DataFrame:
    """Write ``df`` to a new Parquet table under ``staging_dir`` and read it back.

    Upstream shuffle files are deleted immediately, so a multi-pass job only needs shuffle space for one pass at a time.
    """
    spark = df.sparkSession
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). It must exist on all nodes."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _zip_library() -> bytes:
    package_dir = Path(crashmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
