"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def list_entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """List a folder or a single file, mapping each entry's name to whether it is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return {
        status.getPath().getName(): status.isFile()
        for status in fs.listStatus(hadoop_path)
    }


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    fs, glob_path = _resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within its file system."""
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write in-memory bytes to a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate files into one new file, in the order given."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as target:
        for part in parts:
            part_fs, part_path = _resolve_path(spark, part)
            with closing(part_fs.open(part_path)) as source:
                getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
                    source, target, 2**20, False
                )


@contextmanager
def temporary_subfolder(
    spark: SparkSession, parent: str, prefix: str = "scratch"
) -> Iterator[str]:
    """Yield a new temporary folder under ``parent``. Only that folder is deleted on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
