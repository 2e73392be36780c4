"""File system helpers that use the Hadoop FileSystem API so that they work on any shared storage."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _open(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def has_data_files(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has any entries, ignoring those Spark hides (e.g. failed write leftovers)."""
    return glob_exists(spark, f"{directory}/[^_.]*")


def numbered_partition_path(directory: str, partition_col: str, number: int) -> str:
    """Return the path of partition ``<partition_col>=<number>``, zero-padded so that names sort in numeric order."""
    return f"{directory}/{partition_col}={number:09d}"


def max_partition_number(
    spark: SparkSession, directory: str, partition_col: str
) -> int | None:
    """Return the highest number among the ``numbered_partition_path`` directories, or None if there are none."""
    fs, pattern = _open(spark, f"{directory}/{partition_col}=*")
    sorted_statuses = fs.globStatus(pattern)
    return (
        int(sorted_statuses[-1].getPath().getName().partition("=")[2])
        if sorted_statuses
        else None
    )


def next_partition_path(spark: SparkSession, directory: str, partition_col: str) -> str:
    """Return the path of the partition after the highest-numbered existing one, starting at 1."""
    return numbered_partition_path(
        directory,
        partition_col,
        (max_partition_number(spark, directory, partition_col) or 0) + 1,
    )


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if ``new_path`` already exists."""
    fs, hadoop_path = _open(spark, path)
    if exists(spark, new_path) or not fs.rename(hadoop_path, _open(spark, new_path)[1]):
        raise FileExistsError(f"Cannot rename {path} to {new_path}.")


def create(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _open(spark, directory)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` and register it for deletion when the application exits."""
    temp_dir = f"{parent}/jobmart-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _open(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Delete a directory immediately, but only if ``create_temp_dir`` created it in this application."""
    fs, hadoop_path = _open(spark, temp_dir)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def to_literal_glob(path: str) -> str:
    """Return a glob pattern that matches only ``path``.

    A streaming file source accepts a non-glob path only if it is an existing directory.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
