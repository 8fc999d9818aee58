"""Helpers for listings, small files and scratch space on any file system Spark is configured for.

These helpers never overwrite or delete a caller-supplied path.
"""

import json
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, substr

from sensorferry.errors import MigrationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, formatted as in ``_metadata.file_path``."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, qualified_path = _get_filesystem_and_path(
        spark, fs.makeQualified(path).toString()
    )
    return qualified_path.toUri().toString()


def _list_statuses(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return fs.listStatus(path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder, pattern)
    )


def count_names(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the names :func:`list_names` would return, without fetching them from the JVM."""
    return len(_list_statuses(spark, folder, pattern))


def file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file in ``folder`` whose name matches a glob pattern."""
    statuses = _list_statuses(spark, folder, pattern)
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def list_folders_containing(spark: SparkSession, folder: str, name: str) -> set[str]:
    """Return the names of the subfolders of ``folder`` that contain an entry called ``name``."""
    fs, path = _get_filesystem_and_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", folder) + f"/*/{name}"
    )
    return {
        status.getPath().getParent().getName() for status in fs.globStatus(path) or ()
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def listed_paths(df: DataFrame, folder: str) -> DataFrame:
    """Return the URL-encoded ``path`` of each input file of ``df``, relative to ``folder``.

    Spark's existing file listing is distributed to the tasks directly, without listing the files
    again or fetching the paths into Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    root = urlsplit(qualified_uri(spark, folder)).path.rstrip("/")
    path = substr(regexp_replace("value", "^[^:/]+:(//[^/]*)?", ""), lit(len(root) + 2))
    return DataFrame(uris.toDF(), spark).select(path.alias("path"))


def write_json(spark: SparkSession, location: str, content: dict) -> None:
    """Write a small JSON file atomically, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()
    try:
        if fs.getScheme() == "file":
            # A local rename overwrites an existing target, whereas a hard link fails atomically.
            os.link(temp_path.toUri().getPath(), path.toUri().getPath())
        elif not fs.rename(temp_path, path):
            raise FileExistsError(location)
    finally:
        fs.delete(temp_path, False)


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a file written by :func:`write_json`."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing a table to the shared folder, where it survives executor loss."""
    return write_table(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Write a staging table as :func:`materialize` does, and delete it when the context exits."""
    staging_folder = scratch_folder(rows.sparkSession, purpose)
    staged_df = write_table(rows, staging_folder)
    try:
        yield staged_df
    finally:
        fs, path = _get_filesystem_and_path(rows.sparkSession, staging_folder)
        fs.delete(path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MigrationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
