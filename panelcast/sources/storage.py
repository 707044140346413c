"""Shared storage utilities for working directories, Parquet tables and small sidecar files.

Paths are resolved through the session's Hadoop file systems, so any location that Spark can write to is supported.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.cluster import concurrently, is_local, shared_folder

SHARED_MOUNTS_KEY = "spark.panelcast.sharedMounts"


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique directory path on shared storage."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{shared_folder(spark)}/panelcast/{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_shared_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage for intermediate tables, and delete it recursively on exit."""
    temp_dir = resolve_output_dir(spark)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(hadoop_path, True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Check that `path` is safe to overwrite and mark it as owned by this library.

    The first write creates a hidden ownership marker next to the table. Raises `FileExistsError` if the path is
    non-empty and has no such marker.
    """
    require_shared_storage(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    marker = posixpath.join(parent, f".{name}.panelcast")
    if exists(spark, marker):
        return
    if list_names(spark, path):
        raise FileExistsError(
            f"{path} holds files that this library did not write; choose another folder"
        )
    create_marker(spark, marker)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous version, and return a DataFrame that reads it back."""
    claim_output_path(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*[f"`{c}`" for c in df.columns])
    )


def write_tables_concurrently(
    spark: SparkSession,
    tables: Mapping[str, Callable[[], DataFrame]],
    out_dir: str,
    write_fn: Callable[[DataFrame, str], Any] = overwrite_table,
) -> dict[str, Any]:
    """Build and write report tables concurrently, each to `<out_dir>/<name>`."""

    def build_and_write(name: str) -> Any:
        return write_fn(tables[name](), f"{out_dir}/{name}")

    return dict(
        zip(
            tables,
            concurrently(spark, [partial(build_and_write, name) for name in tables]),
        )
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def resolve_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local file system path, or None for remote storage such as HDFS or an object store."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def require_shared_storage(spark: SparkSession, path: str) -> None:
    """On a cluster, reject `file:` paths that may not be shared across nodes.

    Such paths must be under `spark.checkpoint.dir` or a directory in the comma-separated `SHARED_MOUNTS_KEY` setting.
    """
    if is_local(spark) or not (local_path := resolve_local_path(spark, path)):
        return
    mounts = [
        shared_folder(spark),
        *filter(None, spark.conf.get(SHARED_MOUNTS_KEY, "").split(",")),
    ]
    if not any(
        (root := resolve_local_path(spark, mount)) and local_path.is_relative_to(root)
        for mount in mounts
    ):
        raise ValueError(
            f"{path} is a local folder; if all machines mount it, list it in {SHARED_MOUNTS_KEY}"
        )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` of every non-hidden file in a directory, with the rows produced on the executors.

    Spark's DataFrame readers skip empty files. `binaryFiles` includes them and opens no files when only keys are read.
    """
    paths = spark._jsc.binaryFiles(path).keys().rdd()
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it already exists. It is empty, so readers never see a partial write."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def write_json_atomically(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically by renaming a temporary file. Raises `FileExistsError` if it already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft_{uuid.uuid4().hex}")
    write_json(spark, temp_path, content)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} has been written by another run")


def read_json(spark: SparkSession, path: str) -> dict:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # Look up the fully qualified name directly; chained attribute access searches the whole classpath for each package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
