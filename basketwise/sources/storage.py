"""Shared storage utilities: scratch folders, lineage truncation and marker files.

All I/O uses the Hadoop FileSystem API, so any location that Spark can write to is supported.
"""

import json
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketwise.limits import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
# Number of active ``releasing_shuffles`` contexts per session.
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="basketwise-")
        fs, path = _resolve(spark, folder)
        fs.deleteOnExit(path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder in shared storage, deleted when its ``scratch_scope`` or the application exits."""
    parent = _scope_folder.get() or get_shared_folder(spark).rstrip("/")
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    if not _scope_folder.get():
        fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch folders created by this thread in the block, so they don't accumulate in streaming jobs."""
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named staging folder. It is deleted on success and kept for recovery on failure."""
    folder = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    yield folder
    fs.delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query created in the block finishes, rather than at garbage collection.

    The config is session-wide, so it stays enabled until the last thread exits. A user-set value is not overridden.
    """
    with _cleanup_lock:
        owns_setting = (
            spark in _cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table that later steps can prune and reuse without recomputation."""
    return _stored(df, new_scratch_folder(df.sparkSession, "table"))


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate scratch tables it created."""
    folder = new_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _stored(build(), folder)


class RollingTable:
    """Iteration state stored as scratch tables, retaining only the latest ``keep`` versions."""

    def __init__(self, keep: int = 1):
        self._keep, self._folders = keep, []

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a new version, then delete the oldest if the retention limit is exceeded."""
        self._folders.append(new_scratch_folder(df.sparkSession, "state"))
        materialized_df = _stored(df, self._folders[-1])
        if len(self._folders) > self._keep:
            fs, path = _resolve(df.sparkSession, self._folders.pop(0))
            fs.delete(path, True)
        return materialized_df


def _stored(df: DataFrame, folder: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        # Use a new DataFrame: the cleanup config is captured at creation, and the original must keep its shuffle files.
        return df.select("*").checkpoint()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including its file system scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Return the number of ``part-*`` files in a folder, or 0 if it does not exist."""
    fs, path = _resolve(spark, folder)
    data_file_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("part-*")
    return len(fs.listStatus(path, data_file_filter)) if fs.exists(path) else 0


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_marker(spark: SparkSession, location: str, content: Any = None) -> None:
    """Atomically create a small JSON marker file."""
    temp_path = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, location)


def commit_version(
    spark: SparkSession, folder: str, content: Any, label: str = "version"
) -> None:
    """Write a version marker that supersedes all previous versions in the folder."""
    previous_markers = list_names(spark, folder)
    next_version = (
        int(previous_markers[-1].partition("-")[0]) + 1 if previous_markers else 0
    )
    write_marker(spark, f"{folder}/{next_version:010}-{label}", content)


def read_latest_version(spark: SparkSession, folder: str) -> Any:
    """Return the content written by the latest ``commit_version``, or None if there are no commits."""
    names = list_names(spark, folder)
    return read_json(spark, f"{folder}/{names[-1]}") if names else None


def list_version_labels(spark: SparkSession, folder: str) -> list[str]:
    return [name.partition("-")[2] for name in list_names(spark, folder)]


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    fs, path = _resolve(spark, location)
    stream = fs.create(path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location via the JVM, since PySpark has no file system API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
