"""Shared working folder management and Hadoop filesystem utilities.

Intermediate results are stored under ``spark.checkpoint.dir``, which every executor can read, so
they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import lru_cache
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path``, or a unique path under the shared folder. It is not deleted on exit."""
    return path or f"{shared_folder(spark)}/tillwise-output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result. It is deleted when the application exits."""
    return (
        f"{_scratch_root(spark.sparkContext, shared_folder(spark))}/{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Eagerly write ``df`` to Parquet in the shared folder and read it back.

    Use this for results that are read more than once. Downstream reads benefit from column
    pruning, and the planner can use the actual size when choosing a broadcast join.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = path
    _TEMPORARY_TABLES.get([]).append(materialized_df)
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, ``release`` all tables materialized in the ``with`` block or decorated function."""
    tables: list[DataFrame] = []
    token = _TEMPORARY_TABLES.set(tables)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        release(*tables)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. They must not be read again.

    Other DataFrames are ignored.
    """
    for table in tables:
        if path := _SCRATCH_TABLES.pop(table, None):
            fs, hadoop_path = _get_filesystem_and_path(
                table.sparkSession.sparkContext, path
            )
            fs.delete(hadoop_path, True)


class TrackedParquetWriter:
    """Parquet writer that tracks its output files, so it only ever deletes files it wrote."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[str, str] = {}

    def write(self, writer: DataFrameWriter, folder: str) -> None:
        """Write to ``folder``, overwriting any partial output from an interrupted write."""
        writer.parquet(folder, mode="overwrite")
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        for file in map(unquote, reader.load(folder).inputFiles()):
            self._written[_part_file_key(file)] = file

    def remove(self, files: Iterable[str]) -> list[str]:
        """Delete the ``files`` tracked by this writer and return the untracked ones."""
        untracked_files = []
        for file in files:
            if tracked_path := self._written.pop(_part_file_key(file), None):
                fs, hadoop_path = _get_filesystem_and_path(
                    self._spark.sparkContext, tracked_path
                )
                fs.delete(hadoop_path, False)
            else:
                untracked_files.append(file)
        return untracked_files


def write_scratch_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a small file that all executors can read and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark.sparkContext, scratch_folder(spark) + suffix
    )
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its filesystem scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _part_file_key(file: str) -> str:
    """Return a part file's unique key: its parent folder name and file name."""
    return "/".join(file.split("/")[-2:])


@lru_cache(maxsize=1)
def _scratch_root(context: SparkContext, shared: str) -> str:
    root = f"{shared}/tillwise-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(context, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


def _get_filesystem_and_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
