"""Helpers for running this package's NumPy code on executors and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tillwise
from tillwise.operators.layout import repartition_without_coalescing
from tillwise.session import scoped_settings
from tillwise.sources.folders import materialize, write_scratch_file

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, partition_by, compression)


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _distribute_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def apply_to_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``. The caller must bound the group sizes."""
    _distribute_package(df.sparkSession.sparkContext)
    return (
        repartition_without_coalescing(df, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def apply_to_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each cogroup of two DataFrames. The caller must bound the group sizes."""
    _distribute_package(left_df.sparkSession.sparkContext)
    left, right = (
        repartition_without_coalescing(df, *keys).groupBy(*keys)
        for df in (left_df, right_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column, one Arrow array at a time."""
    _distribute_package(SparkSession.active().sparkContext)

    @F.arrow_udf(return_type)
    def mapped(array: pa.Array) -> pa.Array:
        return func(array)

    return mapped(column)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Distribute the package to the executors so that it doesn't need to be installed there."""
    package_dir = Path(tillwise.__file__).parent
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    context.addPyFile(
        write_scratch_file(SparkSession.active(), ".zip", buffer.getvalue())
    )
