"""Save and load a fitted model's arrays on any Spark-accessible storage, without pickle."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write each array as one Parquet row in ``.npy`` format. ``path`` must not already exist."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    rows = spark.read.parquet(path).collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
