"""Persistence for fitted models. They have few parameters, so they are stored as readable JSON."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class StoredModel:
    """Base class for model dataclasses whose fields are plain numbers, lists and dicts."""

    def save(self, spark: SparkSession, folder: str, name: str) -> None:
        """Write the model to ``folder/name``, overwriting any existing model with that name."""
        json_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        )
        json_df.write.mode("overwrite").text(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> Self:
        """Load a saved model from ``folder/name``."""
        return cls(**json.loads(spark.read.text(f"{folder}/{name}").first().value))
