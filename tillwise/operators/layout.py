"""Helpers that control partitioning and query planning without changing the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.session import get_conf_bytes


def add_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, hiding the lineage of ``columns`` from the optimizer.

    This prevents predicate pushdown on those columns, which would evaluate their expressions a
    second time. It also forces a separate shuffle for a join on them.
    """
    other_columns = [quoted(name) for name in df.columns if name not in columns]
    barrier_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return df.selectExpr(*other_columns, barrier_expr).selectExpr(
        *map(quoted, df.columns)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` if the scan has far fewer splits than the cluster has cores.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df``, based on the size of its underlying files."""
    size_in_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_in_bytes <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into partitions that adaptive execution won't coalesce.

    Coalescing is based on data size, which is misleading before a step with a high per-row cost.
    """
    spark = df.sparkSession
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(partition_count, spark.sparkContext.defaultParallelism), *keys
    )
