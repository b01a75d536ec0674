"""Backfill a streaming job from a stored table."""

import math

from pyspark.sql import DataFrame

from tillwise.operators.periods import Period, split_by_time
from tillwise.sources.folders import glob_paths
from tillwise.sources.parts import STATIC_OVERWRITE_OPTIONS
from tillwise.streaming.base import StreamJob


def replay(job: StreamJob, source_df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay ``source_df`` through ``job`` in arrival order and return the job's result.

    Each period is published to an inbox directory under the job's location, then the job resumes
    from its checkpoint. The job never runs on a partially written period, and published periods
    are never rewritten, so repeating the call completes a backfill interrupted at any point.

    A large table whose files were written in arrival order doesn't need to be copied: pass its
    directory to ``read_inbox`` with a batch size instead.
    """
    inbox = f"{job.location}/inbox"
    periods = {
        f"period-{index}-of-{period.row_count}-rows": period
        for index, period in enumerate(
            split_by_time(source_df, job.arrival_column, num_batches)
        )
    }
    started = {path.split("/")[-1] for path in glob_paths(job.spark, f"{inbox}/*")}
    if started - set(periods):
        raise ValueError(f"{job.location} holds the backfill of another table")
    published = {
        path.split("/")[-2] for path in glob_paths(job.spark, f"{inbox}/*/_SUCCESS")
    }
    pending = [name for name in periods if name not in published]
    for name in pending:
        _publish(periods[name], f"{inbox}/{name}")
        _catch_up(job, inbox)
    if not pending:
        _catch_up(job, inbox)
    return job.result()


def _publish(period: Period, output_path: str) -> None:
    parallelism = period.rows.sparkSession.sparkContext.defaultParallelism
    rows_per_file = math.ceil(period.row_count / parallelism)
    writer = period.rows.write.options(
        **STATIC_OVERWRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.parquet(output_path, mode="overwrite")


def _catch_up(job: StreamJob, inbox: str) -> None:
    job.start(job.read_inbox(f"{inbox}/*")).awaitTermination()
