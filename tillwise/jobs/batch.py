"""Batch job that cleans, models and analyses raw lines, then exports tables and reports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.joins import MAYBE_DUPLICATE_COLUMN, join_summary
from tillwise.plans import audit, cleaning, star, summary
from tillwise.schemas import DIMENSION_KEYS
from tillwise.session import run_concurrently, for_each_table
from tillwise.sources.exports import read_csv, write_csv, write_report
from tillwise.sources.folders import materialize, temporary_tables
from tillwise.sources.raw import read_raw_lines
from tillwise.sources.tables import Star, write_table

CLEAN_TABLE = "clean_lines"
OVERFLOW_TABLE = "overflowing_lines"
LINES_EXPORT = "clean_transactions"
SUMMARY_REPORT = "analysis_summary"
QUALITY_REPORT = "quality_report"


@dataclass(frozen=True)
class BatchOutputs:
    """Outputs of a batch run, read back from the written files."""

    tables: dict[str, DataFrame]
    summary: DataFrame
    quality: DataFrame


@temporary_tables()
def run_batch(
    spark: SparkSession, source: str, output: str, date_pattern: str | None = None
) -> BatchOutputs:
    """Process the raw lines in ``source`` into ten CSV tables and two JSON reports in ``output``.

    Malformed CSV lines and lines whose revenue overflows are quarantined in Parquet tables in the
    same directory. A missing source or source column fails the job before anything is written.
    Outputs are overwritten, so an interrupted job is safe to rerun. The quality report is written
    last.
    """
    raw = read_raw_lines(spark, source, date_pattern, quarantine=output)
    duplicate_split = cleaning.split_possible_duplicates(raw)
    lines_with_counts = cleaning.materialize_distinct_lines(
        raw, counted=True, split=duplicate_split
    )
    lines = lines_with_counts.drop("copies", MAYBE_DUPLICATE_COLUMN)

    def export_lines_and_star() -> dict[str, DataFrame]:
        tables = {
            LINES_EXPORT: cleaning.fill_descriptions(lines),
            **star.build_star(lines),
        }
        return _export_tables(tables, output, _get_sort_keys)

    def export_analysis() -> list:
        metrics = summary.build_metric_tables(lines_with_counts, MAYBE_DUPLICATE_COLUMN)
        return run_concurrently(
            spark,
            [
                lambda: _export_tables(metrics, output, summary.reading_order),
                lambda: write_summary(lines, output, metrics["customer_rfm"]),
            ],
        )

    tables, (metrics, summary_df), quality_df, _ = run_concurrently(
        spark,
        [
            export_lines_and_star,
            export_analysis,
            lambda: materialize(
                audit.quality_report(raw, lines_with_counts, duplicate_split)
            ),
            lambda: quarantine_overflows(raw, output),
        ],
    )
    return BatchOutputs(
        tables | metrics,
        summary_df,
        _write_quality_report(quality_df, summary_df, output),
    )


def write_clean_lines(raw: DataFrame, output: str) -> DataFrame:
    """Write the clean lines table for downstream jobs and quarantine overflowing lines."""
    steps = [
        lambda: write_table(cleaning.clean_lines(raw), output, CLEAN_TABLE),
        lambda: quarantine_overflows(raw, output),
    ]
    return run_concurrently(raw.sparkSession, steps)[0]


def quarantine_overflows(raw: DataFrame, output: str) -> DataFrame:
    """Write the raw rows that cleaning drops because their revenue overflows the amount type."""
    return write_table(cleaning.get_overflow_lines(raw), output, OVERFLOW_TABLE)


@temporary_tables()
def export_star(raw: DataFrame, output: str) -> None:
    """Export only the four star schema tables as CSV."""
    star_tables = star.build_star(cleaning.materialize_distinct_lines(raw))
    steps = [
        lambda: _export_tables(star_tables, output, _get_sort_keys),
        lambda: quarantine_overflows(raw, output),
    ]
    run_concurrently(raw.sparkSession, steps)


@temporary_tables()
def write_star(raw: DataFrame, output: str) -> Star:
    """Write the four star schema tables as Parquet and register each as a temp view by name."""
    star_tables = star.build_star(cleaning.materialize_distinct_lines(raw))
    written_tables = for_each_table(
        star_tables, lambda name, df: write_table(df, output, name)
    )
    for name, df in written_tables.items():
        df.createOrReplaceTempView(name)
    return written_tables


def export_metric(df: DataFrame, output: str, name: str) -> DataFrame:
    """Materialize a metric table, export it as CSV in its report sort order, and return it."""
    materialized_df = materialize(df)
    write_csv(materialized_df, output, name, summary.reading_order(name))
    return materialized_df


@temporary_tables()
def write_summary(
    lines: DataFrame, output: str, scores: DataFrame | None = None
) -> DataFrame:
    """Write the result of ``build_business_summary`` as JSON and read it back."""
    return write_report(
        summary.build_business_summary(lines, scores), output, SUMMARY_REPORT
    )


@temporary_tables()
def write_reports(raw: DataFrame, output: str) -> DataFrame:
    """Write only the two JSON reports and read back the quality report."""
    duplicate_split = cleaning.split_possible_duplicates(raw)
    lines_with_counts = cleaning.materialize_distinct_lines(
        raw, counted=True, split=duplicate_split
    )
    quality_df, summary_df = run_concurrently(
        raw.sparkSession,
        [
            lambda: materialize(
                audit.quality_report(raw, lines_with_counts, duplicate_split)
            ),
            lambda: write_summary(lines_with_counts, output),
        ],
    )
    return _write_quality_report(quality_df, summary_df, output)


def _export_tables(
    tables: dict[str, DataFrame], output: str, get_sort_order: Callable[[str], list]
) -> dict[str, DataFrame]:
    """Export ``tables`` as CSV, keeping empty strings distinct from nulls, and read them back."""

    def export_table(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, output, name, get_sort_order(name), keep_empty=True)
        return read_csv(df.sparkSession, output, name, df.schema, keep_empty=True)

    return for_each_table(tables, export_table)


def _write_quality_report(
    quality_df: DataFrame, summary_df: DataFrame, output: str
) -> DataFrame:
    nested_summary_df = summary_df.selectExpr("struct(*) AS summary_metrics")
    return write_report(
        join_summary(quality_df, nested_summary_df), output, QUALITY_REPORT
    )


def _get_sort_keys(name: str) -> list[str]:
    """Return sort keys for dimensions only, since sorting lines would require a full shuffle."""
    return [DIMENSION_KEYS[name]] if name in DIMENSION_KEYS else []
