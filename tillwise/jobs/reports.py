"""Reporting jobs over previously cleaned lines and the loaded warehouse."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import batch
from tillwise.jobs.warehouse import Warehouse
from tillwise.plans import checks, customers, products, profiling, rfm, sales
from tillwise.schemas import FACT_TABLE
from tillwise.session import run_concurrently
from tillwise.sources.folders import exists, materialize, temporary_tables
from tillwise.sources.raw import read_raw_lines
from tillwise.sources.tables import Star, read_table, table_path, write_table

Reports = dict[str, DataFrame]

LINE_REPORTS = (
    "monthly_kpis",
    "product_performance",
    "country_performance",
    "customer_rfm",
    "customer_segments",
    "analysis_summary",
    "column_profile",
    "top_countries_by_lines",
)


def write_line_reports(
    spark: SparkSession,
    source: str,
    output: str,
    report_names: Sequence[str] = LINE_REPORTS,
) -> Reports:
    """Write and return the requested reports from the clean lines in the ``source`` directory.

    Cleaning is not rerun. Metrics are written as CSV, the summary as JSON and profiles as Parquet.
    """
    if unknown := sorted(set(report_names) - set(LINE_REPORTS)):
        raise ValueError(f"No such reports: {', '.join(unknown)}")
    if not exists(spark, table_path(source, batch.CLEAN_TABLE)):
        raise FileNotFoundError(f"No clean lines in {source}")
    lines = read_table(spark, source, batch.CLEAN_TABLE)
    needs_scores = {"customer_rfm", "customer_segments"} & set(report_names)
    scores = materialize(rfm.compute_scores(lines)) if needs_scores else None
    metric_builders: dict[str, Callable[[], DataFrame]] = {
        "monthly_kpis": lambda: sales.monthly_kpis(lines),
        "product_performance": lambda: products.product_performance(lines),
        "country_performance": lambda: sales.compute_country_performance(lines),
        "customer_rfm": lambda: scores,
        "customer_segments": lambda: rfm.summarize_segments(scores),
    }
    profile_builders: dict[str, Callable[[], DataFrame]] = {
        "column_profile": lambda: profiling.profile_columns(lines.drop("source_row")),
        "top_countries_by_lines": lambda: profiling.top_countries_by_lines(lines),
    }

    def write_report(name: str) -> DataFrame:
        if name in metric_builders:
            return batch.export_metric(metric_builders[name](), output, name)
        if name in profile_builders:
            return write_table(profile_builders[name](), output, name)
        return batch.write_summary(lines, output, scores)

    names = list(dict.fromkeys(report_names))
    return dict(
        zip(
            names,
            run_concurrently(spark, (partial(write_report, name) for name in names)),
        )
    )


@temporary_tables()
def report_on_star(star: Star, output: str) -> Reports:
    """Write the six warehouse reports and post-load quality checks as Parquet, and return them."""
    fact = star[FACT_TABLE]
    customer_revenue = materialize(customers.compute_customer_revenue(fact))
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "kpi_overview": lambda: sales.kpi_overview(fact),
        "monthly_growth": lambda: sales.compute_monthly_growth(fact, star["dim_date"]),
        "product_ranking": lambda: products.rank_products(fact, star["dim_product"]),
        "repeat_customer_split": lambda: customers.summarize_repeat_buyers(
            customer_revenue
        ),
        "country_revenue": lambda: sales.country_revenue(fact),
        "top_quartile_customers": lambda: customers.get_top_quartile(customer_revenue),
        "fact_quality_checks": lambda: checks.fact_issues(star),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), output, name)

    tasks = (partial(write_report, name) for name in report_builders)
    return dict(zip(report_builders, run_concurrently(fact.sparkSession, tasks)))


def load_and_report(
    spark: SparkSession,
    source: str,
    output: str,
    namespace: str,
    date_pattern: str | None = None,
) -> Reports:
    """Export raw lines as a star schema, load it into a warehouse, and generate the reports.

    Creates ``exports``, ``warehouse`` and ``reports`` directories under ``output``. Each step reads
    only the previous step's output, so the steps can also be run independently.
    """
    export_dir = f"{output}/exports"
    batch.export_star(
        read_raw_lines(spark, source, date_pattern, quarantine=export_dir), export_dir
    )
    warehouse = Warehouse(spark, namespace, f"{output}/warehouse")
    if violations := warehouse.refresh(export_dir, keep_empty=True).violations:
        raise checks.RefusedLoadError(violations)
    return report_on_star(warehouse.read(), f"{output}/reports")
