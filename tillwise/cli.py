"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import batch, reports
from tillwise.jobs.compaction import FactTable
from tillwise.jobs.incremental import IncrementalStar
from tillwise.jobs.ingest import FileIngest
from tillwise.jobs.warehouse import Warehouse
from tillwise.plans.checks import RefusedLoadError
from tillwise.plans.cleaning import materialize_distinct_lines
from tillwise.queries import inputs
from tillwise.queries.listing import discover_queries
from tillwise.schemas import FACT_TABLE, MissingColumnsError
from tillwise.session import build_session
from tillwise.sources.csv_records import MalformedCsvError
from tillwise.sources.exports import read_star_export
from tillwise.sources.folders import materialize, output_folder
from tillwise.sources.jdbc import Database
from tillwise.sources.raw import read_deliveries, read_raw_lines
from tillwise.sources.tables import write_table
from tillwise.streaming import fact_lines, raw_lines

JDBC_URL_ENV_VAR = "TILLWISE_JDBC_URL"

STREAM_JOBS = {
    "clean-lines": raw_lines.CleanLines,
    "monthly-kpis": raw_lines.MonthlyKpis,
    "daily-country-revenue": raw_lines.DailyCountryRevenue,
    "quality-monitor": raw_lines.QualityMonitor,
    "unknown-products": raw_lines.UnknownProducts,
    "order-totals": fact_lines.OrderTotals,
    "customer-measures": fact_lines.CustomerMeasures,
    "quick-cancellations": fact_lines.QuickCancellations,
}

_INPUT_ERRORS = (
    FileNotFoundError,
    MalformedCsvError,
    MissingColumnsError,
    RefusedLoadError,
)


class CommandError(Exception):
    """Raised when a command fails for a reason the user can fix."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(spark or build_session(args.master), args)
    except (CommandError, *_INPUT_ERRORS) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and analyse raw lines, export the results, and print the quality report."""
    outputs = batch.run_batch(spark, args.source, args.output, args.date_pattern)
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false', 'pretty', 'true'))"
    print(outputs.quality.selectExpr(json_expr).first()[0])


def _cmd_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the clean lines, for any number of later reports and queries."""
    batch.write_clean_lines(_read_source_lines(spark, args, args.output), args.output)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write metric tables, the summary and profiles from stored clean lines."""
    reports.write_line_reports(
        spark, args.lines, args.output, args.only or reports.LINE_REPORTS
    )


def _cmd_export_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw lines and export just the four star tables."""
    batch.export_star(_read_source_lines(spark, args, args.output), args.output)


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload a warehouse namespace from the four CSV exports of a star, all or nothing."""
    warehouse = Warehouse(spark, args.namespace, args.location)
    if violations := warehouse.refresh(args.exports, args.keep_empty).violations:
        if not args.keep_empty and any(
            violation.rule == "not_null" for violation in violations
        ):
            print(
                "tillwise: empty text counts as null without --keep-empty",
                file=sys.stderr,
            )
        raise RefusedLoadError(violations)
    print(f"Loaded into {warehouse.location}")


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export raw lines as a star, reload a warehouse from it, and write the warehouse's reports."""
    reports.load_and_report(
        spark, args.source, args.output, args.namespace, args.date_pattern
    )


def _cmd_export_db(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four CSV exports of a star into a relational database, all or nothing."""
    if not args.url:
        raise CommandError(
            f"give the database's JDBC address with --url or in {JDBC_URL_ENV_VAR}"
        )
    exports = read_star_export(spark, args.exports, keep_empty=True)
    # Materialize each table because validation and the JDBC write scan it several times.
    star = {name: materialize(df) for name, df in exports.items()}
    Database(args.url, connections=args.connections, schema=args.schema).load_star(star)


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV files in an inbox that earlier runs haven't handled."""
    FileIngest(spark, args.location).run(read_deliveries(spark, args.inbox))


def _cmd_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw lines and add the new ones to a growing star."""
    raw = _read_source_lines(spark, args, args.location)
    star = IncrementalStar(spark, args.location)
    if args.start_from:
        star.seed(inputs.read_star(spark, args.start_from))
    batch.quarantine_overflows(raw, args.location)
    star.load(materialize_distinct_lines(raw))


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small fact files of a growing star, and print the files that can now be expired."""
    table = FactTable(spark, f"{args.location}/{FACT_TABLE}")
    if not table.part_numbers():
        raise CommandError(f"no fact table under {args.location}")
    for file in table.compact(args.max_lines).expired_files:
        print(file)


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in an inbox."""
    job_class, options = STREAM_JOBS[args.job], {}
    if job_class is raw_lines.UnknownProducts:
        if not args.products:
            raise CommandError("give the product dimension with --products")
        options["dim_product"] = spark.read.parquet(args.products)
    if has_watermark := job_class is fact_lines.QuickCancellations:
        options["max_delay"] = args.max_delay
    job = job_class(spark, args.location, **options)
    job.start(job.read_inbox(args.inbox, args.max_bytes), args.every).awaitTermination()
    if has_watermark and (late_count := job.late_lines().count()):
        print(
            f"tillwise: {late_count} lines so far came over {args.max_delay} late",
            file=sys.stderr,
        )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder or a job's output, and show or save its result."""
    query = discover_queries()[args.name]
    writes_output = "output" in inspect.signature(query).parameters
    options = {"output": output_folder(spark, args.output)} if writes_output else {}
    result = query(spark, args.data_dir, **options)
    is_saved = writes_output and any(
        f"/{args.name}.parquet/" in file for file in result.inputFiles()
    )
    if not args.output:
        result.show(truncate=False)
        if writes_output:
            print(f"Further outputs are in {options['output']}")
    elif not is_saved:
        write_table(result, args.output, args.name)


def _read_source_lines(
    spark: SparkSession, args: argparse.Namespace, quarantine_dir: str
) -> DataFrame:
    return read_raw_lines(spark, args.source, args.date_pattern, quarantine_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail invoice analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for argument, help_text in positionals.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    source_help = "CSV or Parquet file or folder of raw lines"
    exports_help = "output folder of the batch or export-star command"
    location_help = "folder that holds the job's tables"
    output_help = "folder for the exports and reports"
    namespace_help = "catalog namespace"

    raw_input_parsers = [
        add_command("batch", _cmd_batch, source=source_help, output=output_help),
        add_command(
            "clean", _cmd_clean, source=source_help, output="folder for the clean lines"
        ),
        add_command(
            "export-star",
            _cmd_export_star,
            source=source_help,
            output="folder for the exports",
        ),
        add_command(
            "load",
            _cmd_load,
            source=source_help,
            output=output_help,
            namespace=namespace_help,
        ),
        append := add_command(
            "append", _cmd_append, source=source_help, location=location_help
        ),
    ]
    append.add_argument(
        "--start-from", help="folder with a star to copy on the first run"
    )
    for raw_input_parser in raw_input_parsers:
        raw_input_parser.add_argument(
            "--date-pattern", help='for dates not in ISO form, say "M/d/yyyy H:mm"'
        )

    report = add_command(
        "report",
        _cmd_report,
        lines="output folder of the clean command",
        output=output_help,
    )
    report.add_argument(
        "--only", nargs="+", choices=reports.LINE_REPORTS, help="by default all"
    )

    refresh = add_command(
        "refresh", _cmd_refresh, exports=exports_help, namespace=namespace_help
    )
    refresh.add_argument(
        "--location", help=f"{location_help}; by default Spark's warehouse folder"
    )
    refresh.add_argument(
        "--keep-empty", action="store_true", help='read "" as text, not as null'
    )

    compact = add_command(
        "compact", _cmd_compact, location="folder of a star that append has loaded"
    )
    compact.add_argument(
        "--max-lines", type=int, default=1_000_000, help="the most in one file"
    )

    add_command(
        "ingest",
        _cmd_ingest,
        inbox="folder of delivered CSV files",
        location=location_help,
    )

    export_db = add_command("export-db", _cmd_export_db, exports=exports_help)
    export_db.add_argument(
        "--url",
        default=os.environ.get(JDBC_URL_ENV_VAR),
        help=f"JDBC address; or set {JDBC_URL_ENV_VAR}",
    )
    export_db.add_argument(
        "--schema", help="existing database schema for the four tables"
    )
    export_db.add_argument(
        "--connections", type=int, default=8, help="connections per table"
    )

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument("location", help=location_help)
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or so'
    )
    stream.add_argument(
        "--max-bytes", type=int, help="the most input to take into one batch"
    )
    stream.add_argument(
        "--products", help="the product dimension, for unknown-products"
    )
    stream.add_argument(
        "--max-delay",
        default="1 hour",
        help="how late a line may be, for quick-cancellations",
    )

    query = add_command("query", _cmd_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "data_dir", help="folder of Parquet tables, or one that a job wrote"
    )
    query.add_argument("--output", help="save the result, and all else, in this folder")
    return parser
