"""End-to-end CLI tests, from a directory of CSV files to the warehouse and database export."""

import json
import uuid
from dataclasses import replace

import pytest

from tests.builders import (
    CSV_HEADER,
    make_fact_df,
    make_fact_line,
    make_star_rows,
    write_data_dir,
)
from tests.compare import assert_rows_equal
from tillwise import cli
from tillwise.jobs.incremental import IncrementalStar
from tillwise.jobs.ingest import FileIngest
from tillwise.schemas import FACT_TABLE
from tillwise.sources.tables import read_table
from tillwise.streaming.fact_lines import OrderTotals


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "till.csv").write_text(
        f"{CSV_HEADER}\n1,0042,Tray,2,2024-01-05,10,7,Gault\n"
    )
    return inbox_dir


def test_ingest_and_append_load_inbox_files(spark, run, inbox, tmp_path):
    assert run("ingest", inbox, tmp_path / "ingest") == 0
    assert (
        FileIngest(spark, str(tmp_path / "ingest")).lines().first().file_name
        == "till.csv"
    )
    assert run("append", inbox, tmp_path / "star") == 0
    assert (
        IncrementalStar(spark, str(tmp_path / "star"))
        .read()[FACT_TABLE]
        .first()
        .sale_line_id
        == 1
    )


def test_append_bootstraps_from_existing_star_schema(spark, run, inbox, tmp_path):
    existing_dir = write_data_dir(
        tmp_path / "stored", **make_star_rows([make_fact_line(sale_line_id=40)])
    )
    for _ in range(2):
        assert (
            run("append", inbox, tmp_path / "star", "--start-from", existing_dir) == 0
        )
    fact_df = IncrementalStar(spark, str(tmp_path / "star")).read()[FACT_TABLE]
    assert sorted(line.sale_line_id for line in fact_df.collect()) == [40, 41]


def test_stream_processes_available_data_and_exits(spark, run, tmp_path):
    make_fact_df(spark, make_fact_line()).write.parquet(str(tmp_path / "inbox"))
    assert run("stream", "order-totals", tmp_path / "inbox", tmp_path / "job") == 0
    assert (
        OrderTotals(spark, str(tmp_path / "job")).result().first().net_revenue_gbp == 10
    )


def test_query_saves_its_result(spark, run, small_data, tmp_path):
    assert run("query", "kpi_overview", small_data, "--output", tmp_path) == 0
    assert read_table(spark, str(tmp_path), "kpi_overview").count() == 1


def test_query_writes_side_outputs_to_output_dir(spark, run, small_data, tmp_path):
    for name in ("repeat_purchase_model", "rejected_lines"):
        assert run("query", name, small_data, "--output", tmp_path) == 0
        assert read_table(spark, str(tmp_path), name).count() > 0
    assert (tmp_path / "repeat_model").exists()
    assert "unitprice" in read_table(spark, str(tmp_path), "rejected_lines").columns


def test_queries_run_on_batch_refresh_and_append_outputs(spark, run, inbox, tmp_path):
    exports_dir, warehouse_dir, star_dir = (
        tmp_path / name for name in ("exports", "warehouse", "star")
    )
    (inbox / "blank.csv").write_text(
        f"{CSV_HEADER}\nC2,0042,Tray,-1,2024-01-05,10,7, \n"
    )
    refresh_args = (
        "refresh",
        exports_dir,
        f"test_{uuid.uuid4().hex}",
        "--location",
        warehouse_dir,
    )
    assert run("batch", inbox, exports_dir) == 0
    assert (run(*refresh_args), run(*refresh_args, "--keep-empty")) == (1, 0)
    assert run("append", inbox, star_dir) == run("compact", star_dir) == 0
    for data_dir in (exports_dir, warehouse_dir, star_dir):
        assert run("query", "kpi_overview", data_dir, "--output", tmp_path) == 0
        assert_rows_equal(
            read_table(spark, str(tmp_path), "kpi_overview"), [(20, 1, 1, 20.0)]
        )
    assert (
        run("query", "top_countries_by_lines", exports_dir, "--output", tmp_path) == 0
    )


def test_reports_reuse_saved_clean_lines(spark, run, inbox, tmp_path, capsys):
    clean_dir = tmp_path / "stored"
    reports_dir = tmp_path / "reports"
    assert run("report", clean_dir, reports_dir) == 1 and not reports_dir.exists()
    assert run("clean", inbox, clean_dir) == 0
    (inbox / "till.csv").write_text("changed")
    assert (
        run(
            "report",
            clean_dir,
            reports_dir,
            "--only",
            "monthly_kpis",
            "analysis_summary",
        )
        == 0
    )
    assert sorted(path.name for path in reports_dir.iterdir()) == [
        "analysis_summary",
        "monthly_kpis",
    ]
    assert run("query", "top_products", clean_dir) == 0
    assert "Tray" in capsys.readouterr().out


def test_load_builds_warehouse_reports_from_raw_lines(spark, run, inbox, tmp_path):
    (inbox / "blank.csv").write_text(f"{CSV_HEADER}\n2,0042,Tray,1,2024-01-05,5,7, \n")
    output_dir = tmp_path / "out"
    namespace = f"test_{uuid.uuid4().hex}"
    assert run("load", inbox, output_dir, namespace) == 0
    country_revenue_df = read_table(
        spark, str(output_dir / "reports"), "country_revenue"
    )
    assert_rows_equal(country_revenue_df, [("Gault", 20, 1, 1), ("", 5, 1, 1)])
    assert (
        run("refresh", output_dir / "exports", f"{namespace}_again", "--keep-empty")
        == 0
    )


def test_user_errors_are_reported_without_traceback(run, tmp_path, capsys, monkeypatch):
    monkeypatch.delenv(cli.JDBC_URL_ENV_VAR, raising=False)
    assert run("export-db", tmp_path) == 1
    assert "JDBC address" in capsys.readouterr().err
    assert run("batch", tmp_path / "absent", tmp_path / "out") == 1
    assert "No source" in capsys.readouterr().err
