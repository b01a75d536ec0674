"""Tests for jobs that write tables: outputs, input validation and recovery after interruption.

The corrupt files and exports are synthetic.
"""

import csv
import json
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    CSV_HEADER,
    make_delivery,
    make_fact_line,
    make_df,
    make_star_dfs,
    make_star_rows,
)
from tests.compare import assert_rows_equal
from tests.stops import stopped_at
from tillwise.jobs import batch, merge
from tillwise.jobs.compaction import CompactionResult, FactTable
from tillwise.jobs.ingest import FileIngest
from tillwise.jobs.lookups import FactLookups
from tillwise.jobs.warehouse import Warehouse
from tillwise.plans import merges, sales
from tillwise.schemas import DELIVERIES_SCHEMA, FACT_TABLE, MissingColumnsError
from tillwise.sources.exports import write_csv
from tillwise.sources.parts import AppendTable
from tillwise.sources.tables import read_table


def make_star(spark, *lines):
    return make_star_dfs(spark, make_star_rows(lines))


def make_csv_text(*invoice_numbers: str) -> str:
    return "\n".join(
        [
            CSV_HEADER,
            *(
                f"{invoice_no},0042,Tray,1,2024-01-05,10,7,Gault"
                for invoice_no in invoice_numbers
            ),
        ]
    )


class TestBatch:

    def test_invalid_source_fails_before_writing_output(self, spark, tmp_path):
        source_path = tmp_path / "lines.csv"
        output_dir = tmp_path / "out"
        with pytest.raises(FileNotFoundError):
            batch.run_batch(spark, str(source_path), str(output_dir))
        source_path.write_text(
            "StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
        )
        with pytest.raises(MissingColumnsError, match="Country, InvoiceNo$"):
            batch.run_batch(spark, str(source_path), str(output_dir))
        assert not output_dir.exists()


class TestWarehouse:
    @pytest.fixture
    def warehouse(self, spark, tmp_path):
        return Warehouse(
            spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "ware house")
        )

    @pytest.fixture
    def export(self, tmp_path):
        def write_export(star):
            export_dir = str(tmp_path / uuid.uuid4().hex)
            for table_name, df in star.items():
                write_csv(df.select(*reversed(df.columns)), export_dir, table_name)
            return export_dir

        return write_export

    @staticmethod
    def assert_holds(warehouse, expected_star):
        for table_name, df in warehouse.read().items():
            assert_rows_equal(df, expected_star[table_name])

    def test_invalid_exports_preserve_last_successful_load(
        self, spark, warehouse, export
    ):
        valid_star = make_star(spark, make_fact_line(), make_fact_line(customer=None))
        assert warehouse.read()[FACT_TABLE].count() == 0
        assert warehouse.refresh(export(valid_star)).accepted

        invalid_star = make_star(spark, make_fact_line(product="NEW", country=""))
        invalid_star["dim_product"] = valid_star["dim_product"]
        assert sorted(warehouse.refresh(export(invalid_star)).violations) == [
            (FACT_TABLE, "foreign_key", "product_code", 1),
            (FACT_TABLE, "not_null", "country", 1),
        ]
        with pytest.raises(
            FileNotFoundError, match="dim_date, dim_product, dim_customer"
        ):
            warehouse.refresh(export({FACT_TABLE: valid_star[FACT_TABLE]}))
        self.assert_holds(warehouse, valid_star)

    def test_interrupted_load_is_not_visible_until_rerun(
        self, spark, warehouse, export
    ):
        old_star = make_star(spark, make_fact_line())
        new_star = make_star(
            spark, make_fact_line(product="TRAY", when="2024-01-01", customer=8)
        )
        warehouse.refresh(export(old_star))
        new_export_dir = export(new_star)
        with stopped_at(Warehouse, "_publish", lambda *_: True):
            warehouse.refresh(new_export_dir)
        self.assert_holds(warehouse, old_star)
        warehouse.refresh(new_export_dir)
        self.assert_holds(warehouse, new_star)
        self.assert_holds(
            Warehouse(spark, f"{warehouse.namespace}_later", warehouse.location),
            new_star,
        )

    def test_readers_see_loads_from_other_writers_and_skip_old_loads(
        self, spark, warehouse, export
    ):
        warehouse.refresh(export(make_star(spark, make_fact_line())))
        assert warehouse.read()[FACT_TABLE].count() == 1
        old_files = list(
            Path(warehouse.location.removeprefix("file:"), FACT_TABLE).rglob(
                "*.parquet"
            )
        )
        new_star = make_star(spark, make_fact_line(), make_fact_line())
        Warehouse(spark, f"{warehouse.namespace}_other", warehouse.location).refresh(
            export(new_star)
        )
        assert old_files
        for old_file in old_files:
            old_file.write_text("unreadable")
        self.assert_holds(warehouse, new_star)

    def test_namespace_must_be_a_valid_identifier(self, spark, tmp_path):
        with pytest.raises(ValueError, match="namespace"):
            Warehouse(spark, "two words", str(tmp_path))


class TestCompaction:
    DAYS = (
        [f"2023-01-{day:02d}" for day in range(1, 8)]
        + ["2023-02-01"] * 2
        + ["2023-03-01"] * 5
    )

    @pytest.fixture
    def fact(self, spark):
        return make_star(spark, *(make_fact_line(when=day) for day in self.DAYS))[
            FACT_TABLE
        ]

    def test_only_months_with_many_or_large_files_are_rewritten(
        self, spark, fact, tmp_path
    ):
        table = FactTable(spark, str(tmp_path / "the fact"))
        table.append(fact, by_day=True)
        with stopped_at(FactTable, "_publish", lambda *_: True):
            table.compact(max_lines=4)
        assert_rows_equal(table.read(), fact)

        assert table.compact(max_lines=4) == CompactionResult(
            [date(2023, 1, 1), date(2023, 3, 1)], []
        )
        assert table.compact(max_lines=4) == CompactionResult([], [])
        assert_rows_equal(table.read(), fact)
        month_stats = table.months().collect()
        assert all(
            month.most_lines <= 4 and month.file_count <= 4 for month in month_stats
        )
        assert len(list(tmp_path.rglob("*.parquet"))) == sum(
            month.file_count for month in month_stats
        )

    def test_files_from_earlier_runs_are_expired_but_not_deleted(
        self, spark, fact, tmp_path
    ):
        FactTable(spark, str(tmp_path)).append(fact.coalesce(1))
        [multi_month_file] = tmp_path.rglob("*.parquet")
        table = FactTable(spark, str(tmp_path))
        compaction = table.compact()
        assert len(compaction.months) == 3
        assert (
            compaction.expired_files == [str(multi_month_file)]
            and multi_month_file.exists()
        )
        table.append(fact.limit(1))
        assert_rows_equal(table.read(), fact.union(fact.limit(1)))


class TestIngest:
    FILES = (
        make_delivery(1, "a.csv", make_csv_text("1", "2"), "2025-04-01"),
        make_delivery(2, "b.csv", make_csv_text("1"), "2025-04-01"),
        make_delivery(3, "a.csv", make_csv_text("3", "3", "", '4"'), "2025-04-02"),
        make_delivery(4, "a.csv", "InvoiceNo\n5", "2025-04-03"),
        make_delivery(5, "c.csv", None, "2025-04-03"),
    )

    @staticmethod
    def assert_loaded(ingest):
        lines_df = ingest.lines().select("file_name", "invoice_no")
        quarantine_df = ingest.quarantine().drop("line_text")
        assert_rows_equal(lines_df, [("a.csv", "3"), ("b.csv", "1")])
        assert_rows_equal(quarantine_df, [(3, 4, "rejected"), (3, 5, "malformed")])
        assert_rows_equal(
            ingest.status(),
            [
                ("a.csv", 3, 3, 1, 1, 1, 10),
                ("b.csv", 1, 2, 0, 0, 1, 10),
                ("c.csv", 1, None, 0, 0, 0, 0),
            ],
        )

    def test_runs_are_idempotent_and_order_independent(self, spark, tmp_path):
        ingest = FileIngest(spark, str(tmp_path))
        for deliveries in (self.FILES[2:], self.FILES[:3], self.FILES):
            ingest.run(make_df(spark, deliveries, DELIVERIES_SCHEMA))
        self.assert_loaded(ingest)

    def test_run_interrupted_before_ledger_commit_is_not_visible(self, spark, tmp_path):
        ingest = FileIngest(spark, str(tmp_path))
        ingest.run(make_df(spark, self.FILES[:1], DELIVERIES_SCHEMA))
        with stopped_at(
            AppendTable, "write_part", lambda table, *_: table.path.endswith("ledger")
        ):
            ingest.run(make_df(spark, self.FILES[:3], DELIVERIES_SCHEMA))
        assert_rows_equal(ingest.lines().select("invoice_no"), [("1",), ("2",)])
        assert ingest.quarantine().count() == 0
        FileIngest(spark, str(tmp_path)).run(
            make_df(spark, self.FILES, DELIVERIES_SCHEMA)
        )
        self.assert_loaded(ingest)


class TestMerge:
    def test_invalid_rows_are_quarantined_with_a_reason(self, spark, tmp_path):
        target_star = make_star(spark, make_fact_line(), make_fact_line())
        incoming_star = make_star(
            spark,
            *[make_fact_line(sale_line_id=1, customer=None)] * 2,
            make_fact_line(sale_line_id=1, country=None),
            make_fact_line(sale_line_id=2, quantity=2),
            make_fact_line(sale_line_id=2, quantity=3),
            make_fact_line(sale_line_id=3),
            make_fact_line(sale_line_id=4, customer=99),
        )
        staged_star = {**target_star, FACT_TABLE: incoming_star[FACT_TABLE]}
        merged_df = merge.merge_staged_fact(
            target_star, staged_star, str(tmp_path / "first")
        )
        assert_rows_equal(
            merged_df.select("sale_line_id", "merge_action"),
            [(1, "updated"), (2, "unchanged"), (3, "inserted")],
        )
        quarantine_df = read_table(
            spark, str(tmp_path / "first"), merge.QUARANTINE_TABLE
        )
        conflict_row = (2, "conflicting sale_line_id")
        assert_rows_equal(
            quarantine_df.select("sale_line_id", "reason"),
            [
                (1, "null country"),
                conflict_row,
                conflict_row,
                (4, "unknown customer_id"),
            ],
        )
        rerun_df = merge.merge_staged_fact(
            {**target_star, FACT_TABLE: merged_df},
            staged_star,
            str(tmp_path / "second"),
        )
        assert_rows_equal(
            rerun_df, [(*row[:-1], "unchanged") for row in merged_df.collect()]
        )

    def test_restatement_writes_only_affected_months(self, spark, tmp_path):
        target_star = make_star(
            spark, make_fact_line(when="2023-01-05"), make_fact_line(when="2023-02-05")
        )
        staged_star = make_star(spark, make_fact_line(when="2023-03-05"))
        changes = merges.detect_fact_changes(
            target_star[FACT_TABLE],
            merges.validate_staged_fact(target_star, staged_star).fit,
        )
        monthly_table = merge.MonthlyActivityTable(spark, str(tmp_path))
        monthly_table.rebuild(target_star[FACT_TABLE])
        assert_rows_equal(
            monthly_table.restate(target_star[FACT_TABLE], changes),
            [(date(2023, 1, 1), 1, 10, 0, 1, 0), (date(2023, 3, 1), 1, 0, 10, 0, 1)],
        )
        recomputed_df = sales.monthly_activity(
            merges.upsert_fact(target_star[FACT_TABLE], changes)
        )
        assert_rows_equal(monthly_table.read(), recomputed_df)
        assert (
            spark.read.parquet(str(tmp_path / "monthly_activity" / "part_no=1")).count()
            == 2
        )


class TestLookups:
    def test_lookups_prune_unrelated_partitions(self, spark, tmp_path):
        invoice_by_day = {
            "2023-01-31 23:59": "1",
            "2023-02-01": "2",
            "2023-03-01": "1",
            "2023-03-20": "3",
        }
        lookups = FactLookups(spark, str(tmp_path))
        lookups.store(
            make_star(
                spark,
                *(
                    make_fact_line(invoice_no, when=day)
                    for day, invoice_no in invoice_by_day.items()
                ),
            )[FACT_TABLE]
        )
        february_files = list(tmp_path.glob("fact_by_month/month=2023-02-01/*.parquet"))
        assert february_files
        for part_file in february_files:
            part_file.write_text("unreadable")

        early_march_df = lookups.within(
            "customer_id", 7, date(2023, 3, 1), date(2023, 3, 19)
        )
        assert_rows_equal(early_march_df.select("sale_line_id"), [(3,)])
        assert_rows_equal(lookups.invoice("1").select("sale_line_id"), [(1,), (3,)])
        assert_rows_equal(lookups.invoice("unknown"), [])
