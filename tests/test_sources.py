"""Tests for readers, writers and shared storage, using synthetic edge cases and corrupt files."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.builders import CSV_HEADER, parse_datetime, make_df
from tests.compare import assert_rows_equal
from tillwise.schemas import BIGINT, TEXT, MissingColumnsError, build_schema
from tillwise.session import run_concurrently, scoped_settings
from tillwise.sources import exports, folders
from tillwise.sources.csv_records import MalformedCsvError
from tillwise.sources.parts import AppendTable, KeyedTable, StreamTable
from tillwise.sources.raw import MALFORMED_LINES, read_deliveries, read_raw_lines
from tillwise.sources.tables import read_table

NAME_AMOUNT_SCHEMA = build_schema(name=TEXT, amount=BIGINT)


def read_part_files(directory: Path) -> str:
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(directory.glob("part-*"))
    )


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    texts = [
        "007",
        " padded ",
        'a,"b"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "null",
    ]
    texts.append("\xe9" * 9000)
    rows = [(text, parse_datetime("2024-03-10 02:30:00.000001")) for text in texts] + [
        (None, None)
    ]
    df = make_df(spark, rows, "text string, moment timestamp_ntz").coalesce(2)
    exports.write_csv(df, str(tmp_path), "t")
    assert_rows_equal(exports.read_csv(spark, str(tmp_path), "t", df.schema), rows)


def test_write_csv_escapes_quotes_leaves_nulls_empty_and_overwrites(spark, tmp_path):
    exports.write_csv(
        make_df(spark, [("old", 0)], NAME_AMOUNT_SCHEMA), str(tmp_path), "t"
    )
    df = make_df(spark, [("", 3), ('6" pot', 1), (None, 2)], NAME_AMOUNT_SCHEMA)
    exports.write_csv(df, str(tmp_path), "t", order=["amount"])
    assert read_part_files(tmp_path / "t") == 'name,amount\n"6"" pot",1\n,2\n,3\n'


def test_single_column_export_preserves_nulls(spark, tmp_path):
    ids_df = make_df(spark, [(None,), (1,), (None,)], "customer_id bigint")
    exports.write_csv(ids_df, str(tmp_path), "t")
    assert_rows_equal(
        exports.read_csv(spark, str(tmp_path), "t", ids_df.schema), ids_df
    )


def test_csv_columns_match_by_name(spark, tmp_path):
    (tmp_path / "t").write_text("amount,note,name\n5,x,007\n")
    assert_rows_equal(
        exports.read_csv(spark, str(tmp_path), "t", NAME_AMOUNT_SCHEMA), [("007", 5)]
    )


def test_malformed_export_raises_instead_of_returning_nulls(spark, tmp_path):
    (tmp_path / "short").write_text("name\nx\n")
    (tmp_path / "junk").write_text("name,amount\nx,many\n")
    with pytest.raises(MissingColumnsError, match="amount"):
        exports.read_csv(spark, str(tmp_path), "short", NAME_AMOUNT_SCHEMA)
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        exports.read_csv(spark, str(tmp_path), "junk", NAME_AMOUNT_SCHEMA).collect()


def test_reports_keep_nulls_and_use_iso_dates(spark, tmp_path):
    report_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS start, CAST(NULL AS int) AS gap,"
        " named_struct('day', DATE '2024-03-10') AS nested"
    )
    assert_rows_equal(exports.write_report(report_df, str(tmp_path), "r"), report_df)
    expected = {
        "start": "2024-03-10T02:30:00",
        "gap": None,
        "nested": {"day": "2024-03-10"},
    }
    assert json.loads(read_part_files(tmp_path / "r")) == expected


def test_csv_rows_are_numbered_by_file_and_position_across_partitions(spark, tmp_path):
    codes = [f"{number:05d}" for number in range(300)]
    for file_name, file_codes in (("b.csv", codes[200:]), ("a.csv", codes[:200])):
        lines = [
            CSV_HEADER,
            *(f"1,{code},Tray,1,2024-01-01,1,,Gault" for code in file_codes),
        ]
        (tmp_path / file_name).write_text("\n".join(lines))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_df = read_raw_lines(spark, str(tmp_path))
    assert_rows_equal(
        raw_df.select("source_row", "StockCode"), enumerate(codes, start=1)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_csv_lines_are_quarantined_without_affecting_valid_rows(
    spark, tmp_path, line_end
):
    descriptions = {number: "Tray" for number in range(2, 300)}
    descriptions |= {
        20: 'Pot,\n\n1,2,3,4,5,6,7,8\n6"',
        21: "Two\r\nlines",
        150: "x" * 3000 + "\n",
    }
    quoted_descriptions = {
        number: '"' + text.replace('"', '""') + '"'
        for number, text in descriptions.items()
    }
    lines = {
        number: f"{number},0042,{text},1,2024-01-01,1,,Gault"
        for number, text in quoted_descriptions.items()
    }
    malformed_lines = {
        10: '10,0042,"Tray,1,2024-01-01,1,,Gault',
        12: "12,0042,Tray,1,2024-01-01,3,75,17850,Gault",
        14: "14,0042,Tray",
        16: '16,0042,Tray,1,2024-01-01,1,,Gault"',
        19: '19,0042,"Tray,1,2024-01-01,1,,Gault',
    }
    source_path = tmp_path / "till.csv"
    source_path.write_text(
        line_end.join([CSV_HEADER, *(lines | malformed_lines).values(), "", ""]),
        newline="",
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with pytest.raises(MalformedCsvError, match="Line 10 of .*till.csv"):
            read_raw_lines(spark, str(source_path))
        raw_df = read_raw_lines(spark, str(source_path), quarantine=str(tmp_path))
    sorted_rows = (
        raw_df.orderBy("source_row")
        .select("InvoiceNo", "Description", "Country")
        .collect()
    )
    assert sorted_rows == [
        (str(number), text, "Gault")
        for number, text in descriptions.items()
        if number not in malformed_lines
    ]
    assert_rows_equal(
        read_table(spark, str(tmp_path), MALFORMED_LINES).drop("file"),
        malformed_lines.items(),
    )


def test_header_mismatch_error_includes_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER)
    (tmp_path / "b.csv").write_text(",".join(reversed(CSV_HEADER.split(","))))
    with pytest.raises(MalformedCsvError, match="b.csv"):
        read_raw_lines(spark, str(tmp_path))


def test_deliveries_with_same_file_name_are_distinguished_by_relative_path(
    spark, tmp_path
):
    for store in ("store a", "store_b"):
        (tmp_path / "in box" / store).mkdir(parents=True)
        (tmp_path / "in box" / store / "sales.csv").write_text(CSV_HEADER)
    file_names_df = read_deliveries(spark, str(tmp_path / "in box")).select("file_name")
    assert_rows_equal(file_names_df, [("store a/sales.csv",), ("store_b/sales.csv",)])


def test_large_export_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "t").mkdir()
    names_by_file = {"plain": '"a ""b"""', "wrapped": '"a\nb"'}
    for file_stem, name in names_by_file.items():
        (tmp_path / "t" / f"{file_stem}.csv").write_text(
            "name,amount\n" + f"{name},1\n" * 2000
        )
    (tmp_path / "t" / "small.csv").write_text('name,amount\n"c\nd",1\n')
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = exports.read_csv(spark, str(tmp_path), "t", NAME_AMOUNT_SCHEMA)
        assert df.rdd.getNumPartitions() > 10
        assert_rows_equal(
            df.groupBy("name").count(), [('a "b"', 2000), ("a\nb", 2000), ("c\nd", 1)]
        )


def test_keep_empty_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [("", None), (None, 1)]
    exports.write_csv(
        make_df(spark, rows, NAME_AMOUNT_SCHEMA), str(tmp_path), "t", keep_empty=True
    )
    assert_rows_equal(
        exports.read_csv(
            spark, str(tmp_path), "t", NAME_AMOUNT_SCHEMA, keep_empty=True
        ),
        rows,
    )


def test_spreadsheet_export_is_parsed_with_custom_date_pattern(spark, tmp_path):
    dates = {
        "3/10/2024 2:30": "2024-03-10 02:30:00",
        "2/30/2024 1:00": None,
        "pending": None,
    }
    lines = [CSV_HEADER, *(f"1,0042,Tray,1,{raw_date},1,,Gault" for raw_date in dates)]
    (tmp_path / "sheet.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    raw_df = read_raw_lines(spark, str(tmp_path), date_pattern="M/d/yyyy H:mm")
    assert_rows_equal(
        raw_df.select("InvoiceDate"),
        [(iso_date or raw_date,) for raw_date, iso_date in dates.items()],
    )


def test_append_table_ignores_uncommitted_parts_and_part_writes_are_idempotent(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(make_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA))
    table.append(make_df(spark, [("half", 0)], NAME_AMOUNT_SCHEMA))
    (tmp_path / "part_no=1" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [("a", 1)])
    for _ in range(2):
        table.write_part(1, make_df(spark, [("b", 2)], NAME_AMOUNT_SCHEMA))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_keyed_table_reads_from_latest_snapshot_onward(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"], snapshot_every=2
    )
    batches = [[("a", 1), ("b", 1)], [("a", 2), ("a", 3)], [("c", 1)], [("b", 4)]]
    for batch_no in (0, 1, 1, 2, 3):
        table.add(batch_no, make_df(spark, batches[batch_no], NAME_AMOUNT_SCHEMA))
    assert_rows_equal(table.read(), [("a", 6), ("b", 5), ("c", 1)])
    assert_rows_equal(table.read(before=2), [("a", 6), ("b", 1)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "part_no=2",
        "part_no=3",
    }
    table.replace(make_df(spark, [("z", 1)], NAME_AMOUNT_SCHEMA))
    assert_rows_equal(table.read(), [("z", 1)])


def test_stream_table_reads_compacted_parts_after_many_batches(spark, tmp_path):
    table = StreamTable(
        spark,
        str(tmp_path),
        NAME_AMOUNT_SCHEMA,
        ["amount"],
        partition_by=["name"],
        fan_in=3,
    )
    for batch_no in (*range(10), 9, 10, 11, 12):
        table.write_part(
            batch_no, make_df(spark, [("a", batch_no)], NAME_AMOUNT_SCHEMA)
        )
    assert_rows_equal(table.read(), [("a", batch_no) for batch_no in range(13)])
    assert_rows_equal(table.read(before=5), [("a", batch_no) for batch_no in range(5)])
    scanned_dirs = {
        "/".join(path.split("/")[-4:-2]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"span=9/part_no=0", "span=3/part_no=9", "span=1/part_no=12"}


def test_only_library_managed_temporary_tables_are_released(spark, tmp_path):
    def all_files_exist(files):
        return all(folders.exists(spark, file) for file in files)

    spark.range(1).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = folders.materialize(spark.range(1))
    with folders.temporary_tables():
        [temp_files] = run_concurrently(
            spark, [lambda: folders.materialize(materialized_df).inputFiles()]
        )
    folders.release(external_df)
    assert all_files_exist(
        external_df.inputFiles() + materialized_df.inputFiles()
    ) and not all_files_exist(temp_files)


def test_materialize_writes_to_shared_folder(spark):
    [path] = folders.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert folders.shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
