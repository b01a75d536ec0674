"""Tests for cleaning rules on hand-written rows. Dirty data and malformed files are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CSV_HEADER,
    parse_datetime,
    make_delivery,
    make_df,
    make_raw_df,
    make_raw_line,
)
from tests.compare import assert_rows_equal
from tillwise.plans import audit, cleaning, deliveries
from tillwise.plans.cleaning import clean_lines
from tillwise.schemas import CLEAN_LINES_SCHEMA, DELIVERIES_SCHEMA, MissingColumnsError


def test_error_lists_all_missing_columns_in_order(spark):
    raw_df = make_raw_df(spark, make_raw_line()).drop("quantity", "country")
    with pytest.raises(MissingColumnsError, match="lacks columns: Country, Quantity$"):
        cleaning.normalize(raw_df)


def test_lines_are_classified(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_line(quantity="3", unitprice="1.5"),
        make_raw_line(invoiceno=" c501", quantity="-3"),
        make_raw_line(quantity="-2"),
        make_raw_line(quantity="-2", unitprice="0"),
        make_raw_line(quantity="0"),
        make_raw_line(unitprice="0.00004", customerid=None),
    )
    clean_df = clean_lines(raw_df)
    assert clean_df.dtypes == make_df(spark, [], CLEAN_LINES_SCHEMA).dtypes
    assert_rows_equal(
        clean_df.select("source_row", *CLEAN_LINES_SCHEMA.names[-4:]),
        [
            (1, False, False, True, Decimal("4.5")),
            (2, True, False, False, 0),
            (3, False, True, True, -20),
            (4, False, True, False, 0),
            (5, False, False, False, 0),
            (6, False, False, False, 0),
        ],
    )


def test_deduplicates_after_normalization_and_before_imputation(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_line(source_row=9),
        make_raw_line(
            source_row=4, stockcode="0042.0", customerid="7.0", country=" VESSLAND"
        ),
        make_raw_line(source_row=5, description=None),
    )
    deduplicated_df = clean_lines(raw_df).select(
        "source_row", "stock_code", "description"
    )
    assert_rows_equal(
        deduplicated_df, [(4, "0042", "Tin kettle"), (5, "0042", "Tin kettle")]
    )


def test_description_imputation_ignores_duplicates(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_line(description=None),
        make_raw_line(description=None, stockcode="NEW"),
        make_raw_line(description="a"),
        *[make_raw_line(description="b")] * 3,
    )
    imputed_df = (
        clean_lines(raw_df)
        .filter("source_row <= 2")
        .select("source_row", "description")
    )
    assert_rows_equal(imputed_df, [(1, "a"), (2, "Unknown description")])


def test_typed_and_string_inputs_give_same_result(spark):
    typed_df = make_df(
        spark,
        [
            (
                1,
                500,
                "0042",
                "Tin kettle",
                1,
                parse_datetime("2024-05-06 09:30"),
                10.0,
                7.0,
                "Vessland",
            )
        ],
        "source_row bigint, InvoiceNo int, StockCode string, Description string, Quantity int,"
        " InvoiceDate timestamp_ntz, UnitPrice double, CustomerID double, Country string",
    )
    assert_rows_equal(
        clean_lines(typed_df), clean_lines(make_raw_df(spark, make_raw_line()))
    )


def test_typed_timestamp_preserves_fractional_seconds(spark):
    timestamp = "2024-03-10 02:30:00.25"
    raw_df = make_raw_df(spark, make_raw_line()).withColumn(
        "invoicedate", F.expr(f"TIMESTAMP_NTZ'{timestamp}'")
    )
    assert clean_lines(raw_df).first().invoice_at == parse_datetime(timestamp)


def test_extra_columns_are_preserved_and_included_in_dedup_key(spark):
    raw_df = make_raw_df(spark, *[make_raw_line()] * 3).withColumn(
        "Till no.", F.expr("IF(source_row = 3, 'web', 'shop')")
    )
    assert_rows_equal(
        clean_lines(raw_df).select("source_row", "`Till no.`"),
        [(1, "shop"), (3, "web")],
    )


def test_revenue_overflow_does_not_fail_job(spark):
    raw_df = make_raw_df(
        spark, make_raw_line(quantity="2000000000", unitprice="9999999999")
    )
    assert_rows_equal(clean_lines(raw_df), [])
    assert_rows_equal(
        cleaning.get_overflow_lines(raw_df).select(*raw_df.columns), raw_df
    )


def test_rejected_lines_keep_raw_values_and_list_invalid_fields(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_line(invoiceno=" ", customerid="guest", description=None),
        make_raw_line(stockcode=" ", quantity=None, unitprice="tbc ", country=None),
    )
    rejected_df = cleaning.rejected_lines(raw_df)
    assert_rows_equal(
        rejected_df.select(
            "source_row", "unitprice", "missing_fields", "unreadable_fields"
        ),
        [(2, "tbc ", "quantity,country", "stock_code,unit_price_gbp")],
    )


def test_quality_report_counts_rows_at_three_stages(spark):
    zero_price_line = make_raw_line(unitprice="0")
    raw_df = make_raw_df(
        spark,
        zero_price_line,
        zero_price_line,
        make_raw_line(unitprice="0.0"),
        make_raw_line(quantity="two"),
    )
    report = audit.quality_report(raw_df, audit.count_line_occurrences(raw_df)).first()
    assert (report.raw_rows, report.raw_exact_duplicate_rows) == (4, 1)
    assert (report.rows_missing_required_fields_removed, report.clean_rows) == (1, 1)
    assert report.clean_exact_duplicate_rows_removed == 2
    assert (
        report.zero_or_negative_unit_price_rows,
        report.rows_with_nonpositive_price,
    ) == (3, 1)


def test_rejected_delivery_does_not_supersede_accepted_delivery(spark):
    files = [
        make_delivery(1, "a.csv", CSV_HEADER, "2025-04-02"),
        make_delivery(
            2,
            "a.csv",
            f"\N{ZERO WIDTH NO-BREAK SPACE}{CSV_HEADER},z,Till,z\r\n",
            "2025-04-02",
        ),
        make_delivery(
            3, "a.csv", CSV_HEADER.replace("CustomerID", "CustomerId"), "2025-04-03"
        ),
        make_delivery(4, "a.csv", CSV_HEADER, "2025-04-01"),
    ]
    report = deliveries.build_header_report(
        deliveries.with_header_check(make_df(spark, files, DELIVERIES_SCHEMA))
    )
    assert_rows_equal(
        report.drop("file_name"),
        [
            (1, "", "", True, False),
            (2, "", "Till, z", True, True),
            (3, "CustomerID", "CustomerId", False, False),
            (4, "", "", True, False),
        ],
    )


@pytest.mark.parametrize("large_file_bytes", [100, deliveries.LARGE_FILE_BYTES])
def test_malformed_line_does_not_affect_adjacent_lines(spark, large_file_bytes):
    long_text = 'x"",' * 20_000
    lines = [
        CSV_HEADER,
        '1,007,"open,,,,,',
        "",
        '2, 007,"a, ""b"" \\",,,,"",X',
        "3,short",
    ]
    lines.append(f'4,007,"{long_text}",,,,,')
    files_df = make_df(
        spark, [make_delivery(1, "a.csv", "\r\n".join(lines))], DELIVERIES_SCHEMA
    )
    scanned_df = deliveries.scan_lines(files_df, large_file_bytes)
    assert_rows_equal(
        scanned_df.select(
            "line_no", "well_formed", "stockcode", "description", "customerid"
        ),
        [
            (2, False, None, None, None),
            (4, True, " 007", 'a, "b" \\', None),
            (5, False, None, None, None),
            (6, True, "007", 'x",' * 20_000, None),
        ],
    )
    assert_rows_equal(
        deliveries.get_malformed_lines(scanned_df), [(1, 2, lines[1]), (1, 5, lines[4])]
    )
