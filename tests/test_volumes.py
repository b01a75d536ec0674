"""Tests that jobs keep shuffle volume low on large inputs and match full-shuffle results."""

from random import Random

import pytest

from tests.builders import make_df, make_raw_df, make_raw_line, write_data_dir
from tests.compare import assert_rows_equal
from tests.metrics import measure_shuffle_bytes
from tillwise.jobs import batch
from tillwise.operators import joins, ordered
from tillwise.plans import audit, cleaning, products, summary
from tillwise.queries import inputs, quality
from tillwise.sources.tables import write_table

NUM_LINES = 100_000

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def many_lines(spark, tmp_path_factory) -> str:
    """Write synthetic 50-line invoices where every hundredth line duplicates the previous one."""
    ids_df = spark.range(NUM_LINES).selectExpr(
        "id", "IF(id % 100 = 1, id - 1, id) AS line"
    )
    raw_df = ids_df.selectExpr(
        "id AS source_row",
        "string(500000 + line div 50) AS invoiceno",
        "string(10000 + line % 101) AS stockcode",
        "md5(string(line % 101)) AS description",
        "string(1 + pmod(hash(line), 50)) AS quantity",
        "string(date_add(DATE '2024-01-01', int(line div 500))) AS invoicedate",
        "string((1 + pmod(hash(line, 1), 5000)) / 100) AS unitprice",
        "string(line div 50 % 97) AS customerid",
        "'Vessland' AS country",
        "TIMESTAMP_NTZ '2025-01-01' AS received_at",
    )
    data_dir = write_data_dir(tmp_path_factory.mktemp("many"))
    write_table(raw_df, data_dir, "invoice_lines")
    return data_dir


@pytest.fixture
def near_copies(spark):
    return make_raw_df(
        spark,
        make_raw_line(),
        make_raw_line(),
        make_raw_line(invoiceno=" 500", stockcode="0042.0", quantity="1.0"),
        make_raw_line(quantity="2"),
        make_raw_line(description=None),
        make_raw_line(invoiceno="501", description=None),
        make_raw_line(invoiceno="502", quantity="-1"),
        make_raw_line(invoiceno="503", quantity="some", customerid=None),
        make_raw_line(invoiceno="c504", customerid=None),
        make_raw_line(invoiceno="C504", customerid=None),
        make_raw_line(invoiceno=None),
        make_raw_line(invoiceno=None),
    )


def measure_shuffle_bytes_per_line(spark, action) -> float:
    return measure_shuffle_bytes(spark, action) / NUM_LINES


def test_all_duplicate_keys_are_flagged_with_few_false_positives(spark):
    df = spark.range(10_000).selectExpr(
        "id", "IF(id < 100, nullif(id % 50, 0), id) AS key"
    )
    flagged_ids = {
        row.id
        for row in joins.flag_possible_duplicates(df, ["key"])
        .filter(joins.MAYBE_DUPLICATE_COLUMN)
        .collect()
    }
    assert flagged_ids >= set(range(100)) and len(flagged_ids) < 110


@pytest.mark.parametrize("digest_bits", [1, 38])
def test_deduplication_is_exact_despite_hash_collisions(
    near_copies, monkeypatch, digest_bits
):
    monkeypatch.setattr(joins, "_DIGEST_BITS", digest_bits)
    raw_df = near_copies.selectExpr("*", "source_row % 2 AS `Till no.`")
    distinct_df = cleaning.materialize_distinct_lines(raw_df, counted=True).drop(
        joins.MAYBE_DUPLICATE_COLUMN
    )
    expected_df = audit.count_line_occurrences(raw_df)
    assert distinct_df.dtypes == expected_df.dtypes
    assert_rows_equal(distinct_df, expected_df)


def test_product_performance_counts_distinct_invoices(near_copies):
    metrics = summary.build_metric_tables(
        cleaning.materialize_distinct_lines(near_copies)
    )
    expected_df = products.product_performance(cleaning.clean_lines(near_copies))
    assert_rows_equal(metrics["product_performance"], expected_df)
    assert expected_df.first().invoice_count == 2


@pytest.mark.parametrize(
    ("most_blocks", "repeated"), [(100, []), (1, []), (100, [63, 63, 4096])]
)
def test_row_numbers_match_with_and_without_bitmaps(
    spark, monkeypatch, most_blocks, repeated
):
    monkeypatch.setattr(ordered, "_MOST_BROADCAST_BLOCKS", most_blocks)
    sparse_ordinals = Random(3).sample(range(-20_000, 0), 200)
    ordinals = [-(2**63), 2**63 - 1, *sparse_ordinals, *range(4200), *repeated]
    df = make_df(spark, zip(ordinals), "ordinal bigint").repartition(3)
    numbered_df = ordered.assign_row_numbers(df, "ordinal", "id", after=10)
    assert_rows_equal(numbered_df, zip(sorted(ordinals), range(11, 11 + len(ordinals))))


def test_duplicates_are_found_without_shuffling_every_line(spark, many_lines):
    def check_duplicates() -> None:
        duplicates = quality.duplicate_lines(spark, many_lines).collect()
        assert sorted(row.source_row for row in duplicates) == list(
            range(0, NUM_LINES, 100)
        )

    assert measure_shuffle_bytes_per_line(spark, check_duplicates) < 20


def test_duplicates_are_found_across_formatting_variants(near_copies):
    duplicates_df = audit.find_duplicate_lines(near_copies).select(
        "source_row", "copies", "raw_spellings"
    )
    assert_rows_equal(duplicates_df, [(1, 3, 2), (9, 2, 2)])


def test_quality_report_keeps_shuffle_volume_low(spark, many_lines):
    def check_report() -> None:
        report = quality.quality_report(spark, many_lines).first()
        assert (report.raw_rows, report.raw_exact_duplicate_rows) == (
            NUM_LINES,
            NUM_LINES // 100,
        )
        assert report.clean_rows == NUM_LINES - NUM_LINES // 100

    assert measure_shuffle_bytes_per_line(spark, check_report) < 35


def test_raw_metrics_include_duplicate_and_unique_rows(near_copies):
    counted_df = cleaning.materialize_distinct_lines(near_copies, counted=True)
    assert audit.quality_report(near_copies, counted_df).first()[:6] == (
        12,
        8,
        2,
        2,
        3,
        3,
    )


@pytest.mark.parametrize("job", [batch.export_star, batch.write_star])
def test_star_schema_build_keeps_shuffle_volume_low(spark, many_lines, tmp_path, job):
    raw_df = inputs.read_raw_lines(spark, many_lines)
    assert (
        measure_shuffle_bytes_per_line(spark, lambda: job(raw_df, str(tmp_path))) < 20
    )
