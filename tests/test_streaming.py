"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    parse_datetime,
    make_fact_df,
    make_fact_line,
    make_raw_df,
    make_raw_line,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.stops import stopped_at
from tillwise.operators.periods import split_by_time
from tillwise.queries import streams
from tillwise.queries.expected_sql import build_expected_sql
from tillwise.schemas import FACT_TABLE
from tillwise.session import scoped_settings
from tillwise.sources.tables import read_table
from tillwise.streaming import fact_lines, raw_lines, replay
from tillwise.streaming.ledger import DeduplicatedLineStore

ORDER_INDEPENDENT_JOBS = {
    "stream_clean_lines": raw_lines.CleanLines,
    "stream_monthly_kpis": raw_lines.MonthlyKpis,
    "stream_quality_monitor": raw_lines.QualityMonitor,
    "stream_unknown_products": raw_lines.UnknownProducts,
    "stream_order_totals": fact_lines.OrderTotals,
    "stream_customer_measures": fact_lines.CustomerMeasures,
}
TIME_ORDERED_JOBS = {
    "stream_daily_country_revenue": raw_lines.DailyCountryRevenue,
    "stream_quick_cancellations": fact_lines.QuickCancellations,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def process_batches(job, inbox, *batches):
    """Append each batch to the inbox and run the job until all available input is processed."""
    for batch_df in batches:
        batch_df.write.parquet(str(inbox), mode="append")
        query = job.start(job.read_inbox(str(inbox)))
        query.awaitTermination()
    return query


@pytest.mark.parametrize(
    ("name", "job_type"), (ORDER_INDEPENDENT_JOBS | TIME_ORDERED_JOBS).items()
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, awkward_data, tmp_path, name, job_type
):
    reads_raw = issubclass(job_type, raw_lines.RawLineJob)
    source_df = read_table(
        spark, awkward_data, "invoice_lines" if reads_raw else FACT_TABLE
    )
    if name in ORDER_INDEPENDENT_JOBS:
        hash_bucket = F.pmod(F.hash(source_df.columns[0]), F.lit(3))
        first_df, second_df, last_df = (
            source_df.filter(hash_bucket == number) for number in range(3)
        )
    else:
        first_df, second_df, last_df = (
            df for df, _ in split_by_time(source_df, job_type.arrival_column, 3)
        )
    make_job = partial(job_type, spark, str(tmp_path / "job"))
    if job_type is raw_lines.UnknownProducts:
        make_job = partial(make_job, read_table(spark, awkward_data, "dim_product"))
    original_write_batch = job_type.write_batch

    def stop_after_write(job, batch_df, batch_no):
        original_write_batch(job, batch_df, batch_no)
        return True

    process_batches(make_job(), tmp_path / "inbox", first_df)
    with stopped_at(job_type, "write_batch", stop_after_write):
        process_batches(make_job(), tmp_path / "inbox", second_df)
    process_batches(make_job(), tmp_path / "inbox", last_df)
    assert_matches_sql(make_job().result(), build_expected_sql(name), awkward_data)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS | TIME_ORDERED_JOBS)
def test_interrupted_backfill_resumes_on_rerun(spark, awkward_data, tmp_path, name):
    backfill = partial(getattr(streams, name), spark, awkward_data, str(tmp_path))

    def stop_while_publishing_second_period(period, path):
        if "period-1" in path:
            no_success_marker = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
            }
            period.rows.limit(9).write.options(**no_success_marker).parquet(path)
        return "period-1" in path

    with stopped_at(replay, "_publish", stop_while_publishing_second_period):
        backfill()
    with stopped_at(replay, "_catch_up", lambda *_: True):
        backfill()
    assert_matches_sql(backfill(), build_expected_sql(name), awkward_data)


def test_completed_backfill_is_idempotent_and_rejects_different_input(spark, tmp_path):
    job = fact_lines.OrderTotals(spark, str(tmp_path))
    fact_df = make_fact_df(spark, make_fact_line())
    for _ in range(2):
        assert_rows_equal(replay.replay(job, fact_df).select("line_count"), [(1,)])
    with pytest.raises(ValueError, match="another table"):
        replay.replay(job, fact_df.union(fact_df))


@pytest.mark.parametrize(("capacity", "compared"), [(10, 1), (0, 500)])
def test_late_line_deduplication_prunes_same_day_candidates(
    spark, tmp_path, monkeypatch, capacity, compared
):
    monkeypatch.setattr("tillwise.streaming.ledger.FILTER_CAPACITY", capacity)
    store = DeduplicatedLineStore(spark, str(tmp_path))
    same_day_lines = [make_raw_line(invoiceno=str(number)) for number in range(500)]
    stored_df = store.add(
        make_raw_df(spark, *same_day_lines, make_raw_line(invoicedate="2024-05-07")), 0
    )
    assert (
        store.possible_copies(stored_df.filter("invoice_no = '7'"), 1).count()
        == compared
    )
    added_df = store.add(
        make_raw_df(spark, same_day_lines[7], make_raw_line(invoiceno="late")), 1
    )
    assert_rows_equal(added_df.select("invoice_no"), [("LATE",)])


def test_lines_behind_watermark_are_recorded_as_late(spark, tmp_path):
    def make_batch(*days):
        lines = (
            make_fact_line(when=f"2023-05-{day:02d}", sale_line_id=day) for day in days
        )
        return make_fact_df(spark, *lines)

    job = fact_lines.QuickCancellations(
        spark, str(tmp_path / "job"), max_delay="3 days"
    )
    process_batches(
        job,
        tmp_path / "inbox",
        make_batch(1, 20),
        make_batch(21),
        make_batch(2, 19, 22),
    )
    assert_rows_equal(job.late_lines().select("sale_line_id"), [(2,)])


def test_rejected_rows_are_quarantined(spark, tmp_path):
    job = raw_lines.CleanLines(spark, str(tmp_path / "job"))
    invalid_lines = make_raw_line(invoicedate="pending"), make_raw_line(
        unitprice="9e13", quantity="2"
    )
    process_batches(
        job,
        tmp_path / "inbox",
        make_raw_df(spark, make_raw_line()),
        make_raw_df(spark, *invalid_lines),
    )
    assert job.result().count() == 1
    rejected_df = job.quarantine.read().select("invoicedate", "unreadable_fields")
    assert_rows_equal(
        rejected_df, [("pending", "invoice_at"), ("2024-05-06 09:30:00", None)]
    )


def test_late_sales_table_excludes_duplicates_of_earlier_lines(spark, tmp_path):
    job = raw_lines.DailyCountryRevenue(spark, str(tmp_path / "job"))
    at_cutoff = parse_datetime("2024-05-08 09:30:00")
    after_cutoff = parse_datetime("2024-05-08 09:30:01")
    process_batches(
        job,
        tmp_path / "inbox",
        make_raw_df(spark, make_raw_line(received_at=at_cutoff)),
        make_raw_df(
            spark,
            *(
                make_raw_line(quantity=units, received_at=after_cutoff)
                for units in "12"
            ),
        ),
    )
    assert_rows_equal(job.result().drop("sale_date", "country"), [(1, 10, 1, 20)])
    assert_rows_equal(job.late_sales.read().select("quantity"), [(2,)])


def test_cancellations_match_across_batches_and_expired_state_is_evicted(
    spark, tmp_path
):
    def make_batch(line_id, invoice_no, invoice_at):
        return make_fact_df(
            spark, make_fact_line(invoice_no, when=invoice_at, sale_line_id=line_id)
        )

    job = fact_lines.QuickCancellations(spark, str(tmp_path / "job"))
    last_query = process_batches(
        job,
        tmp_path / "inbox",
        make_batch(1, "1", "2023-05-06 10:00:00"),
        make_batch(2, "C2", "2023-05-06 11:00:00").union(
            make_batch(3, "C3", "2023-05-06 11:00:00.001")
        ),
        make_batch(4, "4", "2023-06-01").union(make_batch(5, "C5", "2023-06-02")),
        make_batch(6, "6", "2023-07-01"),
    )
    pairs_df = job.result().select(
        "purchase_line_id", "cancel_line_id", "seconds_between"
    )
    assert_rows_equal(pairs_df, [(1, 2, 3600)])
    assert last_query.lastProgress.stateOperators[0].numRowsRemoved >= 3


def test_watermark_keeps_lines_with_placeholder_date(spark, tmp_path):
    job = fact_lines.QuickCancellations(spark, str(tmp_path / "job"))
    lines = (
        make_fact_line(invoice_no, when="1900-01-01") for invoice_no in ("1", "C1")
    )
    process_batches(job, tmp_path / "inbox", make_fact_df(spark, *lines))
    assert job.result().count() == 1


def test_running_job_processes_size_limited_batches_across_snapshots(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    for invoice_no in "12123":
        make_fact_df(spark, make_fact_line(invoice_no)).write.parquet(
            inbox, mode="append"
        )
    job = fact_lines.OrderTotals(spark, str(tmp_path / "job"))
    job.orders.snapshot_every = 3
    query = job.start(
        job.read_inbox(inbox, max_bytes_per_batch=1), every="10 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.orders.parts.part_numbers() == [0, 1, 2, 3, 4]
    assert_rows_equal(
        job.result().select("invoice_no", "line_count"), [("1", 2), ("2", 2), ("3", 1)]
    )
