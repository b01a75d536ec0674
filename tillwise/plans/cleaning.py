"""Clean raw invoice lines: normalize, validate, deduplicate, classify and fill descriptions.

Raw lines have the eight source columns (case-insensitive names, string or typed values) and a
unique ``source_row`` that determines the first occurrence among duplicates.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.parsing import parse_amount, parse_clock_time, parse_whole
from tillwise.functions.text import (
    squeeze,
    standard_country,
    standard_invoice_no,
    standard_stock_code,
    strip,
)
from tillwise.operators.joins import (
    MAYBE_DUPLICATE_COLUMN,
    lookup_join,
    flag_possible_duplicates,
)
from tillwise.operators.layout import add_optimizer_barrier, quoted
from tillwise.operators.ranking import compute_group_mode
from tillwise.schemas import (
    AMOUNT,
    INGESTION_FIELDS,
    BIGINT,
    TIMESTAMP_NTZ,
    INT,
    LINE_FIELDS,
    RAW_FIELDS,
    REQUIRED_FIELDS,
    SOURCE_HEADERS,
    require_columns,
)
from tillwise.sources.folders import materialize

RAW_VALUES_COLUMN = "spelling"
"""Struct column in which ``normalize_with_raw_values`` preserves the raw source values."""

DuplicateSplit = tuple[DataFrame, DataFrame]
"""The unique and possibly duplicated raw rows returned by ``split_possible_duplicates``."""


def clean_lines(raw: DataFrame) -> DataFrame:
    """Return valid, deduplicated and classified lines with missing descriptions filled.

    The optimizer barrier lets all fill steps share one source scan and one shuffle.
    Materialize the result if it is read often.
    """
    lines = _keep_first_occurrences(raw)
    return classify_lines(
        fill_descriptions(add_optimizer_barrier(lines, lines.columns))
    )


def normalize(raw: DataFrame) -> DataFrame:
    """Standardize and cast the eight source fields, preserving all rows and other columns."""
    require_columns(raw.columns, SOURCE_HEADERS, "The source")
    passthrough_columns = [
        quoted(name) for name in raw.columns if name.lower() not in RAW_FIELDS
    ]
    fields = _get_normalization_exprs(raw.sparkSession.sparkContext)
    dtypes = {name.lower(): dtype for name, dtype in raw.dtypes}
    if dtypes["invoicedate"].startswith("timestamp"):
        fields = {
            **fields,
            "invoice_at": F.col("invoicedate").cast(TIMESTAMP_NTZ).alias("invoice_at"),
        }
    return add_optimizer_barrier(
        raw.select(*passthrough_columns, *fields.values()), LINE_FIELDS
    )


def normalize_with_raw_values(raw: DataFrame) -> DataFrame:
    """Apply ``normalize``, preserving the raw source values in a struct column."""
    require_columns(raw.columns, SOURCE_HEADERS, "The source")
    return normalize(raw.withColumn(RAW_VALUES_COLUMN, F.struct(*RAW_FIELDS)))


def has_required_fields() -> Column:
    """Check that all required fields of a normalized line are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def is_valid() -> Column:
    """Check that a normalized line has all required fields and its revenue does not overflow."""
    return has_required_fields() & ~rules.revenue_overflows()


def get_valid_lines(raw: DataFrame) -> DataFrame:
    """Return the valid normalized lines, including duplicates."""
    return normalize(raw).filter(is_valid())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add line revenue and the cancellation, return and revenue eligibility flags to valid lines."""
    return (
        lines.withColumn("is_cancelled", rules.has_cancellation_prefix())
        .withColumns(
            {
                "is_return": rules.is_return_line(),
                "revenue_eligible": rules.is_revenue_eligible(),
            }
        )
        .withColumn("line_revenue_gbp", rules.compute_line_revenue().try_cast(AMOUNT))
    )


def deduplicate_lines(
    raw: DataFrame, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate and classify valid lines, keeping the smallest ``source_row`` of each.

    Missing descriptions are not filled, since most reports do not need them.
    Lines are duplicates if their normalized fields and any extra source columns match.
    ``extra_aggregates`` are computed over each group of duplicates.
    """
    return classify_lines(_keep_first_occurrences(raw, extra_aggregates))


def materialize_distinct_lines(
    raw: DataFrame, counted: bool = False, split: DuplicateSplit | None = None
) -> DataFrame:
    """Materialize the equivalent of ``deduplicate_lines(raw)``, reusing ``split`` if provided.

    Only possible duplicates are shuffled. The other lines keep their source order.
    ``counted`` adds the occurrence count ``copies`` and ``MAYBE_DUPLICATE_COLUMN``, which is true
    whenever another line has the same invoice number and stock code.
    """
    unique_rows, possible_duplicates = split or split_possible_duplicates(raw)
    unique_lines = classify_lines(get_valid_lines(unique_rows))
    deduplicated = deduplicate_lines(
        possible_duplicates, [F.count("*").alias("copies")] if counted else []
    )
    if counted:
        unique_lines = unique_lines.withColumns(
            {"copies": F.lit(1), MAYBE_DUPLICATE_COLUMN: F.lit(False)}
        )
        deduplicated = deduplicated.withColumn(MAYBE_DUPLICATE_COLUMN, F.lit(True))
    lines = unique_lines.selectExpr(*map(quoted, deduplicated.columns)).union(
        deduplicated
    )
    return materialize(lines, compression="zstd")


def split_possible_duplicates(raw: DataFrame) -> DuplicateSplit:
    """Split raw rows into those guaranteed unique after normalization and possible duplicates.

    Duplicates share an invoice number and stock code, the cheapest fields to normalize.
    """
    require_columns(raw.columns, SOURCE_HEADERS, "The source")
    fields = _get_normalization_exprs(raw.sparkSession.sparkContext)
    flagged = flag_possible_duplicates(
        raw, [fields["invoice_no"], fields["stock_code"]]
    )
    maybe_duplicate = F.col(MAYBE_DUPLICATE_COLUMN)
    return flagged.filter(~maybe_duplicate).drop(
        MAYBE_DUPLICATE_COLUMN
    ), flagged.filter(maybe_duplicate).drop(MAYBE_DUPLICATE_COLUMN)


def fill_descriptions(lines: DataFrame, weight: str = "1") -> DataFrame:
    """Fill null descriptions with the most frequent description for the stock code.

    Only the few lines with a null description are joined. ``lines`` is read three times. For
    pre-aggregated input, ``weight`` names the column holding each row's line count.
    """
    description_modes = compute_group_mode(lines, ["stock_code"], "description", weight)
    missing_descriptions = lines.filter("description IS NULL").drop("description")
    filled = lookup_join(
        missing_descriptions, description_modes, ["stock_code"]
    ).withColumn(
        "description", F.coalesce("description", F.lit(rules.UNKNOWN_DESCRIPTION))
    )
    return lines.filter("description IS NOT NULL").unionByName(filled)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return rows with a missing or unparseable required field, keeping their raw values.

    ``missing_fields`` lists source nulls; ``unreadable_fields`` lists fields that failed to parse.
    """
    return _restore_raw_values(
        normalize_with_raw_values(raw).filter(~has_required_fields())
    )


def get_overflow_lines(raw: DataFrame) -> DataFrame:
    """Return rows whose revenue overflows the money type, keeping their raw values."""
    require_columns(raw.columns, SOURCE_HEADERS, "The source")
    # A cheap pre-filter on quantity and price almost always rules out any overflow.
    quantity, price = (F.col(name).cast("string") for name in ("quantity", "unitprice"))
    factors = F.concat(quantity, price)
    may_overflow = (F.length(factors) > rules.MONEY_INTEGER_DIGITS) | F.upper(
        factors
    ).contains("E")
    approx_revenue = F.abs(
        strip(quantity).try_cast("double") * strip(price).try_cast("double")
    )
    candidates = raw.filter(
        may_overflow & (approx_revenue >= 10 ** (rules.MONEY_INTEGER_DIGITS - 1))
    )
    if not candidates.count():
        candidates = raw.limit(0)
    overflow_lines = normalize_with_raw_values(candidates).filter(
        has_required_fields() & rules.revenue_overflows()
    )
    return _restore_raw_values(overflow_lines).drop(
        "missing_fields", "unreadable_fields"
    )


def _keep_first_occurrences(
    raw: DataFrame, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    valid_lines = get_valid_lines(raw)
    known_columns = (*LINE_FIELDS, *INGESTION_FIELDS)
    extra_columns = [
        quoted(name)
        for name in valid_lines.columns
        if name.lower() not in known_columns
    ]
    # Almost all lines are unique, so partial aggregation before the shuffle would waste memory.
    grouped = valid_lines.repartition(*LINE_FIELDS).groupBy(
        *LINE_FIELDS, *extra_columns
    )
    lines = grouped.agg(F.min("source_row").alias("source_row"), *extra_aggregates)
    other_columns = [quoted(name) for name in lines.columns if name != "source_row"]
    return lines.selectExpr("source_row", *other_columns)


def _restore_raw_values(rejected_lines: DataFrame) -> DataFrame:
    raw_field_names = dict(zip(LINE_FIELDS, RAW_FIELDS))

    def build_failed_fields_expr(raw_predicate: str) -> str:
        field_exprs = (
            f"IF({name} IS NULL AND {RAW_VALUES_COLUMN}.{raw_field_names[name]} {raw_predicate}, '{name}', NULL)"
            for name in REQUIRED_FIELDS
        )
        return f"concat_ws(',', {', '.join(field_exprs)})"

    return rejected_lines.selectExpr(
        *(
            quoted(name)
            for name in rejected_lines.columns
            if name not in (*LINE_FIELDS, RAW_VALUES_COLUMN)
        ),
        f"{RAW_VALUES_COLUMN}.*",
        f"{build_failed_fields_expr('IS NULL')} AS missing_fields",
        f"{build_failed_fields_expr('IS NOT NULL')} AS unreadable_fields",
    )


@lru_cache(maxsize=1)
def _get_normalization_exprs(context: SparkContext) -> dict[str, Column]:
    """Build the normalization expressions, cached per application as they take many JVM calls."""
    string_columns = {
        name: F.col(raw_name).cast("string")
        for name, raw_name in zip(LINE_FIELDS, RAW_FIELDS)
    }
    fields = {
        "invoice_no": standard_invoice_no(string_columns["invoice_no"]),
        "stock_code": standard_stock_code(string_columns["stock_code"]),
        "description": squeeze(string_columns["description"]),
        "quantity": parse_whole(string_columns["quantity"], INT),
        "invoice_at": parse_clock_time(string_columns["invoice_at"]),
        "unit_price_gbp": parse_amount(string_columns["unit_price_gbp"]),
        "customer_id": parse_whole(string_columns["customer_id"], BIGINT),
        "country": standard_country(string_columns["country"]),
    }
    return {name: field.alias(name) for name, field in fields.items()}
