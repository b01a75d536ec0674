"""Strict RFC 4180 field splitting that detects malformed quoting in CSV records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"|[^",]*+'


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    # Anchor each match (a field and its comma) to the end of the previous match.
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        F.array_join(raw_fields, ",") == record, F.transform(raw_fields, _unquote)
    )


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line has an odd number of quotes and so cannot be a complete record."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def may_start_multiline_record(line: Column) -> Column:
    """Check whether a line ends in an unclosed quoted field after zero or more complete fields."""
    return line.rlike(rf'\A(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}\z')


def may_end_multiline_record(line: Column) -> Column:
    """Check whether a line closes a quoted field and then has zero or more complete fields."""
    return line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,(?:{_FIELD_PATTERN}))*+\r?\z')


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
