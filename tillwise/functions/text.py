"""Text normalization for identifiers, descriptions and country names.

Nearly all real values are already normalized, so a cheap fast-path check passes them through
and only the rest are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names that stay in upper case.
COUNTRY_ACRONYMS = ("EIRE", "USA", "UAE")

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*+\z"
_PLAIN_IDENTIFIER_PATTERN = r"\A[0-9A-Z]++\z"
_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"

# ``initcap`` only treats spaces as word boundaries. The output of ``squeeze`` contains no tabs,
# so a tab plus a space can safely mark the other boundaries and be removed afterwards.
_WORD_BOUNDARY_MARKER = "\t "
_UNSPACED_WORD_START_PATTERN = r"(?<=[^\p{L} ])(?=\p{L})"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def squeeze(text: Column) -> Column:
    """Trim ``text`` and collapse each run of internal whitespace to a single space."""
    is_single_spaced_ascii = text.rlike(_PRINTABLE_ASCII_PATTERN) & ~text.contains("  ")
    return F.trim(
        F.when(is_single_spaced_ascii, text).otherwise(
            F.regexp_replace(text, f"{_WHITESPACE_PATTERN}++", " ")
        )
    )


def title_case(text: Column) -> Column:
    """Normalize whitespace and apply title case, treating any non-letter as a word boundary."""
    marked = F.regexp_replace(
        squeeze(text), _UNSPACED_WORD_START_PATTERN, _WORD_BOUNDARY_MARKER
    )
    return F.replace(F.initcap(marked), F.lit(_WORD_BOUNDARY_MARKER))


def standard_invoice_no(text: Column) -> Column:
    """Trim and uppercase an invoice number."""
    return F.when(text.rlike(_PLAIN_IDENTIFIER_PATTERN), text).otherwise(
        F.upper(strip(text))
    )


def standard_stock_code(text: Column) -> Column:
    """Trim and uppercase a stock code, or return null if it is blank.

    Also removes the ``.0`` suffix that spreadsheets add to numeric codes.
    """
    code = F.upper(strip(text))
    return F.when(text.rlike(_PLAIN_IDENTIFIER_PATTERN), text).when(
        code != "", F.regexp_replace(code, r"\A([0-9]++)\.0\z", "$1")
    )


def standard_country(
    text: Column, acronyms: Sequence[str] = COUNTRY_ACRONYMS
) -> Column:
    """Normalize a country name to title case, or to upper case if it is in ``acronyms``."""
    title_cased = title_case(text)
    title_cased_acronyms = [acronym.title() for acronym in acronyms]
    return (
        F.when(text.rlike(_TITLE_CASE_PATTERN) & ~text.isin(title_cased_acronyms), text)
        .when(title_cased.isin(title_cased_acronyms), F.upper(title_cased))
        .otherwise(title_cased)
    )
