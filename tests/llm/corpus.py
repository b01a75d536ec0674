"""Small test corpora. All text is synthetic, including the junk text and the notices."""

import re
import string
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key _copy _copy_ node row size slot shard score rate copies count name rank turn "
    "features label matches tokens spans document earlier a.b"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(count: int, seed: Hashable, vocab_size: int = 5000) -> list[str]:
    rng = Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(num_words: int, seed: Hashable) -> str:
    """Generate ``num_words`` random words, grouped into seven-word sentences."""
    tokens = words(num_words, seed)
    return " ".join(
        f"{' '.join(tokens[i : i + 7]).capitalize()}." for i in range(0, num_words, 7)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, empty and very long texts, duplicates and unusual characters."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "One", "b"),
        (5, "two  WORDS ", "b"),
        (6, generate_text(60_000, "long"), "\N{GRINNING FACE}"),
        *[(7, generate_text(50, "repeated"), "a")] * 3,
        (7, generate_text(50, "same id"), "\N{REPLACEMENT CHARACTER}"),
        (None, generate_text(50, "no id"), None),
        (None, generate_text(50, "repeated"), "b"),
        (None, None, None),
        (
            -8,
            "\xc9T\xc9 \xe9t\xe9\xa0a\N{KELVIN SIGN} \x00 \x1c\N{GRINNING FACE} 中文。",
            "",
        ),
        (2**63 - 1, "x" * 5000, "B"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3, "text")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def extract_lowercase_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def get_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each node's connected component. ``edges`` index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
