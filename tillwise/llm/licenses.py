"""Detect licenses with an exact set-similarity join between text blocks and notice templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Blocks are twice as long as the longest template and overlap by half, so a notice always
fits within one block, regardless of its offset or line wrapping.

Words are ordered by corpus frequency, rarest first. A candidate pair must share a word in the
prefixes of both sets (prefix filter), have enough words (length filter), and have enough words
remaining after the shared one (positional filter). The remaining candidates are verified by
computing their exact overlap. Only built-in Spark functions are used.
"""

import math
import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import extract_lowercase_words
from tillwise.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tillwise.sources.folders import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNKNOWN_WORD_ID = 0


class LicenseScanner:
    """Scans documents for licenses, using token IDs that are materialized once.

    ``phrases`` and ``templates`` map license text to labels. Words are ASCII-lowercased runs of
    ASCII letters, digits and non-ASCII characters. Word positions are zero-based.
    """

    def __init__(
        self,
        docs: DataFrame,
        phrases: Mapping[str, str] = LICENSE_PHRASES,
        templates: Mapping[str, str] = LICENSE_TEMPLATES,
        containment: float = 0.85,
    ):
        words_by_text = {
            text: re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))
            for text in (*phrases, *templates)
        }
        if not (
            phrases
            and templates
            and all(words_by_text.values())
            and 0 < containment <= 1
        ):
            raise ValueError(
                "Need phrases and templates with words, and a containment in (0, 1]"
            )
        vocabulary = sorted(set().union(*words_by_text.values()))
        word_to_id = {word: token_id for token_id, word in enumerate(vocabulary, 1)}
        self._phrases, self._templates = (
            [
                ([word_to_id[word] for word in words_by_text[text]], label)
                for text, label in labels_by_text.items()
            ]
            for labels_by_text in (phrases, templates)
        )
        self._containment = containment
        self._token_count = len(vocabulary)

        def encode_word(word: Column) -> Column:
            token_id = F.array_position(F.lit(vocabulary), word).cast("int")
            return F.when(word.isin(vocabulary), token_id).otherwise(_UNKNOWN_WORD_ID)

        tokens = F.transform(extract_lowercase_words(WORD_PATTERN), encode_word).alias(
            "tokens"
        )
        self._docs = materialize(
            docs.select("doc_id", tokens).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

    def matching_blocks(self) -> DataFrame:
        """Return ``doc_id``, ``first_word``, ``label`` and ``containment`` for each block match."""
        return self._matches().drop("row")

    def report(self) -> DataFrame:
        """Return one row per input row, including null and duplicate IDs. Null text has no words.

        ``n_base`` counts exact phrase matches, ``first_word`` and ``last_word`` are the positions
        of the first and last of them (or null), and ``base_labels`` lists their labels. ``labels``
        also includes the labels of matching templates. ``score`` is 1 if a phrase matches,
        otherwise the highest containment of any match, or 0. Empty label lists are empty strings.
        """
        template_matches = (
            self._matches()
            .groupBy("row")
            .agg(
                F.collect_set("label").alias("labels"),
                F.max("containment").alias("best"),
            )
        )
        phrase_matches = F.concat(
            *(_find_phrase_positions(phrase, label) for phrase, label in self._phrases)
        )
        docs = self._docs.withColumns(
            {"n_words": F.size("tokens").cast("long"), "places": phrase_matches}
        )
        labels = F.concat("places.label", F.coalesce("labels", F.array()))
        return docs.join(template_matches, "row", "left").select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.word").cast("long").alias("first_word"),
            F.array_max("places.word").cast("long").alias("last_word"),
            _format_labels(F.col("places.label")).alias("base_labels"),
            _format_labels(labels).alias("labels"),
            F.coalesce(F.when(F.size("places") > 0, 1.0), "best", F.lit(0.0)).alias(
                "score"
            ),
        )

    def _matches(self) -> DataFrame:
        ranks = self._ranks()
        rank_sets = [
            sorted({ranks[token] for token in tokens}) for tokens, _ in self._templates
        ]
        min_overlaps = [
            math.ceil(self._containment * len(rank_set) - 1e-9)
            for rank_set in rank_sets
        ]
        template_rows = [
            F.struct(*map(F.lit, (label, rank_set, min_overlap)))
            for (_, label), rank_set, min_overlap in zip(
                self._templates, rank_sets, min_overlaps
            )
        ]
        templates = (
            self._docs.sparkSession.tvf.inline(F.array(*template_rows))
            .toDF("label", "wanted", "need")
            .withColumn("rank", F.explode(_get_filter_prefix("wanted", F.col("need"))))
        )
        blocks = (
            self._blocks(ranks)
            .filter(F.size("held") >= min(min_overlaps))
            .select(
                "*",
                F.posexplode(
                    _get_filter_prefix("held", F.lit(min(min_overlaps)))
                ).alias("place", "rank"),
            )
        )
        length_filter = F.size("held") >= F.col("need")
        positional_filter = F.size("held") - F.col("place") >= F.col("need")
        # A pair can join on several words; deduplicate by keeping only the rarest shared word.
        return (
            blocks.join(F.broadcast(templates), "rank")
            .filter(length_filter & positional_filter)
            .withColumn("shared", F.array_intersect("wanted", "held"))
            .filter(
                (F.size("shared") >= F.col("need"))
                & (F.array_min("shared") == F.col("rank"))
            )
            .withColumn("containment", F.size("shared") / F.size("wanted"))
            .select("row", "doc_id", "first_word", "label", "containment")
        )

    def _ranks(self) -> list[int]:
        """Return each token's frequency rank, rarest first, breaking ties lexicographically."""
        occurrences = self._docs.select(
            F.explode(F.array_remove("tokens", _UNKNOWN_WORD_ID)).alias("token")
        )
        counts = dict(occurrences.groupBy("token").count().collect())
        tokens = range(self._token_count + 1)
        by_frequency = sorted(tokens, key=lambda token: counts.get(token, 0))
        return sorted(tokens, key=by_frequency.__getitem__)

    def _blocks(self, ranks: list[int]) -> DataFrame:
        """Return each block's ``first_word`` and its sorted, distinct token ranks as ``held``."""
        stride = max(len(tokens) for tokens, _ in self._templates)
        tokens = F.col("tokens")
        last_index = F.size("tokens") - 1

        def build_block(start: Column) -> Column:
            positions = F.sequence(start, F.least(start + (2 * stride - 1), last_index))
            known_positions = F.filter(
                positions, lambda pos: tokens[pos] != _UNKNOWN_WORD_ID
            )
            token_ranks = F.transform(
                known_positions, lambda pos: F.lit(ranks)[tokens[pos]]
            )
            rank_set = F.sort_array(F.array_distinct(token_ranks))
            return F.struct(
                start.cast("long").alias("first_word"), rank_set.alias("held")
            )

        blocks = F.transform(
            F.sequence(F.lit(0), last_index, F.lit(stride)), build_block
        )
        return self._docs.filter(last_index >= 0).select(
            "row", "doc_id", F.inline(blocks)
        )


def _find_phrase_positions(phrase: list[int], label: str) -> Column:
    """Return the start position (``word``) and ``label`` of each phrase match in ``tokens``."""
    tokens = F.col("tokens")

    def matches_at(start: Column) -> Column:
        window = F.array(
            *(F.get(tokens, start + offset) for offset in range(len(phrase)))
        )
        return (tokens[start] == phrase[0]) & (window == F.lit(phrase))

    starts = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), matches_at)
    positions = F.when(F.array_contains(tokens, phrase[0]), starts).otherwise(F.array())
    return F.transform(
        positions, lambda pos: F.struct(pos.alias("word"), F.lit(label).alias("label"))
    )


def _get_filter_prefix(set_column: str, min_overlap: Column) -> Column:
    """Return the prefix of a sorted set that any overlap of ``min_overlap`` words intersects."""
    return F.slice(set_column, 1, F.size(set_column) - min_overlap + 1)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
