"""Classify document quality with lookup tables over text features, trained on labeled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.additive_model import AdditiveModel
from tillwise.llm.columns import sanitize_text
from tillwise.llm.quality_features import FEATURE_NAMES, extract_text_features
from tillwise.llm.runtime import map_column
from tillwise.llm.saving import load_arrays, save_arrays


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents with an additive model. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> "QualityClassifier":
        """Train on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Up to ``max_examples`` documents are sampled by ID hash, and their features are computed on
        the executors. Other label values and null IDs are ignored, and multiple labels for one ID
        are averaged. With no training examples, every text scores 0.5.
        """
        sample_hash = F.xxhash64("doc_id")
        sampled_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(sample_hash)
            .limit(max_examples)
        )
        features = map_column(
            sanitize_text(), _extract_feature_lists, "array<double>"
        ).alias("features")
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select("doc_id", "label", features)
            .distinct()
            .orderBy(sample_hash, "features")
            .limit(max_examples)
            .toArrow()
        )
        flat_features = examples["features"].combine_chunks().flatten().to_numpy()
        feature_matrix = flat_features.reshape(-1, len(FEATURE_NAMES))
        return cls(AdditiveModel.fit(feature_matrix, examples["label"].to_numpy()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier from ``path``."""
        return cls(AdditiveModel.from_arrays(load_arrays(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory so later corpora can be scored consistently."""
        save_arrays(spark, path, self.model.arrays())

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as empty text."""

        def predict_probabilities(texts: pa.StringArray) -> pa.Array:
            return pa.array(self.model.probabilities(extract_text_features(texts)))

        return map_column(sanitize_text(), predict_probabilities, "double")

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``."""
        return docs.filter(self.score() >= threshold)

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contributions of each feature or feature pair."""
        return {
            tuple(FEATURE_NAMES[feature] for feature in term): table
            for term, table in self.model.tables.items()
        }


def _extract_feature_lists(texts: pa.StringArray) -> pa.ListArray:
    offsets = np.arange(len(texts) + 1) * len(FEATURE_NAMES)
    return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())
