"""Locality-sensitive hashing for edit distance, using the CGK random-walk embedding.

At each step the walk emits the symbol at its pointer, and a random bit derived from the step and
symbol decides whether the pointer advances. Walks over similar sequences diverge at an edit and
quickly realign, so a small edit distance maps to a small Hamming distance between embeddings
(Chakraborty, Goldenberg and Koucky, 2016). Each hash combines a few sampled embedding coordinates.
"""

from dataclasses import dataclass

import numpy as np

PADDING = 0
"""End-of-sequence padding symbol. The pointer never advances past it."""

_SAMPLED_COORDINATES = 3
_TRIALS = 400
_WALKS_PER_ATTEMPT = 64


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings for fixed-length sequences, each with its sampled coordinates."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        """Sample ``num_walks`` walks with enough steps, on average, to consume ``length`` symbols."""
        num_steps = 2 * length
        multipliers, weights = (
            rng.integers(2**32, size=(2, num_steps, num_walks), dtype=np.uint32) | 1
        )
        sample_mask = (
            rng.random((num_steps, num_walks)).argsort(axis=0) < _SAMPLED_COORDINATES
        )
        return cls(multipliers, weights * sample_mask)

    @classmethod
    def for_recall(
        cls, sequences: np.ndarray, num_edits: int, recall: float
    ) -> "Walks":
        """Sample walks until they reach ``recall`` on copies with ``num_edits`` random edits."""
        length = sequences.shape[1]
        rng = np.random.default_rng(length)
        sampled_indices = rng.integers(len(sequences), size=_TRIALS)
        unique_indices, inverse = np.unique(sampled_indices, return_inverse=True)
        originals = sequences[unique_indices]
        edited = np.array(
            [_apply_random_edits(row, num_edits, rng) for row in originals[inverse]],
            np.uint32,
        )
        walk_batches = []
        while not walk_batches or len(edited) > (1 - recall) * _TRIALS:
            walks = cls.draw(length, _WALKS_PER_ATTEMPT, rng)
            unmatched = ~(walks.hashes(edited) == walks.hashes(originals)[inverse]).any(
                axis=1
            )
            edited, inverse = edited[unmatched], inverse[unmatched]
            walk_batches.append((walks.coins, walks.samples))
        return cls(*map(np.hstack, zip(*walk_batches)))

    def hashes(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one hash per sequence and walk. Symbols must be well-mixed uint32 values."""
        padded = np.pad(sequences, ((0, 0), (0, 1)), constant_values=PADDING)
        num_walks = self.coins.shape[1]
        pointers = np.repeat(
            np.arange(len(padded))[:, None] * padded.shape[1], num_walks, axis=1
        )
        hash_values = np.zeros(pointers.shape, np.uint32)
        for multipliers, weights in zip(self.coins, self.samples):
            symbols = padded.take(pointers)
            hash_values += symbols * weights
            pointers += (symbols * multipliers) >> 31
        return hash_values + (np.arange(num_walks) << 32)


def find_closest_substring(
    pattern: np.ndarray, sequence: np.ndarray
) -> tuple[int, int]:
    """Return the exact edit distance and end offset of the substring closest to ``pattern``."""
    positions = np.arange(len(sequence) + 1)
    costs = np.zeros_like(positions)
    for symbol in pattern:
        costs[1:] = np.minimum(costs[:-1] + (sequence != symbol), costs[1:] + 1)
        costs[0] += 1
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min()), int(costs.argmin())


def _apply_random_edits(
    sequence: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of ``sequence`` with random substitutions, insertions and deletions.

    The result is padded or truncated to the original length.
    """
    edited = sequence.tolist()
    for edit_type, raw_position, symbol in rng.integers(
        1, 2**32, size=(num_edits, 3)
    ).tolist():
        position = raw_position % len(edited)
        num_deleted, inserted = ((1, [symbol]), (0, [symbol]), (1, []))[edit_type % 3]
        edited[position : position + num_deleted] = inserted
    return (edited + [PADDING] * num_edits)[: len(sequence)]
