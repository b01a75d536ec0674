"""Batch tokenization from a tokenizer file, with a cache to avoid re-encoding common words."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    get_utf8_bytes,
    get_offsets,
    concat_ranges,
    lengths_to_offsets,
)

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_SEQUENCE = 1024


class Encoder:
    """A caching encoder whose ids exactly match tokenizing full texts without special tokens.

    A byte-level BPE never merges across certain boundaries, such as before a word's leading
    space. Texts are split at those boundaries, and each distinct piece is encoded once. Other
    tokenizer types fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._can_cut = _is_plain_byte_level(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids of each text."""
        fallback_mask = np.full(len(texts), not self._can_cut)
        for token in self._added_tokens:
            fallback_mask |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        piecewise_ids = iter(self._encode_by_pieces(texts.filter(~fallback_mask)))
        fallback_ids = iter(
            self._ids(texts.filter(fallback_mask).to_pylist(), are_pieces=False)
        )
        return [
            next(fallback_ids if use_fallback else piecewise_ids)
            for use_fallback in fallback_mask
        ]

    def _encode_by_pieces(self, texts: pa.StringArray) -> list[np.ndarray]:
        content = get_utf8_bytes(texts)
        offsets = get_offsets(texts)
        split_points = _find_safe_split_points(content, offsets)
        buffers = pa.py_buffer(split_points.astype(np.int32)), pa.py_buffer(content)
        pieces = pa.StringArray.from_buffers(
            len(split_points) - 1, *buffers
        ).dictionary_encode()
        encoded = self._packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        indices = pieces.indices.to_numpy()
        positions = concat_ranges(
            lengths_to_offsets(lengths)[indices], lengths[indices]
        )
        ids = np.frombuffer(b"".join(encoded), np.uint32)[positions]
        return np.split(
            ids,
            lengths_to_offsets(lengths[indices])[
                np.searchsorted(split_points, offsets[1:-1])
            ],
        )

    def _packed_ids(self, pieces: list[str]) -> list[bytes]:
        packed = list(map(self._remembered.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for batch_start in range(0, len(cache_misses), _PIECES_PER_SEQUENCE):
            indices = cache_misses[batch_start : batch_start + _PIECES_PER_SEQUENCE]
            sequence = [pieces[index] for index in indices]
            (ids,) = self._ids([sequence], are_pieces=True)
            piece_offsets = get_offsets(pa.array(sequence, pa.string()))
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), piece_offsets
            )
            bounds = (ids.itemsize * token_offsets).tolist()
            content = ids.tobytes()
            has_capacity = len(self._remembered) < _MAX_CACHED_PIECES
            for index, piece, start, stop in zip(indices, sequence, bounds, bounds[1:]):
                packed[index] = content[start:stop]
                if has_capacity and len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                    self._remembered[piece] = packed[index]
        return packed

    def _ids(self, inputs: list, are_pieces: bool) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=are_pieces, add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so that tasks in the same process share its cache."""
    return Encoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a BPE with the standard byte-level regex and one byte per token character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


def _find_safe_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where the byte-level regex splits in any context.

    It always splits before a space adjacent to a visible ASCII character, and between an ASCII
    letter and a following ASCII non-letter.
    """
    is_visible = (content > 32) & (content < 127)
    is_letter = (content | 32) - np.uint8(ord("a")) < 26
    is_space = content == ord(" ")
    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[:-1] & ~is_letter[
        1:
    ] & (content[1:] < 128)
    split_mask[:-2] |= is_space[:-1] & is_visible[1:]
    # The next text's first character must not cause a split at this text's trailing space.
    split_mask[np.maximum(offsets - 1, 0)] = False
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
