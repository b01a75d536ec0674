"""Vectorized CRC-32C checksums for batches of byte strings.

A CRC is linear, so a block's remainder is the XOR of one table lookup per byte. Replacing each
block with its four-byte remainder shrinks the string by a factor of 16. This reduction is repeated
until a single remainder is left.
"""

import itertools
from collections.abc import Sequence
from functools import cache

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets

# The bit-reversed Castagnoli polynomial, and the offset added when masking a checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_OFFSET = np.uint32(0xA282EAD8)
_WORD_BYTES = 4
_BLOCK_BYTES = 64


def crc32c(payloads: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each byte string."""
    padded = [payload + bytes(_WORD_BYTES) for payload in payloads]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    buffer = np.frombuffer(bytearray().join(padded), np.uint8)
    buffer[lengths_to_offsets(lengths)[:-1, None] + np.arange(_WORD_BYTES)] ^= 0xFF
    for level in itertools.count():
        # Left-pad to a multiple of the block size; leading zeros don't change the remainder.
        padding = -lengths % _BLOCK_BYTES
        blocks = np.insert(buffer, lengths_to_offsets(lengths)[:-1].repeat(padding), 0)
        remainders = _xor_table_lookups(blocks, _tables(level)[_WORD_BYTES:])
        if len(remainders) == len(payloads):
            return ~remainders
        buffer = remainders.view(np.uint8)
        lengths = (lengths + padding) // _BLOCK_BYTES * _WORD_BYTES


def masked_crc32c(payloads: Sequence[bytes]) -> list[bytes]:
    """Compute masked (rotated and offset) checksums, which stay reliable on data containing CRCs."""
    checksums = crc32c(payloads)
    masked = (checksums >> 15 | checksums << 17) + _MASK_OFFSET
    return [checksum.to_bytes(_WORD_BYTES, "little") for checksum in masked.tolist()]


def _xor_table_lookups(blocks: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """XOR the per-byte table lookups within each block of ``len(tables)`` bytes."""
    columns = blocks.view(np.uint8).reshape(-1, len(tables)).T
    remainders = np.zeros(columns.shape[1], "<u4")
    for table, column in zip(tables, columns):
        remainders ^= table.take(column)
    return remainders


@cache
def _tables(level: int) -> np.ndarray:
    """Build lookup tables mapping each byte value to its contribution to a block's remainder.

    There is one table per byte position, starting at the word that precedes the block.
    """
    last_word = (np.arange(256) << 8 * np.arange(_WORD_BYTES)[:, None]).astype("<u4")
    if level:
        shift_tables = _tables(level - 1)[:_WORD_BYTES]
    else:
        shift_tables = last_word
        for _ in range(8 * _WORD_BYTES):
            shift_tables = shift_tables >> 1 ^ (shift_tables & 1) * _POLYNOMIAL
    word_tables = [last_word]
    for _ in range(_BLOCK_BYTES // _WORD_BYTES):
        word_tables.append(
            _xor_table_lookups(word_tables[-1], shift_tables).reshape(last_word.shape)
        )
    return np.concatenate(word_tables[::-1])
