"""Tests for CRC-32C against published test vectors and a bitwise reference implementation."""

from random import Random

from tillwise.llm.checksums import crc32c, masked_crc32c


def bit_by_bit(content):
    crc = 0xFFFFFFFF
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_rfc_3720_vectors():
    examples = [bytes(32), b"\xff" * 32, bytes(range(32)), bytes(reversed(range(32)))]
    assert crc32c(examples).tolist() == [0x8A9136AA, 0x62A8AB43, 0x46DD794E, 0x113FDB5C]


def test_crc32c_handles_mixed_length_batches():
    lengths = [*range(140), *range(1016, 1030), 16_380, 16_381, 300_000, 0]
    payloads = [Random(length).randbytes(length) for length in lengths]
    assert crc32c(payloads).tolist() == list(map(bit_by_bit, payloads))
    assert crc32c([]).tolist() == []


def test_masked_crc32c_is_rotated_offset_and_little_endian():
    rotated = int(f"{0xE3069283:032b}"[-15:] + f"{0xE3069283:032b}"[:-15], 2)
    expected = ((rotated + 0xA282EAD8) % 2**32).to_bytes(4, "little")
    assert masked_crc32c([b"", b"123456789"]) == [b"\xd8\xea\x82\xa2", expected]
