"""Vectorized CRC-32C checksums. Python's standard library provides only the older CRC-32."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

# The bit-reversed Castagnoli polynomial, and the constant used to mask stored checksums.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message.

    A zero-initialized CRC is linear and ignores leading zeros, so adjacent words can be combined by
    pairwise tree reduction. The number of steps is logarithmic in the longest message's length.
    """
    prefix = _initial_state_prefix()
    padded = [bytes(-len(message) % 4) + prefix + message for message in messages]
    words = np.frombuffer(b"".join(padded), "<u4")
    word_counts = np.array([len(message) // 4 for message in padded], np.int64)
    table = word_shift_table = _build_word_shift_table()
    while len(words) > len(word_counts):
        words = np.insert(
            words, lengths_to_offsets(word_counts)[:-1][word_counts % 2 == 1], 0
        )
        words = _apply_shift_table(table, words[::2]) ^ words[1::2]
        word_counts = (word_counts + 1) // 2
        table = _apply_shift_table(table, table)
    return ~_apply_shift_table(word_shift_table, words)


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Return checksums masked for storage, so they stay reliable for data with embedded CRCs."""
    checksums = crc32c(messages)
    return ((checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)).tolist()


def _initial_state_prefix() -> bytes:
    """Return the four-byte prefix that sets a zeroed register to the all-ones initial state."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return register.to_bytes(4, "little")


def _build_word_shift_table() -> np.ndarray:
    """Build the per-byte lookup table that advances the CRC register by 32 zero bits."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        table = table >> 1 ^ (table & 1) * np.uint32(POLYNOMIAL)
    return table


def _apply_shift_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    result = np.zeros_like(registers)
    for byte_index in range(4):
        result ^= table[byte_index].take(registers >> 8 * byte_index & 255)
    return result
