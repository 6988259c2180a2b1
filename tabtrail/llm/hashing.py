"""Vectorized word hashing and hash table lookups."""

import unicodedata
import zlib

import numpy as np

# 64-bit golden ratio constant for Fibonacci hashing. It mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Base of the polynomial hash. It is odd, so its powers are invertible modulo 2**32.
_HASH_BASE = 0x85EBCA6B


def encode_letters(text: str) -> np.ndarray:
    """Map letters, digits and marks to case-insensitive codes, and all other characters to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    codes = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    codes[code_points] = 1
    unique_code_points = np.flatnonzero(codes)
    codes[unique_code_points] = [
        _letter_code(chr(code_point)) for code_point in unique_code_points
    ]
    return codes[code_points]


def hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 32-bit polynomial hash of each ``codes[start:end]``."""
    powers = np.cumprod(
        np.broadcast_to(np.uint32(_HASH_BASE), len(codes)), dtype=np.uint32
    )
    prefix_sums = np.zeros(len(codes) + 1, np.uint32)
    np.cumsum(codes * powers, dtype=np.uint32, out=prefix_sums[1:])
    inverse_powers = powers[::-1][starts] * np.uint32(
        pow(_HASH_BASE, -len(codes), 2**32)
    )
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers).view(np.int32)


def build_hash_table(table_keys: np.ndarray) -> np.ndarray:
    """Build a linear-probing hash table for :func:`find`, using at most 20 bytes per distinct key."""
    initial_slots = _initial_slots(table_keys, len(table_keys))
    offsets = np.arange(len(table_keys))
    order = np.argsort(initial_slots)
    # Insert keys in initial-slot order. On a collision, use the slot after the previous key's.
    positions = np.maximum.accumulate(initial_slots[order] - offsets) + offsets
    size = max(1 << _slot_bits(len(table_keys)), positions.max(initial=0) + 2)
    slots = np.full(size, len(table_keys), np.int32)
    slots[positions] = order
    return slots


def find(
    table_keys: np.ndarray, slots: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return each query key's index in ``table_keys``, or ``len(table_keys)`` if it is missing."""
    positions = _initial_slots(query_keys, len(table_keys))
    indices = slots[positions].astype(np.intp)
    if not len(table_keys):
        return indices

    def is_collision(candidates: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (candidates < len(table_keys)) & (
            table_keys.take(candidates, mode="clip") != keys
        )

    pending = np.flatnonzero(is_collision(indices, query_keys))
    while len(pending):
        positions[pending] += 1
        indices[pending] = candidates = slots[positions[pending]]
        pending = pending[is_collision(candidates, query_keys[pending])]
    return indices


def _letter_code(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    return zlib.crc32(character.lower()[0].encode()) or 1


def _slot_bits(num_entries: int) -> int:
    return num_entries.bit_length() + 1


def _initial_slots(keys: np.ndarray, num_entries: int) -> np.ndarray:
    return (
        keys.astype(np.uint64) * HASH_MULTIPLIER
        >> np.uint64(64 - _slot_bits(num_entries))
    ).view(np.int64)
