"""Static range asymmetric numeral system over arrays of token ids.

Many lanes are coded side by side: lane i holds every id at a position of i
modulo the number of lanes, and all lanes share one stream of 32-bit words.
A state x stays within [2**31, 2**63).
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 2048
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


class Frequencies(NamedTuple):
    """Shares of the ids that occur, adding up to 2**bits, and where each share starts."""

    ids: np.ndarray
    shares: np.ndarray
    starts: np.ndarray
    bits: int


def frequencies(ids: np.ndarray) -> Frequencies:
    """The table for an array that holds at least one id."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    bits = max(16, len(used).bit_length() + 2)
    shares = 1 + counts[used] * ((1 << bits) - len(used)) // len(ids)
    shares[shares.argmax()] += (1 << bits) - shares.sum()
    return _table(used, shares, bits)


def _table(ids: np.ndarray, shares: np.ndarray, bits: int) -> Frequencies:
    return Frequencies(ids.astype(np.uint32), shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64), bits)


def pack_table(table: Frequencies) -> bytes:
    gaps = np.diff(table.ids, prepend=np.uint32(0)).astype("<u4")
    return bytes([table.bits]) + zlib.compress(gaps.tobytes() + table.shares.astype("<u4").tobytes())


def unpack_table(data: bytes) -> Frequencies:
    values = np.frombuffer(zlib.decompress(data[1:]), "<u4").reshape(2, -1)
    return _table(np.cumsum(values[0]), values[1].astype(np.int64), data[0])


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """One independent block: lane count, final states, then the words in reading order."""
    lanes = max(1, min(LANES, len(ids) // 64))
    index = np.searchsorted(table.ids, ids) if len(ids) < len(table.ids) else _positions(table)[ids]
    index = np.append(index, np.zeros(-len(ids) % lanes, index.dtype)).reshape(-1, lanes)
    shares, starts = table.shares[index], table.starts[index]
    limits, bits = shares << np.uint64(63 - table.bits), np.uint64(table.bits)
    state, words = np.full(lanes, LOW), []
    for share, start, limit in zip(shares[::-1], starts[::-1], limits[::-1]):
        full = state >= limit
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        high = state // share
        state = (high << bits) + (state - high * share) + start
    return np.uint32(lanes).tobytes() + state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def _positions(table: Frequencies) -> np.ndarray:
    positions = np.zeros(int(table.ids[-1]) + 1, np.uint32)
    positions[table.ids] = np.arange(len(table.ids))
    return positions


def decode(data: bytes, n: int, table: Frequencies) -> np.ndarray:
    """The block's ``n`` ids."""
    lanes = int(np.frombuffer(data, "<u4", 1)[0])
    state = np.frombuffer(data, "<u8", lanes, 4).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=4 + 8 * lanes).astype(np.uint64)
    slots = np.repeat(np.arange(len(table.ids), dtype=np.uint32), table.shares.astype(np.int64))
    mask, bits, at = np.uint64((1 << table.bits) - 1), np.uint64(table.bits), 0
    found = np.empty((-(-n // lanes), lanes), np.uint32)
    for row in found:
        slot = state & mask
        row[:] = index = slots[slot]
        state = table.shares[index] * (state >> bits) + slot - table.starts[index]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << WORD) | words[at : at + len(low)]
        at += len(low)
    return table.ids[found.ravel()[:n]]
