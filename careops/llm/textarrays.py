"""Many texts as one flat byte array, and hashes of their parts.

Every function here works on the rows of one Arrow batch or group at a time,
so its memory is bounded by what Spark hands to a task.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Longest words, in bytes, that are hashed together; see ``word_hashes``.
SHORT = 16

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the rows' n + 1 bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, b"" if binary else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def column(data: np.ndarray, bounds: np.ndarray, binary: bool = False) -> pa.Array:
    """The reverse of ``flat``."""
    kind = pa.large_binary() if binary else pa.large_string()
    found = pa.Array.from_buffers(kind, len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return found.cast(pa.binary() if binary else pa.string())


def runs_of_rows(bounds: np.ndarray, most: int = 1 << 20):
    """Ranges of rows with about ``most`` bytes each; a longer row stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all rows, and the rows' n + 1 bounds among the words."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits, in place."""
    x ^= x >> np.uint64(32)
    x *= _STEP
    x ^= x >> np.uint64(29)
    x *= _BASE
    x ^= x >> np.uint64(32)
    return x


_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64, kept for later calls up to 8 million."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 8 << 20:
            _powers[base] = known
    return known[:n]


def _rolled(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end]: sums of value * base**place, moved to place 0."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=total[1:])
    back = powers(pow(base, -1, 2**64), n + 1)
    return (total[ends] - total[starts]) * back[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word.

    Sums of powers modulo 2**64 are equal for some long words of a regular
    build, whatever the base, so words of over ``SHORT`` bytes, which are rare,
    are hashed one by one.
    """
    found = _rolled(_BYTE[data], starts, ends, 0xA0761D6478BD642F)
    found = mix(found + (ends - starts).astype(np.uint64) * _STEP)
    for i in np.flatnonzero(ends - starts > SHORT).tolist():
        found[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return found


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Rabin-Karp hashes of ``length`` neighbouring word hashes from each start."""
    found = _rolled(hashes, starts, starts + length, 0xE7037ED1A0B428DB)
    return mix(found)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a stretch of ``length`` places from any of the starts."""
    depth = np.bincount(starts, minlength=n + length + 1)
    depth[length:] -= depth[:-length].copy()
    return np.cumsum(depth)[:n] > 0


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
