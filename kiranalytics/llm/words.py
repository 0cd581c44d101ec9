"""Words of whole text columns as 64-bit hashes, computed over Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z are lower-cased. Hashing a batch is a
handful of numpy passes over its bytes, so no Python object is made per word.
Two different words share a hash with a probability near 2**-62 per pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Rows of a batch are handled in slices of about this many bytes of text.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (xor-shift and multiply finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


@dataclass
class Words:
    """Words of consecutive texts.

    ``hashes``, ``starts`` and ``ends`` have one entry per word (byte positions
    in ``data``); the words of text i are ``bounds[i]:bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, keep_case: bool = False) -> Words:
    """Split and hash every text of ``column``."""
    data, offsets = text_buffer(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTE_VALUE if keep_case else _LOWER_VALUE)[data] * _power_table(n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _inverse_table(n)[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


_TABLES: dict[str, np.ndarray] = {}


def _table(name: str, n: int, base: np.uint64) -> np.ndarray:
    if name not in _TABLES or len(_TABLES[name]) < n:
        _TABLES[name] = _powers(1 << (n - 1).bit_length(), base)
    return _TABLES[name][:n]


def _power_table(n: int) -> np.ndarray:
    return _table("power", n, _BASE)


def _inverse_table(n: int) -> np.ndarray:
    return _table("inverse", n, np.uint64(pow(int(_BASE), -1, 2**64)))


def hand_back_memory() -> None:
    """Give freed memory back to the system, which allocators keep otherwise.

    Workers live on from task to task, so one would hold what its largest task ever took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column so that each part holds about ``size`` bytes of text, or one row.

    What was freed since the last column is handed back first.
    """
    hand_back_memory()
    _, offsets = text_buffer(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield column.slice(at, end - at)
        at = end
