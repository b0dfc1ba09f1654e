"""Arrow text columns as numpy arrays, and hashing over them.

Tasks receive texts as Arrow batches. These helpers expose a column's UTF-8
bytes without copying, cut a batch into pieces of bounded size, and hash words
for a whole piece at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; nulls count as empty texts."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [lo, hi) holding at most ``limit`` bytes, or one longer text each."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a finalizer with full avalanche)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base, inverse = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.ones(n, np.uint64)
        filled, step = 1, b
        while filled < n:
            take = min(filled, n - filled)
            p[filled:filled + take] = p[:take] * np.uint64(step)
            filled += take
            step = step * step % (1 << 64)
        out.append(p)
    return out[0], out[1]


_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash every word of the texts in ``data``: (hash, text index, start, end).

    Words are maximal runs of bytes other than space and the control characters
    9 to 13, with A-Z in lower case; they never cross texts. The hash of a word
    depends on its bytes alone.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    if not _POWERS or len(_POWERS[0][0]) < len(data):
        _POWERS[:] = [_powers(max(len(data), 1 << 20))]
    up, down = _POWERS[0]
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = word[first]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    codes = _BYTE_CODES[_FOLD[data]] * up[:len(data)]
    codes[~word] = 0
    hashes = mix(np.add.reduceat(codes, starts) * down[starts])
    texts = np.searchsorted(offsets, starts, side="right") - 1
    goes_on = word & ~begins
    stops = word.copy()
    stops[:-1] &= ~goes_on[1:]
    return hashes, texts, starts, np.flatnonzero(stops) + 1
