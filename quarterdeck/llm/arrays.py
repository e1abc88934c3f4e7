"""Numpy views of text batches, shared by the operators that work on words or bytes.

Spark partitions and shuffles the documents; these helpers turn one Arrow batch of texts
into byte and word arrays so a task spends no Python step on a single word. Words are runs
of characters other than ASCII white space, as in ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Hashes of sequences are polynomials modulo this Mersenne prime, at a fixed base.
_PRIME = (1 << 61) - 1
_BASE = 0x1E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))
_CHUNK = 1 << 14  # elements hashed at a time, so that steps stay in the processor's cache

_LONG_WORD = 64
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks of a word's first n bytes


def row_runs(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive runs of rows (first, end) whose items number about ``limit``; a longer row is alone."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into the bytes) for consecutive runs of rows.
    A null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, starts, body = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    for row, end in row_runs(offsets, limit):
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's offsets into the list of words."""
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(3)


def _reduced(x: np.ndarray) -> np.ndarray:
    """64-bit values modulo the prime."""
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(61))
    return np.minimum(x, x - np.uint64(_PRIME))  # the difference wraps around where x is smaller


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product modulo the prime of values below it, from halves of 31 bits."""
    a1, b1 = a >> np.uint64(31), b >> np.uint64(31)
    a0, b0 = a & np.uint64((1 << 31) - 1), b & np.uint64((1 << 31) - 1)
    middle = a1 * b0
    middle += a0 * b1
    a1 *= b1
    a0 *= b0
    a0 += a1
    a0 += a1
    a0 += middle >> np.uint64(30)
    middle &= np.uint64((1 << 30) - 1)
    middle <<= np.uint64(31)
    a0 += middle
    return _reduced(a0)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for table, base in zip(_powers, (_BASE, pow(_BASE, -1, _PRIME))):
            while len(table) < n:
                table = np.concatenate([table, _product(table, np.full(len(table), pow(base, len(table), _PRIME), np.uint64))])
            tables.append(table)
        _powers = (tables[0], tables[1])
    return _powers


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a sequence; ``span_hashes`` takes any stretch from it."""
    powers = _power_tables(len(values) + 1)[0]
    out = np.zeros(len(values) + 1, np.uint64)
    for at in range(0, len(values), _CHUNK):
        some = values[at:at + _CHUNK]
        terms = _product(_reduced(some), powers[at:at + len(some)])
        # Halves are summed apart, since a sum of whole terms would overflow.
        high = np.cumsum(terms >> np.uint64(32))
        terms &= np.uint64(0xFFFFFFFF)
        low = np.cumsum(terms)
        low += (high & np.uint64((1 << 29) - 1)) << np.uint64(32)
        low += high >> np.uint64(29)
        low += out[at]
        out[at + 1:at + 1 + len(some)] = _reduced(low)
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``starts:ends``; equal stretches have equal hashes anywhere."""
    powers = _power_tables(len(prefix))[1]
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _CHUNK):
        first, end = starts[at:at + _CHUNK], ends[at:at + _CHUNK]
        out[at:at + _CHUNK] = mixed(_product(_reduced(prefix[end] + (np.uint64(_PRIME) - prefix[first])), powers[first]))
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word; it depends on the word's bytes alone.

    Words are read eight bytes at a time. The few of more than ``_LONG_WORD`` bytes are hashed
    as byte sequences, so that one very long word does not need many steps."""
    lengths = ends - starts
    out = mixed(lengths)
    eight = np.ndarray(len(data) + 1, np.uint64, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = np.flatnonzero(lengths <= _LONG_WORD)
    for done in range(0, _LONG_WORD, 8):
        size = lengths[left] - done
        out[left] = mixed(out[left] ^ (eight[starts[left] + done] & _FIRST_BYTES[np.minimum(size, 8)]))
        left = left[size > 8]
        if not len(left):
            break
    long = np.flatnonzero(lengths > _LONG_WORD)
    if len(long):
        bounds = np.r_[0, np.cumsum(lengths[long])]
        at = np.repeat(starts[long] - bounds[:-1], lengths[long]) + np.arange(bounds[-1])
        out[long] = span_hashes(prefix_hashes(BYTE_VALUES[data[at]]), bounds[:-1], bounds[1:])
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out
