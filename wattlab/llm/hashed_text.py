"""Words and byte windows of Arrow text columns as arrays of 64-bit hashes.

Texts lie end to end in one buffer, so a whole batch is hashed with a few
array operations. Hashes depend on the bytes alone and are the same in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and rows hashed at once; a longer text is taken alone, whole.
CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 4096
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A random value for each byte; capital letters take the values of small ones.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def powers(of: np.uint64, n: int) -> np.ndarray:
    """of**0 ... of**(n - 1), modulo 2**64."""
    known = _powers.get(int(of))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), of, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * CHUNK_BYTES:
            _powers[int(of)] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows with their joined bytes and the offsets of each text in them; null counts as empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    size = 8 if wide else 4
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * size).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, len(texts))
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running hash sums, from which `span_hashes` takes any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces between words begin and end (Chinese, Japanese, Thai and the like)."""
    after = np.append(data[1:], 0)
    at = np.flatnonzero((data >= 0xE3) | (data == 0xE0) & (after >= 0xB8) & (after < 0xBC)
                        | (data == 0xE1) & ((after >= 0x80) & (after < 0x83) | (after >= 0x9E) & (after < 0xA0)))
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    cut[np.minimum(at + 3 + (data[at] >= 0xF0), len(data))] = True
    return cut


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words, and the first word of each text (one more entry than texts).

    Words end at separators and, where given, at `cuts` (one flag for each place between bytes).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool) if cuts is None else cuts.copy()
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = span_hashes(prefix_hashes(data, FOLDED_VALUES), starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of `width` words; a shorter text is one run."""
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - firsts[:-1][owner]
    left = counts[owner] - place
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(powers(BASE, width + 1)[1:]):
        total += np.where(left > k, padded[k:k + len(hashes)], np.uint64(0)) * factor
    real = (left >= width) | (place == 0)
    return mixed(total[real]), owner[real]
