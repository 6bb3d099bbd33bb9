"""Hashed word shingles of whole Arrow columns of text.

A word is a run of bytes other than space and the controls 0x09-0x0D, with A-Z
lower-cased; all other bytes count as they are. A text's shingle set holds the
64-bit hash of every window of ``width`` words. A text with fewer words has its
whole word sequence as its only shingle, and a text without words has none.

Words are hashed from prefix sums over the column's own buffer, so no Python
object is made per word, and buffers are worked through in blocks of bounded
size however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; only the usual size is kept."""
    if size > 2 * BLOCK_BYTES:
        return _powers(BASE, size), _powers(BASE_INVERSE, size)
    if not _POWERS:
        _POWERS.extend([_powers(BASE, 2 * BLOCK_BYTES), _powers(BASE_INVERSE, 2 * BLOCK_BYTES)])
    return _POWERS[0], _POWERS[1]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word ``data[start:end]``, computed block by block."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        size = int(ends[last - 1] - origin)
        powers, inverses = _power_tables(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        codes = _LOWER[data[origin : origin + size]].astype(np.uint64) + np.uint64(1)
        np.cumsum(codes * powers[:size], out=sums[1:])
        begin, end = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = mix((sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64))
        first = last
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each text's words begin.

    The second array has one entry more than there are texts. Nulls count as
    empty texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    # a word starts where the byte before is outside, or in another text
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    starts[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return _hash_words(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    words, bounds = word_hashes(texts)
    windows = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        windows = mix(windows * STEP + words[k : k + len(windows)])
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= width:
            yield np.unique(windows[begin : end - width + 1])
        elif end > begin:
            whole = np.zeros(1, dtype=np.uint64)
            for k in range(begin, end):
                whole = mix(whole * STEP + words[k])
            yield whole
        else:
            yield words[:0]
