"""Sets of word shingles as arrays of hashes."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from .batches import text_bytes

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
HASH_BITS = 48


def mix(h: np.ndarray, factor: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(factor)
    return h ^ (h >> np.uint64(29))


@functools.lru_cache(maxsize=2)
def powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the bytes of some texts, and the text that holds it.

    Words are runs of anything but blanks and the control characters 9 to 13.
    Texts are laid out as by ``text_bytes``.
    """
    room = 1 << max(19, int(len(data)).bit_length())
    solid = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    # Sums of byte * BASE**position; dividing by BASE**start makes them comparable.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, room)[:len(data)], out=total[1:])
    hashes = mix((total[last] - total[first]) * powers(BASE_INVERSE, room)[first])
    return hashes, np.searchsorted(starts, first, "right") - 1


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``n`` words of each text, as sorted 48-bit hashes one
    text after the other, and where each text's begin, with the total last.

    A text of fewer words has one shingle of them all; one without words has none.
    At most 65,536 texts can be given at once.
    """
    data, starts = text_bytes(texts)
    word, text = words(data, starts)
    counts = np.bincount(text, minlength=len(texts))
    first_word = np.concatenate([[0], np.cumsum(counts)])
    # Short texts are filled up with empty words, so that one window covers them.
    short = np.flatnonzero((counts > 0) & (counts < n))
    if short.size:
        fill = n - counts[short]
        at = np.repeat(first_word[short + 1], fill)
        word, text = np.insert(word, at, 0), np.insert(text, at, np.repeat(short, fill))
    windows = max(0, len(word) - n + 1)
    hashes = np.zeros(windows, np.uint64)
    for i in range(n):
        hashes = hashes * np.uint64(BASE) + word[i:i + windows]
    inside = text[:windows] == text[n - 1:]
    keys = ((text[:windows][inside].astype(np.uint64) << np.uint64(HASH_BITS))
            | (mix(hashes[inside]) >> np.uint64(64 - HASH_BITS)))
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    edges = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS)
    offsets = np.searchsorted(keys, edges[:-1])
    return keys & np.uint64((1 << HASH_BITS) - 1), np.append(offsets, len(keys))
