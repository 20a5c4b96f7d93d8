"""Hashed word shingles of texts, in numpy."""

from __future__ import annotations

import numpy as np

_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_upto(n: int) -> np.ndarray:
    global _powers
    while len(_powers) < n:
        _powers = np.append(_powers, _powers * (_powers[-1:] * _FACTOR))
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: a run without ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = data[inside[1:-1]]
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mixed(np.add.reduceat(_VALUES[letters] * _powers_upto(int(lengths.max()))[places], firsts))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each place on; none if there are fewer words."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = words[:n]
    for i in range(1, width):
        out = mixed(out * _NEXT + words[i : n + i])
    return out


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Distinct shingles, sorted. A text with fewer words is one shingle, one without words has none."""
    words = word_hashes(text)
    if 0 < len(words) < width:
        return shingle_hashes(np.append(words, np.uint64(len(words))), len(words) + 1)
    found = np.sort(shingle_hashes(words, width))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
