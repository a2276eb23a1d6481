"""Hashing the words and word sequences of many texts at once.

Words are runs of anything but ASCII white space. All functions take UTF-8 texts and work on whole texts; a
word's 64-bit hash depends on its bytes alone, so hashes from different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = b" \t\n\r\x0b\x0c"
CHUNK_BYTES = 2 << 20

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` bytes together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    in_word = ~_IS_SPACE[joined]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], in_word))))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _MULTIPLIER, np.uint64))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_VALUES[joined[in_word]] * powers[place], first)), counts


def windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the index of each run's first word."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(text[:n] == text[width - 1:])
    run = np.zeros(len(at), np.uint64)
    for j in range(width):
        run = run * _MULTIPLIER + hashes[at + j]
    return mix(run), at


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of ``width``-word shingles of each text: hashes sorted within each text, and the set sizes.

    A text with fewer words has its whole sequence as its only shingle, one without words has none.
    """
    all_hashes, all_sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part in chunks(texts):
        words, counts = word_hashes(texts[part])
        ends = np.cumsum(counts)
        runs, at = windows(words, counts, width)
        owner = np.searchsorted(ends, at, side="right")
        short = np.flatnonzero((counts > 0) & (counts < width))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for j in range(width - 1):
                has = counts[short] > j
                whole[has] = whole[has] * _MULTIPLIER + words[(ends - counts)[short][has] + j]
            runs = np.concatenate([runs, mix(whole + counts[short].astype(np.uint64))])
            owner = np.concatenate([owner, short])
            order = np.argsort(owner, kind="stable")
            runs, owner = runs[order], owner[order]
        bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            runs[a:b].sort()
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        all_hashes.append(runs[new])
        all_sizes.append(np.bincount(owner[new], minlength=len(counts)))
    return np.concatenate(all_hashes), np.concatenate(all_sizes)
