"""Word shingles of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in runs of about this many bytes, which bounds the working memory.
CHUNK_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20260301)
_BY_PLACE = _RANDOM.integers(0, 2**64, 4096, dtype=np.uint64)
_BY_WORD = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    joined = np.frombuffer(b" ".join(texts), np.uint8)
    at = np.flatnonzero(~_IS_SPACE[joined])
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    factors = _BY_PLACE[place % len(_BY_PLACE)] + (place // len(_BY_PLACE)).astype(np.uint64) * np.uint64(2)
    words = np.add.reduceat(factors * (_LOWER[joined[at]].astype(np.uint64) + np.uint64(1)), first)
    words = scramble(words + lengths.astype(np.uint64))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.diff(np.searchsorted(at[first], ends), prepend=0)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as the only shingle, one
    without words has none.
    """
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield from _sets(chunk, width)
            chunk, size = [], 0
    if chunk:
        yield from _sets(chunk, width)


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, counts = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * _BY_WORD[k]
    runs = scramble(runs)
    start = 0
    for n in counts:
        if n >= width:
            yield np.unique(runs[start:start + n - width + 1])
        elif n:
            short = (words[start:start + n] * _BY_WORD[:n]).sum(dtype=np.uint64) + np.uint64(n)
            yield scramble(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        start += n
