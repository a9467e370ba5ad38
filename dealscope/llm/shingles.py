"""Hashed words and word shingles of many texts at once.

Words are the runs between ASCII white space, with A-Z in lower case. Texts are laid end to
end in one byte array, and a polynomial prefix sum gives the 64-bit hash of every word
without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BYTES_AT_A_TIME = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2 ** 64."""
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def inverse_powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), np.uint64(pow(int(_BASE), -1, 2**64)), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: Sequence[bytes], limit: int = BYTES_AT_A_TIME) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the number of words of each text."""
    flat = np.frombuffer((b" ".join(texts) + b" ").translate(_LOWER), dtype=np.uint8)
    space = _IS_SPACE[flat]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(flat)), inverse_powers(len(flat))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * power)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their number per text.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    sums = np.zeros(len(words), dtype=np.uint64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    for i in range(size):
        inside = np.flatnonzero(left > i)
        inside = inside[inside + i < len(words)]
        sums[inside] = mix(sums[inside] + words[inside + i] + np.uint64(i + 1))
    keep = (left >= size) | (place == 0)
    return sums[keep], np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))


def shingle_sets(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    for part in slices(raw):
        hashes, counts = shingle_hashes(*word_hashes(raw[part]), size)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            yield np.unique(hashes[start:end])
