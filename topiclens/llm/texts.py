"""Vectorized views of text inside tasks: folded characters, word hashes and
word n-grams as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Characters beyond the basic plane are kept as they are and count as letters.
BASIC_PLANE = 0x10000
# Odd 64-bit constants that spread bits in multiplicative hashing.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def fold_table() -> np.ndarray:
    """Lower-case code of each letter or digit of the basic plane, 0 for every
    other character."""
    table = np.zeros(BASIC_PLANE, np.uint32)
    for code in range(BASIC_PLANE):
        char = chr(code)
        if char.isalnum():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def chunks(texts: list[str], most_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``most_chars`` characters each, so
    temporary arrays stay small however long the rows of a batch are."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def fold(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded codes of all texts, one separator after each, and the position
    at which each text begins (with one more entry for the end)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = table.take(codes, mode="clip")
    rare = codes >= BASIC_PLANE
    if rare.any():
        folded[rare] = codes[rare]
    return folded, bounds


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * SPREAD[1]
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[str], table: np.ndarray) -> list[np.ndarray]:
    """For each text the 64-bit hashes of its words (runs of letters and
    digits, case folded) in order."""
    folded, bounds = fold(texts, table)
    inside = folded > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside))))  # the last character is a separator
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), SPREAD[2]))
    letters = mix(folded[inside].astype(np.uint64) * SPREAD[0]) * powers[place]
    words = mix(np.add.reduceat(letters, first) + lengths.astype(np.uint64))
    return np.split(words, np.searchsorted(starts, bounds[1:-1]))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text is one run."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = (total + words[k : k + len(total)]) * SPREAD[k % 3]
    return mix(total)
