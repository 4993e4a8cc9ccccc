"""Hashes of words and of runs of words, for whole batches of texts at once.

A word is a run of characters other than the ASCII space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base)]), dtype=np.uint64)[:n]


def word_hashes(texts: list[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of all texts, and the number of words in each text. `lower`: A-Z count as a-z."""
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    if not counts.sum():
        return np.zeros(0, np.uint64), counts
    joined = b" ".join([b" ".join(words) for words in split if words]) + b" "
    data = np.frombuffer(joined.translate(_LOWER) if lower else joined, np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts + 1
    offsets = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
    letters = (data.astype(np.uint64) + np.uint64(1)) * powers(np.uint64(0xD6E8FEB86659FD93), int(sizes.max()))[offsets]
    return mix(np.add.reduceat(letters, starts) + sizes.astype(np.uint64)), counts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each place on; places of the last `length - 1` words have none."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    if length <= 8:
        for i in range(length):
            total = total * _STEP + words[i : i + n]
        return mix(total)
    # A run of length a + b is one of length a followed by one of length b.
    doubled, have, done = words, 1, 0
    while True:
        if length & have:
            total = mix(total * _STEP + doubled[done : done + n]) if done else doubled[:n].copy()
            done += have
        if done == length:
            return total
        doubled = mix(doubled[: len(doubled) - have] * _STEP + doubled[have:])
        have *= 2
