"""Sets of word runs as sorted 64-bit hashes, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; sums of the results stand for sets."""
    x = (x ^ (x >> _SHIFT)) * _MULTIPLIER
    return x ^ (x >> _SHIFT)


def few_rows(batches: Iterable[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, so that a task holds the sets of few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word; words are separated by ASCII white space and compared with A to Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """The distinct runs of ``n`` hashed words, as sorted hashes.

    Fewer words give one run of all of them; no words give none.
    """
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    runs = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        runs = mixed(runs ^ hashes[k:len(hashes) - n + 1 + k])
    return np.unique(runs)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The distinct runs of ``n`` words of a text, as sorted hashes; a null text gives none."""
    return run_set(word_hashes(text), n)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit number that stands for the whole set."""
    return int(np.frombuffer(xxhash.xxh64_digest(shingles.tobytes()), ">i8")[0])


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` of the union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
