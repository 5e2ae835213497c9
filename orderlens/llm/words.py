"""Words, word hashes and shingles of a text, shared by the text operators.

A word is a run of characters other than space and the control characters
9 to 13; letters A to Z count as their lower-case form. Null is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: The same words as a pattern for Spark's SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIERS = np.array([
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
    0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def small_batches(batches: Iterable[pa.RecordBatch], column: int,
                  limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut where ``column``, a text, reaches ``limit`` bytes, so
    that a task's memory does not depend on how long texts are; a longer text
    is a batch of its own or ends one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        full = np.diff(np.cumsum(sizes, dtype=np.int64) // limit)
        for a, b in pairwise([0, *(np.flatnonzero(full) + 1).tolist(), len(batch)]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


def words_of(text: str | None) -> list[bytes]:
    """The words as UTF-8, lower-cased (``bytes`` methods touch ASCII only)."""
    return (text or "").encode().lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    words = words_of(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per position from up to five equally long hash arrays."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part, factor in zip(parts, _MULTIPLIERS):
        total += part * factor
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words. A shorter text
    is one shingle as a whole; a text without words has none."""
    words = word_hashes(text)
    n = min(width, len(words))
    if not n:
        return words
    return np.unique(combine([words[i:len(words) - n + 1 + i] for i in range(n)]))
