"""Words of a text as 64-bit hashes, for operators that work on word sequences."""

from __future__ import annotations

import string

import numpy as np
import xxhash

from segmentum.llm.memory import emptied_after_task

MAX_CACHED_WORDS = 150_000
PUNCTUATION = string.punctuation.encode()
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


class _TermHashes(dict):
    """Hash of each word seen so far, without the punctuation around it.

    A task keeps it between batches.
    """

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.strip(PUNCTUATION))
        return value


_terms = emptied_after_task(_TermHashes())


def trim(cache: dict, limit: int) -> None:
    """Drop the newest half of a full cache; common entries were met early."""
    if len(cache) > limit:
        while len(cache) > limit // 2:
            cache.popitem()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def split_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 bytes between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_terms(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word without its surrounding punctuation."""
    trim(_terms, MAX_CACHED_WORDS)
    return np.fromiter(map(_terms.__getitem__, words), np.uint64, len(words))


def chain(hashes: list[np.ndarray]) -> np.ndarray:
    """Combine equally long arrays of hashes into one hash for each position.

    The order of the arrays counts, so `a b` and `b a` differ.
    """
    total = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        total = total * STEP + part
    return mix(total)


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    words = hash_words(split_words(text))
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    size = min(size, len(words))
    return np.unique(chain([words[i:i + count] for i in range(size)]))
