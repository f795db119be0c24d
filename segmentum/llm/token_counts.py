"""Token counts by byte-pair merging of many words at a time in numpy."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.encoding import byte_characters, cut
from segmentum.llm.memory import emptied_after_task, releases_memory
from segmentum.llm.words import trim

TOKEN_LIMIT = 1024
MAX_CACHED_PARTS = 300_000
#: How byte-level tokenizers of this kind split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int64).max


class TokenCounter:
    """Counts the tokens of texts with a byte-level byte-pair tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merges = [x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._bytes = np.array([ids[x] for x in byte_characters()], np.int64)
        special = [x["content"] for x in content["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._words = regex.compile(PATTERN)
        self._inner: dict[str, int] = emptied_after_task({})
        self._first: dict[str, int] = emptied_after_task({})

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the merge of each symbol with the next one in its sequence."""
        pair = symbols << 32
        pair[:-1] |= symbols[1:]
        found = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
        return np.where((self._keys[found] == pair) & ~last, self._order[found], NEVER)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word.

        All words lie in one array of symbols.  In each round every word merges
        all places of its lowest-ranked pair; words without a pair to merge are
        done, and what is left of them is counted.
        """
        counts = np.array([len(x) for x in words], np.int64)
        owner = np.repeat(np.arange(len(words)), counts)
        symbols = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        while len(symbols):
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            last = np.zeros(len(symbols), bool)
            last[begin - 1] = True
            ranks = self._ranks(symbols, last)
            lowest = np.minimum.reduceat(ranks, begin)
            sizes = np.diff(begin, append=len(symbols))
            counts[owner[begin]] = sizes
            wanted = np.repeat(lowest, sizes)
            at = np.flatnonzero((ranks == wanted) & (ranks != NEVER))
            # In a run of overlapping places, as in `aaaa`, every other one merges.
            fresh = np.diff(at, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep = wanted != NEVER
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _learn(self, cache: dict[str, int], new: set[str], space: str) -> None:
        parts, words, owner, special = list(new), [], [], []
        for number, part in enumerate(parts):
            text = part if part[:1] == "\n" else space + part
            pieces = self._special.split(text)
            special.append(len(pieces) - 1)
            for piece in pieces:
                found = self._words.findall(piece)
                words += found
                owner += [number] * len(found)
        counts = np.bincount(owner, self.merge([x.encode() for x in words]), len(parts)) if words else [0] * len(parts)
        for part, count, extra in zip(parts, counts, special, strict=True):
            cache[part] = int(count) + extra

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; strings of special tokens count as one each."""
        for cache in (self._inner, self._first):
            trim(cache, MAX_CACHED_PARTS)
        split = [cut(x) for x in texts]
        first = [x.pop(0) for x in split]
        self._learn(self._first, set(first).difference(self._first), "")
        self._learn(self._inner, set().union(*(set(x).difference(self._inner) for x in split)), " ")
        inner = self._inner.__getitem__
        return [self._first[x] + sum(map(inner, rest)) for x, rest in zip(first, split, strict=True)]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, which a Python worker keeps for its next tasks."""
    return TokenCounter(path)


@releases_memory
def _counts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.slice(begin, 500)
            size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], size, pa.array(counter.count(part["text"].to_pylist()), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every text.

    Takes `doc_id` and `text`; other columns are ignored.  `tokenizer` is the
    path of a byte-level byte-pair tokenizer file (JSON).  Returns `doc_id`,
    `n_bytes` (of the text in UTF-8), `n_tokens` and `over_limit`.  Null texts
    count as empty; every row is counted by itself, repeated or not.
    """
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(lambda x: _counts(x, tokenizer), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the corpus for the byte-level tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
