"""Token ids of whole texts through a cache of their parts between spaces."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from segmentum.llm.memory import emptied_after_task
from segmentum.llm.words import trim

MAX_CACHED_PARTS = 300_000
#: A character with an id of its own after a space, and how many parts it divides at a time.
DIVIDER, JOINED_PARTS = "|", 200
_DOUBLE_SPACE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Parts without inner white space, the divider or the start of a special token.
_PLAIN = re.compile(rf"\n?[^\s<{DIVIDER}]+")
#: Words of letters that have one form only and are in lower case after `str.lower`.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: How byte-level tokenizers split a text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"


def cut(text: str | None) -> list[str]:
    """Parts of a text that byte-pair tokenizers treat separately.

    All but the first follow a space that is left out, except for those that
    begin with a line feed.
    """
    if not text:
        return [""]
    if text[0].isspace() or text[-1].isspace() or _DOUBLE_SPACE.search(text):
        # White space next to white space, or at either end, belongs to its neighbours.
        return _SINGLE_SPACE.split(text)
    return text.replace("\n", " \n").split(" ")


class PartEncoder:
    """Encodes texts with a tokenizer file of the `tokenizers` library.

    The tokenizers meant here never join a token across a single space or line
    feed between two other characters, nor across a letter of ASCII and a comma
    or full stop.  So a text's ids are those of its parts, each with the space before
    it.  Parts repeat a lot and mostly come from the cache.  Ids are held
    as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; threads of the library would compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._words = self._word_tokenizer(path)
        self._inner: dict[str, bytes] = emptied_after_task({})
        self._first: dict[str, bytes] = emptied_after_task({})
        self._marks = {x: self._ids([x])[0] for x in ",."}
        self._divider = np.frombuffer(self._ids([" " + DIVIDER])[0], "<u4")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes()
                for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined_ids(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that follow a space or begin with a line feed, encoded as one text.

        The library takes half as long for one text as for many short ones.  A
        divider between the parts shows where each one's ids end.
        """
        parts = [x if x[0] == "\n" else " " + x for x in parts]
        ids = self._ids(["".join([f"{x} {DIVIDER}" for x in parts])])[0]
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == self._divider[0])
        if len(ends) != len(parts):
            return self._ids(parts)
        ends = (4 * ends).tolist()
        return [ids[a:b] for a, b in zip([0, *(x + 4 for x in ends[:-1])], ends, strict=True)]

    @staticmethod
    def _word_tokenizer(path: str) -> Tokenizer | None:
        """The tokenizer without its treatment of characters, if it marks the ends of words.

        Latin words in lower case need none, which halves the time for them.
        """
        tokenizer = Tokenizer.from_file(path)
        if not tokenizer.model.end_of_word_suffix:
            return None
        tokenizer.normalizer = None
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return tokenizer

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of Latin words, encoded as one text."""
        found = self._words.encode(" ".join(words).lower(), add_special_tokens=False)
        ids, of = np.array(found.ids, "<u4"), np.array(found.word_ids)
        ends = (4 * np.searchsorted(of, np.arange(len(words)), "right")).tolist()
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, cache: dict[str, bytes], new: set[str], space: str) -> None:
        """Add new parts to a cache."""
        marked = {x for x in new if x[-1:] in self._marks and x[-2:-1].isascii() and x[-2:-1].isalpha()}
        new = (new - marked) | {x[:-1] for x in marked}.difference(cache)
        if self._words and space:
            latin = [x for x in new if _LATIN.fullmatch(x)]
            new.difference_update(latin)
            for begin in range(0, len(latin), JOINED_PARTS):
                some = latin[begin:begin + JOINED_PARTS]
                cache.update(zip(some, self._word_ids(some), strict=True))
        plain = [x for x in new if _PLAIN.fullmatch(x)] if space and len(self._divider) == 1 else []
        for begin in range(0, len(plain), JOINED_PARTS):
            some = plain[begin:begin + JOINED_PARTS]
            cache.update(zip(some, self._joined_ids(some), strict=True))
        rest = list(new.difference(plain))
        cache.update(zip(rest, self._ids([x if x[:1] == "\n" else space + x for x in rest]), strict=True))
        for part in marked:
            cache[part] = cache[part[:-1]] + self._marks[part[-1]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null texts have none."""
        for cache in (self._inner, self._first):
            trim(cache, MAX_CACHED_PARTS)
        split = [cut(x) for x in texts]
        first = [x.pop(0) for x in split]
        self._learn(self._first, set(first).difference(self._first), "")
        self._learn(self._inner, set(chain.from_iterable(split)).difference(self._inner), " ")
        inner = self._inner.__getitem__
        return [self._first[x] + b"".join(map(inner, rest)) for x, rest in zip(first, split, strict=True)]


@lru_cache(maxsize=1)
def part_encoder(path: str) -> PartEncoder:
    """The encoder of a tokenizer file, which a Python worker keeps for its next tasks."""
    return PartEncoder(path)


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(x if x in printable else next(others)) for x in range(256)]


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer file of the `tokenizers` library.

    The ids are those of that library.  They come from `tiktoken`, which needs a
    fifth of the time; it merges in the order of ids, so the file must list its
    merges in that order.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merged = [ids["".join(x.split(" ") if isinstance(x, str) else x)] for x in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"merges of {path} are not in the order of their ids")
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        of = {x: i for i, x in enumerate(byte_characters())}
        ranks = {bytes(map(of.__getitem__, x)): i for x, i in ids.items() if x not in special}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)

        self._path = path

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The faster library gives up on hundreds of thousands of spaces in a row.
            return np.array(Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null texts have none."""
        return [self._ids(x or "").astype("<u4").tobytes() for x in texts]


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a byte-level tokenizer file, which a Python worker keeps for its next tasks."""
    return ByteEncoder(path)
