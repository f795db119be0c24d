"""Exact duplicates through an index of content digests with a cuckoo filter."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.memory import releases_memory
from segmentum.sources.storage import materialise, scratch_path

SLOTS, MAX_MOVES = 4, 200
#: Live digests that a task holds before the shuffle; the oldest half then moves on.
LIVE_DIGESTS = 200_000


class CuckooIndex:
    """Digests with a value each, found through a cuckoo filter of one-byte tags.

    A digest may lie in either of two buckets; both follow from the digest, and
    the second from the first and the tag alone, so that entries can move
    without their digest.  A tag that matches is only a hint: the digest stored
    in that slot decides.  When an insertion finds no room, the table doubles
    and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = bytearray(buckets * SLOTS)
        self._entries: list[list | None] = [None] * (buckets * SLOTS)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _place(self, digest: bytes) -> tuple[int, int]:
        """Tag (1 to 255) and first bucket of a digest."""
        return digest[0] % 255 + 1, int.from_bytes(digest[1:8], "little") & self._mask

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self._mask

    def _slot(self, digest: bytes) -> int:
        """Slot that holds a digest, or -1."""
        tag, first = self._place(digest)
        for bucket in (first, self._other(first, tag)):
            start = bucket * SLOTS
            slot = self._tags.find(tag, start, start + SLOTS)
            while slot >= 0:
                if self._entries[slot][0] == digest:
                    return slot
                slot = self._tags.find(tag, slot + 1, start + SLOTS)
        return -1

    def get(self, digest: bytes) -> list | None:
        """The live entry [digest, value...] of a digest, which may be changed."""
        slot = self._slot(digest)
        return self._entries[slot] if slot >= 0 else None

    def insert(self, entry: list) -> None:
        """Add an entry [digest, value...] whose digest is not live yet."""
        tag, bucket = self._place(entry[0])
        if self._tags.find(0, bucket * SLOTS, bucket * SLOTS + SLOTS) < 0:
            bucket = self._other(bucket, tag)
        for move in range(MAX_MOVES):
            slot = self._tags.find(0, bucket * SLOTS, bucket * SLOTS + SLOTS)
            if slot >= 0:
                self._tags[slot], self._entries[slot] = tag, entry
                self._size += 1
                return
            slot = bucket * SLOTS + move % SLOTS
            tag, self._tags[slot] = self._tags[slot], tag
            entry, self._entries[slot] = self._entries[slot], entry
            bucket = self._other(bucket, tag)
        held = [*self, entry]
        self._reset(2 * (self._mask + 1))
        for other in held:
            self.insert(other)

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; false if it is not live."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self._tags[slot], self._entries[slot] = 0, None
        self._size -= 1
        return True

    def __iter__(self) -> Iterator[list]:
        return (x for x in self._entries if x is not None)


@releases_memory
def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256((x.as_py() or b"").lower()).digest() for x in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())],
                                         ["doc_id", "digest"])


def _groups(entries: list[list]) -> pa.RecordBatch:
    digests, ids, sizes = zip(*entries, strict=True) if entries else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())],
        ["digest", "keep_id", "group_size"])


def _merge(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digests: largest id, sum of sizes.

    With a limit, the index never holds more digests than that; the entries
    that leave it are passed on, and may meet their like after the shuffle.
    """
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, size in zip(*(batch[x].to_pylist() for x in ("digest", "keep_id", "group_size")),
                                        strict=True):
            entry = index.get(digest)
            if entry is None:
                index.insert([digest, doc_id, size])
            else:
                if entry[1] is None or doc_id is not None and doc_id > entry[1]:
                    entry[1] = doc_id
                entry[2] += size
        if limit and len(index) > limit:
            leaving = list(islice(index, limit // 2))
            for entry in leaving:
                index.delete(entry[0])
            yield _groups(leaving)
    entries = iter(index)
    while part := list(islice(entries, 50_000)):
        yield _groups(part)


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents with equal texts; the one with the largest id stays.

    Takes `doc_id` and `text`; other columns are ignored.  Texts are equal if
    they are identical once A-Z are in lower case; null counts as empty.
    Returns for each row `doc_id`, `keep_id`, `group_size` (rows with that
    text), `kept` and `text_sha256`.

    A null id counts as smaller than any other.  Repeated rows of one id count
    each in `group_size` and are kept or dropped together.
    """
    schema = "digest binary, keep_id long, group_size long"
    rows = materialise(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(_digests, "doc_id long, digest binary"),
        scratch_path(documents.sparkSession, "digests"))
    groups = (rows.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
              .mapInArrow(lambda x: _merge(x, LIVE_DIGESTS), schema)
              .repartition("digest")
              .mapInArrow(lambda x: _merge(x, None), schema))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the corpus."""
    return exact_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
