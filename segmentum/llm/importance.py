"""Draw the documents of a corpus that are most like a set of target texts.

Each text is described by its runs of one to three words, hashed into buckets.
A bucket gains by how much more often it occurs in the target than in the
corpus; a document weighs the sum of its gains, and random noise makes the
highest scores a sample in proportion to these weights.

Documents share many lines.  So texts are cut at line feeds, the runs within
each distinct line are hashed once and count as often as the line occurs, and
only runs that cross from one line to the next belong to a document itself.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.joins import join_values
from segmentum.llm.memory import releases_memory
from segmentum.operators.reporting import number_in_order
from segmentum.sources.storage import materialise, scratch_path

BUCKETS, LONGEST_RUN = 10_000, 3
#: Words are made of 0-9, a-z and all characters outside ASCII.
NORMAL = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 or x == 10 else 32
               for x in range(256))
#: Texts whose lines are counted together, and words that are hashed together.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 2000, 200_000
POLYNOMIAL, TABLE_BYTES = 0xEDB88320, 64


def _shift_tables() -> np.ndarray:
    """What zero bytes after a text do to its CRC-32, for up to TABLE_BYTES of them.

    The effect of the four bytes of a checksum is independent of each other, so
    there are 4 * 256 values for each number of zero bytes.
    """
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ POLYNOMIAL, step >> 1).astype(np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(TABLE_BYTES):
        tables.append(tables[-1] >> 8 ^ step[tables[-1] & 255])
    return np.stack(tables)


_SHIFTS = _shift_tables()


def _shifted(sums: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums after `size` more zero bytes."""
    while True:
        now = np.minimum(size, TABLE_BYTES)
        sums = (_SHIFTS[now, 0, sums & 255] ^ _SHIFTS[now, 1, sums >> 8 & 255]
                ^ _SHIFTS[now, 2, sums >> 16 & 255] ^ _SHIFTS[now, 3, sums >> 24])
        size = size - now
        if not size.any():
            return sums


def hash_runs(words: list[bytes], owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of all runs of words joined by a space, for one run length after the other.

    Yields the place of each run's first word and its checksum.  Runs don't
    cross from one owner to the next.  A longer run's checksum follows from
    that of the shorter one and of the word that it adds.
    """
    own = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    spaced = _shifted(np.full(len(words), zlib.crc32(b" "), np.uint32), sizes) ^ own
    first, sums = np.arange(len(words)), own
    yield first, sums
    for length in range(1, LONGEST_RUN):
        keep = first + length < len(words)
        keep[keep] = owner[first[keep]] == owner[first[keep] + length]
        first, sums = first[keep], sums[keep]
        last = first + length
        sums = _shifted(sums, sizes[last] + 1) ^ spaced[last]
        yield first, sums


def _line_ends(line: bytes) -> list[bytes]:
    """The first two and last two words of a line, which all runs across its ends consist of."""
    words = line.split(None, LONGEST_RUN - 1)
    return words[:-1] + words[-1].rsplit(None, LONGEST_RUN - 1)[1 - LONGEST_RUN:] if len(words) == LONGEST_RUN else words


def _crossing_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Text and checksum of each run of words that crosses from one line to another."""
    words, text_of, line_of = [], [], []
    for number, lines in enumerate(texts):
        for line in lines if len(lines) > 1 else ():
            ends = _line_ends(line)
            line_of += [len(text_of)] * len(ends)
            text_of += [number] * len(ends)
            words += ends
    text_of, line_of = np.array(text_of, np.int64), np.array(line_of, np.int64)
    found = [(text_of[:0], np.zeros(0, np.uint32))]
    for length, (first, sums) in enumerate(hash_runs(words, text_of)):
        crosses = line_of[first] != line_of[first + length]
        found.append((text_of[first[crosses]], sums[crosses]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Some rows at a time, with the lines of each text that have words."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            texts = ((x.as_py() or b"").translate(NORMAL).split(b"\n") for x in part["text"])
            yield part, [[x for x in lines if x and not x.isspace()] for lines in texts]


@releases_memory
def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _texts(batches):
        found = Counter(x for lines in texts for x in lines)
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(xxhash.xxh3_128_digest, found), pa.binary()), pa.array(found, pa.binary()),
             pa.array(found.values(), pa.int64())], ["digest", "line", "times"])


@releases_memory
def _line_features(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Buckets of each distinct line; equal lines come one after the other."""
    def result(lines):
        digests, times, words = zip(*lines, strict=True)
        sizes = np.array([len(x) for x in words])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        runs = list(hash_runs([w for x in words for w in x], owner))
        of = np.concatenate([owner[first] for first, _ in runs])
        order = np.argsort(of, kind="stable")
        found = (np.concatenate([x for _, x in runs]) % buckets).astype(np.uint16)[order]
        ends = np.cumsum(np.bincount(of, minlength=len(sizes))).tolist()
        held = [found[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(times, pa.int64()),
                                           pa.array(sizes, pa.int64()), pa.array(held, pa.binary())],
                                          ["digest", "times", "words", "buckets"])

    rows = ((digest, line, times) for batch in batches
            for digest, line, times in zip(batch["digest"].to_pylist(), batch["line"], batch["times"].to_pylist(), strict=True))
    lines, held = [], 0
    for digest, same in groupby(rows, lambda x: x[0]):
        _, line, times = next(same)
        lines.append((digest, times + sum(x[2] for x in same), line.as_py().split()))
        held += len(lines[-1][2])
        if held >= WORDS_AT_ONCE:
            yield result(lines)
            lines, held = [], 0
    if lines:
        yield result(lines)


def _totals(found: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(found)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used].astype(np.int64))], ["bucket", "number"])


@releases_memory
def _count_lines(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets)
    for batch in batches:
        for times, found in zip(batch["times"].to_pylist(), batch["buckets"], strict=True):
            np.add.at(total, np.frombuffer(found.as_py(), np.uint16), times)
    yield _totals(total)


@releases_memory
def _count_crossing(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for _, texts in _texts(batches):
        total += np.bincount(_crossing_runs(texts)[1] % buckets, minlength=buckets)
    yield _totals(total)


@releases_memory
def _weigh_lines(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.frombuffer(x.as_py(), np.uint16) for x in batch["buckets"]]
        yield pa.RecordBatch.from_arrays(
            [batch["digest"], batch["times"], batch["words"], pa.array([len(x) for x in found], pa.int64()),
             pa.array([int(gains[x].sum()) for x in found], pa.int64())],
            ["digest", "times", "words", "features", "weight"])


@releases_memory
def _weigh_texts(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's own features, in a row without `digest`, and a row for each of its lines."""
    number = TaskContext.get().partitionId() << 33
    for part, texts in _texts(batches):
        of, sums = _crossing_runs(texts)
        weight = np.zeros(len(texts), np.int64)
        np.add.at(weight, of, gains[sums % len(gains)])
        rows = np.arange(number, number + len(texts))
        number += len(texts)
        counts = [Counter(x) for x in texts]
        digests = [xxhash.xxh3_128_digest(x) for lines in counts for x in lines]
        line_rows = np.repeat(rows, [len(x) for x in counts])
        nothing = [None] * len(digests)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(rows, line_rows)), pa.array(part["doc_id"].to_pylist() + nothing, pa.int64()),
             pa.array([None] * len(texts) + digests, pa.binary()),
             pa.array([1] * len(texts) + [n for x in counts for n in x.values()], pa.int64()),
             pa.array(np.bincount(of, minlength=len(texts)).tolist() + nothing, pa.int64()),
             pa.array(weight.tolist() + nothing, pa.int64())],
            ["row", "doc_id", "digest", "times", "features", "weight"])


def _bytes_of(documents: DataFrame, *columns) -> DataFrame:
    return documents.select(*columns, F.col("text").cast("binary").alias("text"))


def _distinct_lines(texts: DataFrame, buckets: int) -> DataFrame:
    """Every distinct line with words, how often it occurs, and its features."""
    lines = (texts.mapInArrow(_lines, "digest binary, line binary, times long")
             .repartition("digest").sortWithinPartitions("digest"))
    return materialise(
        lines.mapInArrow(lambda x: _line_features(x, buckets), "digest binary, times long, words long, buckets binary"),
        scratch_path(texts.sparkSession, "line-features"))


def _bucket_counts(texts: DataFrame, lines: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket, over all texts."""
    schema = "bucket long, number long"
    found = (lines.mapInArrow(lambda x: _count_lines(x, buckets), schema)
             .unionByName(texts.mapInArrow(lambda x: _count_crossing(x, buckets), schema))
             .groupBy("bucket").agg(F.sum("number").alias("number")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["number"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    whole, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw `percent` of the documents by their likeness to the target texts.

    Takes `doc_id` and `text` of the documents and `text` of the target; other
    columns are ignored.  Words have A-Z in lower case.  Returns for each row
    `doc_id`, `n_features` (runs of one to three words), `weight` (sum of their
    gains), `score` (weight with noise that `seed` and `doc_id` determine) and
    `rank`, from 1 for the highest score; null for documents that aren't drawn.
    Ties go to the smaller `doc_id`.  Only documents with at least `least_words`
    words can be drawn.  `buckets` may be at most 65,536.

    Null texts count as empty and weigh 0.  Repeated rows are drawn one by one.
    Rows without an id all have the same noise.
    """
    spark = documents.sparkSession
    texts, wanted = _bytes_of(documents, F.col("doc_id").cast("long").alias("doc_id")), _bytes_of(target)
    lines = _distinct_lines(texts, buckets)
    gains = bucket_gains(_bucket_counts(texts.select("text"), lines, buckets),
                         _bucket_counts(wanted, _distinct_lines(wanted, buckets), buckets))
    weighed = materialise(
        lines.mapInArrow(lambda x: _weigh_lines(x, gains),
                         "digest binary, times long, words long, features long, weight long"),
        scratch_path(spark, "line-weights"))
    rows = materialise(
        texts.mapInArrow(lambda x: _weigh_texts(x, gains),
                         "row long, doc_id long, digest binary, times long, features long, weight long"),
        scratch_path(spark, "text-lines"))

    values = weighed.select("digest", F.col("times").alias("all_times"), "words", F.col("features").alias("line_features"),
                            F.col("weight").alias("line_weight"))
    joined = join_values(rows.where("digest is not null").select("row", "digest", "times"), values, "digest", "all_times")
    times = F.col("times")
    parts = (rows.where("digest is null").select("row", "doc_id", F.lit(0).cast("long").alias("words"), "features", "weight")
             .unionByName(joined.select("row", F.lit(None).cast("long").alias("doc_id"), (times * F.col("words")).alias("words"),
                                        (times * F.col("line_features")).alias("features"),
                                        (times * F.col("line_weight")).alias("weight"))))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                       .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 2.0**32)))
    scored = materialise(
        parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("words").alias("words"),
                                 F.sum("features").alias("n_features"), F.sum("weight").alias("weight"))
        .select("row", "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                (F.col("words") >= least_words).alias("eligible")),
        scratch_path(spark, "scored-texts"))
    drawn = percent * scored.where("eligible").count() // 100
    ranked = number_in_order(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("row")], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the corpus by its likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
