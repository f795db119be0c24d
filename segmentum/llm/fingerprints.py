"""Document fingerprints from the content words that follow common words.

The most common words of a corpus (anchors) stand between content words in
running text, but hardly ever in menus and boilerplate.  Each anchor and the next
two content words form a signature (SpotSigs).  A fingerprint is the set of a
text's signatures; edits change only the signatures they touch.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentum.llm.memory import releases_memory
from segmentum.llm.words import chain, hash_terms, split_words
from segmentum.sources.storage import materialise, scratch_path

CHAIN_WORDS = 2
#: Common words are the most frequent ones that make up this share of all words,
#: as far as each is at least one in so many words; there are never more than that.
COMMON_SHARE, COMMON_ONE_IN = 1 / 3, 1000
#: After so many words without an anchor, each word starts a signature itself.
LONGEST_GAP = 12
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 1_000_000
#: Ranges of ids that a document is matched with its neighbour in.
RANGES_PER_PARTITION = 4


@releases_memory
def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a task's texts."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def result():
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "number"])

    for batch in batches:
        for start in range(0, len(batch), 1000):
            found = [hash_terms(split_words(x.as_py())) for x in batch["text"].slice(start, 1000)]
            new, numbers = np.unique(np.concatenate(found), return_counts=True)
            words, place = np.unique(np.append(words, new), return_inverse=True)
            counts = np.bincount(place, np.append(counts, numbers), len(words)).astype(np.int64)
            if len(words) > COUNTED_WORDS:
                yield result()
                words, counts = words[:0], counts[:0]
    yield result()


def common_words(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that are common in the texts of `documents`."""
    counts = materialise(
        documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(_word_counts, "word long, number long")
        .groupBy("word").agg(F.sum("number").alias("number")), scratch_path(documents.sparkSession, "word-counts"),
        compression="zstd")
    total = counts.agg(F.sum("number")).first()[0] or 0
    found = counts.where(F.col("number") * COMMON_ONE_IN >= total).toArrow()
    words, numbers = (found[x].to_numpy().astype(np.int64) for x in ("word", "number"))
    order = np.lexsort((words, -numbers))
    words, numbers = words[order], numbers[order]
    return np.sort(words[np.cumsum(numbers) - numbers < total * COMMON_SHARE].view(np.uint64))


def signatures(text: bytes | None, common: np.ndarray) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text, given the hashes of common words.

    A text without any chain has its whole word sequence as its only signature;
    a text without words has none.
    """
    return _signatures_of_terms(hash_terms(split_words(text)), common)


def _signatures_of_terms(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(hashes):
        return np.zeros(0, np.uint32)
    anchor, place = np.isin(hashes, common), np.arange(len(hashes))
    since = place - np.maximum.accumulate(np.where(anchor, place, -1))
    content, starts = np.flatnonzero(~anchor), np.flatnonzero(anchor | (since > LONGEST_GAP))
    following = np.searchsorted(content, starts, "right")
    whole = following + CHAIN_WORDS <= len(content)
    starts, following = starts[whole], following[whole]
    if len(starts):
        found = chain([hashes[starts], *(hashes[content[following + i]] for i in range(CHAIN_WORDS))])
    else:
        found = chain([hashes[i:i + 1] for i in range(len(hashes))])
    return np.unique((found >> np.uint64(32)).astype(np.uint32))


def encode(found: np.ndarray) -> str:
    """Signatures as text: Base64 of little-endian unsigned 32-bit integers."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted signature sets, or 0 if below `least`.

    Sets whose sizes differ too much to reach `least` are not compared.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (small + large - common)
    return found if found >= least else 0.0


@releases_memory
def _compare(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document and its edit with the row after it.

    Rows come range by range; each range ends with a copy of the document that
    follows its last one, marked `closing`.
    """
    def rows():
        for batch in batches:
            columns = [batch[x].to_pylist() for x in ("range", "closing", "doc_id")]
            for number, closing, doc_id, text in zip(*columns, batch["text"], strict=True):
                text = text.as_py() or ""
                terms = hash_terms(split_words(text.encode()))
                yield number, closing, doc_id, text, terms, _signatures_of_terms(terms, common)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def result(found):
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)], names)

    found = []
    for (number, closing, doc_id, text, terms, own), (other, _, _, following, _, next_own) in pairwise(rows()):
        if closing or number != other:
            continue
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        # Terms before the last space that is kept are those of the text.
        start = text.rfind(" ", 0, len(text) - cut) + 1
        same = terms[:len(terms) - len(split_words(text[start:].encode()))]
        changed = _signatures_of_terms(np.append(same, hash_terms(split_words(edited[start:].encode()))), common)
        found.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), encode(own), encode(changed),
                      likeness(own, changed), likeness(own, next_own)))
        if len(found) == 1000:
            yield result(found)
            found = []
    if found:
        yield result(found)


def fingerprint_documents(documents: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """Fingerprint every text, and test the fingerprint on an edited text.

    Takes `doc_id` and `text`; other columns are ignored.  `common` are the
    `common_words` to use, by default those of the documents.  The edited text has
    its last third replaced by as much of the beginning of the next document,
    in descending order of `doc_id`; the first follows the last.  Returns
    `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    `near_edited` and `near_next`: how alike the fingerprint is to that of the
    edited text and of the next document.

    Null texts count as empty; the fingerprints of two texts without words are
    alike.  Rows of equal id are in order of their texts.  Null ids count as
    -1 when the next document is sought.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text",
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("order"))
    count = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges need no exact ids; the order within them does.
    rows = rows.withColumn("near", F.col("order").cast("double"))
    cuts = rows.approxQuantile("near", [i / count for i in range(1, count)], 0.1 / count)
    bounds = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    ranged = (Bucketizer(splits=bounds, inputCol="near", outputCol="range").transform(rows)
              .withColumn("range", F.col("range").cast("int")))
    # The first document of each range also closes the range that comes before it.
    firsts = sorted(ranged.groupBy("range").agg(F.max("order")).collect())
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    if not firsts:
        return spark.createDataFrame([], schema)
    common = common_words(documents) if common is None else common
    closes = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    closes = spark.createDataFrame(list(closes.items()), "order long, closes int")
    places = F.array(F.struct("range", F.lit(False).alias("closing")))
    closing = F.array(F.struct(F.col("closes").alias("range"), F.lit(True).alias("closing")))
    return (ranged.join(F.broadcast(closes), "order", "left")
            .select("doc_id", "text", "order",
                    F.inline(F.when(F.col("closes").isNull(), places).otherwise(F.concat(places, closing))))
            .repartition("range").sortWithinPartitions("range", "closing", F.desc("order"), "text")
            .mapInArrow(lambda x: _compare(x, common), schema))
