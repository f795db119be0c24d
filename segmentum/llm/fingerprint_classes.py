"""Near-duplicate classes of a corpus by the signatures of its fingerprints.

Two documents are linked if their signature sets have a wanted Jaccard
similarity.  Such sets also share one of their rarest signatures, so only these
are joined (a prefix filter), and only between sets of similar length.  How many
of them two documents share bounds their similarity; pairs that can still reach
it are compared on their full sets.  Linked documents form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentum.llm.components import connected_components
from segmentum.llm.fingerprints import common_words, fingerprint_documents, signatures
from segmentum.llm.memory import releases_memory
from segmentum.llm.near_duplicates import BROADCAST_IDS, confirmed_pairs, find_groups, only_documents
from segmentum.sources.storage import materialise, scratch_path

#: Signatures are ordered by their frequency in about so many documents, and so
#: many of the most frequent ones are told apart.  Any order gives the same
#: classes; one by frequency gives the fewest pairs.
COUNTED_DOCUMENTS, COMMON_SIGNATURES = 20_000, 100_000
#: Documents with a signature in common are paired one by one up to this number;
#: beyond it they are compared with a central document first.
PAIRED_DOCUMENTS = 100


@releases_memory
def _signature_sets(batches: Iterator[pa.RecordBatch], common_terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = [signatures(x.as_py(), common_terms).view(np.int32) for x in part["text"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.list_(pa.int32()))],
                                             ["doc_id", "signatures"])


def length_partitions(longest: int, percent: int) -> np.ndarray:
    """Smallest length of each partition of sets.

    Sets of the wanted similarity are in the same partition or in adjacent ones.
    """
    starts = [1]
    while starts[-1] <= longest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def _rarest(batches: Iterator[pa.RecordBatch], common: np.ndarray, counts: np.ndarray,
            percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest signatures of each set, one of which any similar set shares."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            sizes = np.diff(part["signatures"].offsets.to_numpy()).astype(np.int64)
            found = part["signatures"].flatten().to_numpy().view(np.uint32)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
            often = np.where(common[at] == found, counts[at], 0)
            order = np.sort((owner << 48 | often << 32).astype(np.uint64) | found)
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = place <= (sizes - -(-sizes * percent // 100))[owner]
            owner, found = owner[kept], order[kept].astype(np.uint32)
            lengths = np.searchsorted(length_partitions(sizes.max(initial=1), percent), sizes, "right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int32)), part["doc_id"].take(pa.array(owner)),
                 pa.array(sizes[owner].astype(np.int32)), pa.array(lengths[owner].astype(np.int32))],
                ["signature", "doc", "size", "length"])


def _signature_counts(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent signatures in ascending order, and their counts."""
    step = max(1, sets.count() // COUNTED_DOCUMENTS)
    found = (sets.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
             .select(F.explode("signatures").alias("signature")).groupBy("signature").count()
             .where("count > 1").orderBy(F.desc("count"), "signature").limit(COMMON_SIGNATURES).toArrow())
    common = np.append(found["signature"].to_numpy().astype(np.int32).view(np.uint32), np.uint32(0))
    counts = np.append(np.minimum(found["count"].to_numpy(), 2**16 - 1), 0).astype(np.int64)
    order = np.argsort(common, kind="stable")
    return common[order], counts[order]


def _possible_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share enough of their rarest signatures to be similar.

    Signatures that two sets share are among the rarest of both, or else among
    the others of the set whose rarest end first.
    """
    left = members.select("bucket", F.col("doc").alias("a"), F.col("size").alias("size_a"), F.col("home").alias("home_a"))
    right = members.select("bucket", F.col("doc").alias("b"), F.col("size").alias("size_b"), F.col("home").alias("home_b"))
    longer = F.greatest("size_a", "size_b")
    others = F.ceil(longer * percent / 100) - 1
    return (left.join(right, "bucket").where("a < b and (home_a or home_b)")
            .where(F.least("size_a", "size_b") * 100 >= longer * percent)
            .groupBy("a", "b", "size_a", "size_b").count()
            .where((F.col("count") + others) * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent)
            .select("a", "b").distinct())


def linked_documents(documents: DataFrame, percent: int = 80, common_terms: np.ndarray | None = None) -> DataFrame:
    """Class of every document that is linked to another one, as `doc`, `group`."""
    spark = documents.sparkSession
    common_terms = common_words(documents) if common_terms is None else common_terms
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sets = materialise(texts.where("doc_id is not null")
                       .mapInArrow(lambda x: _signature_sets(x, common_terms), "doc_id long, signatures array<int>").where("size(signatures) > 0"),
                       scratch_path(spark, "signatures"), compression="zstd")
    common, counts = _signature_counts(sets)
    together = Window.partitionBy("signature")
    shared = (sets.mapInArrow(lambda x: _rarest(x, common, counts, percent),
                              "signature int, doc long, size int, length int")
              .withColumn("low", F.min("doc").over(together)).withColumn("high", F.max("doc").over(together))
              .where("low != high"))
    # Each partition of lengths also meets the next shorter one.
    placed = (shared.select("signature", "doc", "size", "length", F.explode(F.array(F.lit(0), F.lit(1))).alias("up"))
              .select(F.xxhash64("signature", F.col("length") + F.col("up")).alias("bucket"), "doc",
                      F.col("size").cast("long").alias("size"), (F.col("up") == 0).alias("home")))
    members = materialise(placed.withColumn("crowd", F.count("*").over(Window.partitionBy("bucket")))
                          .where("crowd > 1"), scratch_path(spark, "members"), compression="zstd")
    pairs = materialise(_possible_pairs(members.where(F.col("crowd") <= PAIRED_DOCUMENTS), percent),
                        scratch_path(spark, "pairs"))
    crowded = members.where(F.col("crowd") > PAIRED_DOCUMENTS).select("bucket", "doc", "size")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(crowded.select("doc")).distinct()
    full = materialise(only_documents(sets, wanted).select("doc_id", F.col("signatures").cast("array<long>").alias("shingles")),
                       scratch_path(spark, "sets"), compression="zstd")
    links = confirmed_pairs(pairs, full, percent)
    if not crowded.isEmpty():
        groups = find_groups(spark, crowded, full, percent)
        links = links.unionByName(groups.select(F.col("group").alias("a"), F.col("doc").alias("b")))
    return connected_components(links)


def with_classes(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Add `class_id` to rows with a `doc_id`; unlinked documents are their own class."""
    classes = linked.select(F.col("doc").alias("doc_id"), F.col("group").alias("class_id"))
    if classes.count() <= BROADCAST_IDS:
        classes = F.broadcast(classes)
    return (rows.join(classes, "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id")))


def fingerprint_classes(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Class of near duplicates of every document in the corpus.

    Takes `doc_id` and `text`; other columns are ignored.  Two documents are
    linked if the Jaccard similarity of their signature sets is at least
    `percent` / 100.  Returns for each row `doc_id` and `class_id`, the smallest
    id that can be reached over links.

    Texts without words and rows without an id have no links.  Repeated rows of
    one id have one class.
    """
    return with_classes(documents.select(F.col("doc_id").cast("long")), linked_documents(documents, percent))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the corpus, with the class of near duplicates of each document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    common = common_words(documents)
    return with_classes(fingerprint_documents(documents, common), linked_documents(documents, common_terms=common))
