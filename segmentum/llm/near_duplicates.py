"""Near-duplicate documents by SuperMinHash signatures.

Each document's set of word shingles gets a SuperMinHash signature.  Documents
that agree on a whole band of the signature share a bucket and become
candidates; a candidate pair is linked only if its full sets are similar
enough.  Linked documents form groups.

Each bucket first compares its members with one document only, its most central
one.  That joins the copies of a text at a cost in proportion to their number.
Buckets whose other members still belong to several groups are then compared
in blocks of bounded size that are spread over tasks; only the links come out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.components import connected_components
from segmentum.llm.memory import releases_memory
from segmentum.llm.words import STEP, mix, shingles
from segmentum.sources.storage import materialise, scratch_path

SHINGLE_WORDS = 5
#: A pair of just the wanted similarity shares no band with this probability at
#: most, and a signature has about so many positions.
MISSED, POSITIONS = 0.00004, 256
#: Shingles whose signatures are computed together, which bounds memory.
SHINGLES_AT_ONCE = 50_000
#: Documents in a block of comparisons.
BLOCK_DOCUMENTS = 512
#: Pairs are ruled out if their signatures agree in fewer positions than expected
#: at the wanted similarity, by so many standard deviations.
DEVIATIONS = 4.5
#: Up to so many document ids (16 MB) are sent to every executor as a filter.
BROADCAST_IDS = 1_000_000


def super_min_hash(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """SuperMinHash signatures of several sets, as an array of one row per set.

    `elements` holds the 64-bit hashes of the sets' members one set after the
    other.  Every member walks through its own random permutation of the
    signature's positions; at step i it offers the value i + random to the next
    position.  All members take their steps together, and a set is finished
    when each of its positions has a value below i + 1, since later steps only
    offer larger ones.  Positions of an empty set keep the largest integer.
    """
    signature = np.full(len(sizes) * length, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = None
    for step in range(length):
        if not len(owner):
            break
        drawn = mix(elements + np.uint64(int(STEP) * (step + 1) % 2**64))
        value = (drawn >> np.uint64(32)) | np.uint64(step << 32)
        chosen = (step + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(length - step))
                          >> np.uint64(32)).astype(np.int64))
        if order is None:
            position = chosen
        else:
            rows = np.arange(len(owner))
            position = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[:, step]
        np.minimum.at(signature, owner * length + position, value)
        unfinished = signature.reshape(-1, length).max(axis=1) >= np.uint64((step + 1) << 32)
        stay = unfinished[owner]
        elements, owner = elements[stay], owner[stay]
        if order is None:
            order = np.tile(np.arange(length, dtype=np.uint16), (len(owner), 1))
            order[np.arange(len(owner)), chosen[stay]] = 0
        elif not stay.all():
            order = order[stay]
    return signature.reshape(-1, length)


def band_shape(percent: int) -> tuple[int, int]:
    """Rows in a band and number of bands for a wanted similarity.

    Longer bands are shared by fewer unlike documents, so they are as long as
    the signature allows at the accepted rate of missed pairs.
    """
    if percent >= 100:
        return POSITIONS, 1
    shapes = [(rows, math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** rows))) for rows in range(1, 33)]
    return max((x for x in shapes if x[0] * x[1] <= POSITIONS), default=shapes[0])


def _band_keys(signatures: np.ndarray, rows: int, count: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signatures.reshape(len(signatures), count, rows)
    keys = np.tile(np.arange(1, count + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(rows):
        keys = mix(keys * STEP + bands[:, :, row])
    return keys.view(np.int64)


@releases_memory
def _fingerprint(batches: Iterator[pa.RecordBatch], rows: int, count: int) -> Iterator[pa.RecordBatch]:
    """Size, content key and band keys of each document's shingle set."""
    def result(ids, sets):
        sizes = np.array([len(x) for x in sets])
        keys = _band_keys(super_min_hash(np.concatenate(sets), sizes, rows * count), rows, count)
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(0, keys.size + 1, count), pa.int32()), pa.array(keys.ravel()))
        contents = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(contents, pa.binary()), lists],
            ["doc_id", "n_shingles", "content", "bands"])

    for batch in batches:
        ids, sets, held = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            sets.append(shingles(text.as_py(), SHINGLE_WORDS))
            held += len(sets[-1])
            if held >= SHINGLES_AT_ONCE:
                yield result(ids, sets)
                ids, sets, held = [], [], 0
        if ids:
            yield result(ids, sets)


@releases_memory
def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets = [shingles(x.as_py(), SHINGLE_WORDS).view(np.int64) for x in part["text"]]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def only_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is in `ids`, which is broadcast only if it is small."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.join(ids, "doc_id", "left_semi")


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets have the wanted similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"),
                    (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common")))
            .select("a", "b"))


def _compare_all(table: pa.Table, percent: int) -> pa.Table:
    """Links within a block of documents, or between two blocks.

    Signatures rule out most pairs; the rest are compared on their full sets
    unless a link is already known to join their groups.
    """
    docs, blocks = table["doc"].to_numpy(), table["block"].to_numpy()
    groups = table["group"].to_numpy().copy()
    sets = [x.values.to_numpy().view(np.uint64) for x in table["shingles"]]
    sizes = np.array([len(x) for x in sets])
    # A few sets at a time, since signing needs far more memory than the sets.
    parts = np.split(np.arange(len(sets)), np.flatnonzero(np.diff(np.cumsum(sizes) // SHINGLES_AT_ONCE)) + 1)
    signs = np.concatenate([
        super_min_hash(np.concatenate([sets[i] for i in part]), sizes[part], POSITIONS).astype(np.uint32)
        for part in parts])
    least = percent / 100
    expected = POSITIONS * least - DEVIATIONS * (POSITIONS * least * (1 - least)) ** 0.5
    within = table["low"][0] == table["high"][0]
    links = []
    for at in range(1, len(docs)):
        alike = np.count_nonzero(signs[:at] == signs[at], axis=1) >= expected
        alike &= groups[:at] != groups[at]
        if not within:
            alike &= blocks[:at] != blocks[at]
        for other in np.flatnonzero(alike).tolist():
            if groups[other] == groups[at]:
                continue
            common = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
            if common * 100 >= percent * (sizes[at] + sizes[other] - common):
                links.append((docs[other], docs[at]))
                groups[groups == groups[at]] = groups[other]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found.min(axis=1), "b": found.max(axis=1)})


def find_groups(spark: SparkSession, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Group id for every document of `members` (bucket, doc, size) with a link."""
    # The document that shares most buckets with others is closest to them all,
    # so one comparison with it settles most members of a bucket.
    crowds = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    central = members.join(crowds, "bucket").groupBy("doc").agg(F.sum("crowd").alias("popularity"))
    pivots = (members.join(central, "doc").groupBy("bucket")
              .agg(F.max(F.struct("popularity", "doc", "size")).alias("pivot")))
    placed = materialise(
        members.join(pivots, "bucket").where(F.col("doc") != F.col("pivot.doc"))
        .select("bucket", "doc", "size", F.col("pivot.doc").alias("pivot"), F.col("pivot.size").alias("pivot_size")),
        scratch_path(spark, "pivots"))
    pairs = (placed.where(F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * percent)
             .select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct())
    groups = connected_components(confirmed_pairs(pairs, sets, percent))

    # Where a bucket still has several groups besides its pivot, compare them.
    grouped = placed.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    open_buckets = (grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"))
                    .where("least != most").select("bucket"))
    rest = materialise(grouped.join(open_buckets, "bucket", "left_semi").select("pivot", "doc", "group").distinct(),
                       scratch_path(spark, "undecided"))
    counts = rest.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    block, other = F.pmod(F.xxhash64("doc"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    further = (rest.join(counts, "pivot").select("pivot", "doc", "group", block.alias("block"), other.alias("other"))
               .select("pivot", "doc", "group", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))
               .join(sets.withColumnRenamed("doc_id", "doc"), "doc")
               .groupBy("pivot", "low", "high").applyInArrow(lambda x: _compare_all(x, percent), "a long, b long"))
    return connected_components(further.unionByName(groups.select(F.col("group").alias("a"), F.col("doc").alias("b"))))


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Takes `doc_id` and `text`; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z in lower case.  Two documents are
    linked if their sets of five-word shingles have a Jaccard similarity of at
    least `percent` / 100.  Returns for each row `doc_id`, `n_shingles` (size
    of its set), `component_id` (smallest id that can be reached over links)
    and `kept` (whether it is that document).

    Null texts and texts without words have an empty set and no links.  Rows
    without an id have no links, a null `component_id` and are kept.  Repeated
    rows of one id have one component and are kept or dropped together.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    rows, count = band_shape(percent)
    prints = materialise(
        texts.mapInArrow(lambda x: _fingerprint(x, rows, count), "doc_id long, n_shingles long, content binary, bands array<long>"),
        scratch_path(spark, "signatures"))
    # Equal sets are one node from here on, named after their smallest id.
    usable = prints.where("content is not null and doc_id is not null")
    nodes = usable.groupBy("content").agg(F.min("doc_id").alias("node"))
    buckets = (usable.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"])
               .select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"),
                       F.explode("bands").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    members = materialise(
        buckets.join(shared.where("low != high").select("bucket"), "bucket", "left_semi")
        .select("bucket", "doc", "size"), scratch_path(spark, "buckets"))
    candidates = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = materialise(
        only_documents(texts, candidates).mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"),
        scratch_path(spark, "shingles"))
    groups = find_groups(spark, members, sets, percent)
    labels = (nodes.join(groups.withColumnRenamed("doc", "node"), "node", "left")
              .select("content", F.coalesce("group", "node").alias("component_id")))
    own = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (prints.drop("bands").join(labels, "content", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
