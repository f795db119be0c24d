"""Compress vectors into short codes by product quantisation in integers.

Vectors are cut into parts, and each part is replaced by the number of its
nearest entry in a codebook.  The parts are kept in blocks of neighbours along
a Hilbert curve, each with its bounding box and sum.  A box rules out most
entries for all of its parts at once; only those that remain are compared part
by part.  If just one remains, the block's sum is all that a round needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.joins import join_values
from segmentum.llm.memory import releases_memory
from segmentum.sources.storage import materialise, scratch_path

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors that are sorted together, and parts in a block.
CHUNK, BLOCK = 65_536, 64
#: Larger components could make a distance that has no room in 64 bits.
LARGEST = 2.0 ** 20
CHUNK_SCHEMA = "vec_ids array<long>, labels binary, values binary, orders binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each integer point (n, dimensions) along a Hilbert curve.

    Only order matters, so coordinates are first reduced to as many bits as
    fit into a 64-bit key.
    """
    points = points[:, :32]
    dimensions = points.shape[1]
    bits = min(16, 64 // dimensions)
    low = points.min(axis=0)
    spread = int((points - low).max())
    x = ((points - low) >> max(0, spread.bit_length() - bits)).astype(np.uint64).T.copy()
    levels = [np.uint64(1 << b) for b in range(bits - 1, -1, -1)]
    # Undo the turns and reflections of the curve from the largest cells down.
    for level in levels[:-1]:
        below = level - np.uint64(1)
        for row in x:
            swap = np.where(row & level, np.uint64(0), (x[0] ^ row) & below)
            x[0] ^= np.where(row & level, below, swap)
            row ^= swap
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in levels[:-1]:
        flip ^= np.where(x[-1] & level, level - np.uint64(1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << np.uint64(1) | row >> np.uint64(bit) & np.uint64(1)
    return key


@releases_memory
def _chunks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Integer parts of many vectors, and their order along the curve at each position."""
    def chunk(held):
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), parts, -1)
        values = np.floor(SCALE * vectors).astype(np.int64).transpose(1, 0, 2)
        orders = np.stack([np.argsort(hilbert_keys(x), kind="stable") for x in values]).astype(np.int32)
        values = np.take_along_axis(values, orders[:, :, None].astype(np.int64), axis=1).astype(np.int32)
        labels = pa.BufferOutputStream()
        with pa.ipc.new_stream(labels, pa.schema([table.schema.field("label")])) as writer:
            writer.write_table(table.select(["label"]))
        return pa.RecordBatch.from_arrays(
            [pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([labels.getvalue().to_pybytes()]),
             pa.array([values.tobytes()]), pa.array([orders.tobytes()])], ["vec_ids", "labels", "values", "orders"])

    held = []
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            held.append(batch.slice(start, CHUNK))
            if sum(map(len, held)) >= CHUNK:
                yield chunk(held)
                held = []
    if sum(map(len, held)):
        yield chunk(held)


def _read_chunks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            count = len(row["vec_ids"])
            yield (row, np.frombuffer(row["values"], np.int32).reshape(parts, count, -1).astype(np.int64),
                   np.frombuffer(row["orders"], np.int32).reshape(parts, count))


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point in each box, as (boxes, entries)."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def assign(values: np.ndarray, entries: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray | None]]:
    """Nearest entries of sorted parts, block by block.

    Yields the block, the entries on its shortlist, and for each part the place
    of its entry on that list, or None if there is one only.  Ties go to the
    first entry.
    """
    begins = np.arange(0, len(values), BLOCK)
    possible = shortlists(np.minimum.reduceat(values, begins), np.maximum.reduceat(values, begins), entries)
    for begin, allowed in zip(begins.tolist(), possible, strict=True):
        block, listed = slice(begin, begin + BLOCK), np.flatnonzero(allowed)
        if len(listed) == 1:
            yield block, listed, None
        else:
            distance = ((values[block, None] - entries[listed]) ** 2).sum(axis=2)
            yield block, listed, distance.argmin(axis=1)


@releases_memory
def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts nearest to each entry."""
    parts, entries, width = books.shape
    total = np.zeros((parts, entries, width + 1), np.int64)
    for _, values, _ in _read_chunks(batches, parts):
        for part in range(parts):
            sums = np.add.reduceat(values[part], np.arange(0, values.shape[1], BLOCK))
            for number, (block, listed, places) in enumerate(assign(values[part], books[part])):
                if places is None:
                    total[part, listed[0], 0] += len(values[part, block])
                    total[part, listed[0], 1:] += sums[number]
                else:
                    np.add.at(total[part, :, 0], listed[places], 1)
                    np.add.at(total[part, :, 1:], listed[places], values[part, block])
    places = np.argwhere(total[:, :, 0])
    for part, entry in places.tolist():
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * (width + 1)), pa.array([entry] * (width + 1)), pa.array(np.arange(width + 1)),
             pa.array(total[part, entry])], ["part", "entry", "component", "total"])


@releases_memory
def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Code and squared distance of every vector."""
    parts = len(books)
    for row, values, orders in _read_chunks(batches, parts):
        codes = np.zeros((values.shape[1], parts), np.uint8)
        error = np.zeros(values.shape[1], np.int64)
        for part in range(parts):
            for block, listed, places in assign(values[part], books[part]):
                found = listed[0 if places is None else places]
                codes[orders[part, block], part] = found
                error[orders[part, block]] += ((values[part, block] - books[part, found]) ** 2).sum(axis=1)
        labels = pa.ipc.open_stream(row["labels"]).read_all()["label"].combine_chunks()
        text = codes.tobytes().hex()
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["vec_ids"], pa.int64()), labels,
             pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()), pa.array(error)],
            ["vec_id", "label", "code", "error"])


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (parts, entries, width)."""
    ids = [r[0] for r in vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id")
           .limit(entries).collect()]
    rows = (vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .orderBy("vec_id").collect())
    return np.floor(SCALE * np.array([r.vector for r in rows])).astype(np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Give every vector a short code, and say how far it is from what the code stands for.

    Takes `vec_id`, `embedding` (an array of numbers) and `label`; other columns
    are ignored.  Components are multiplied by 256 and rounded down.  The
    vectors with the `entries` smallest ids (at most 256) start the codebooks.
    In each round every part goes to its nearest entry, and each entry moves to
    the mean of its parts, rounded down; ties go to the lower entry, and unused
    entries stay.  Returns for each row `vec_id`, `code` (two hexadecimal digits
    for each part), `error` (squared distance), `label_error` (errors of all
    vectors with an equal label, nulls being equal) and `codebooks_sha256`, the
    digest of the final entries as decimal numbers with commas between.

    Vectors are left out if they are null or empty, hold a null, NaN or infinite
    component or one beyond a million, or differ in length from the one with the
    smallest id.  Repeated rows count each; if rows of one id differ, the
    smallest vector starts the codebooks.  Rows without an id are coded too.
    Fails if vectors can't be cut into equal parts.
    """
    spark = vectors.sparkSession
    label = vectors.schema["label"].dataType.simpleString()
    schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                           "label").where(F.col("vector").isNotNull() & (F.size("vector") > 0) & usable))
    first = kept.where("vec_id is not null").agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    if first is None:
        return spark.createDataFrame([], schema)
    if first % parts:
        raise ValueError(f"vectors of {first} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == first)
    books = _first_codebooks(kept, parts, entries)
    chunks = materialise(kept.mapInArrow(lambda x: _chunks(x, parts), CHUNK_SCHEMA), scratch_path(spark, "vector-blocks"))
    for _ in range(rounds):
        # One row for each component of each entry.
        found = (chunks.mapInArrow(lambda x, books=books: _sums(x, books), "part long, entry long, component long, total long")
                 .groupBy("part", "entry", "component").agg(F.sum("total").alias("total")).toArrow())
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total[tuple(found[x].to_numpy() for x in ("part", "entry", "component"))] = found["total"].to_numpy()
        count = total[:, :, :1]
        books = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialise(
        chunks.mapInArrow(lambda x: _codes(x, books), f"vec_id long, label {label}, code string, error long")
        .select("vec_id", "code", "error", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")).alias("key")),
        scratch_path(spark, "vector-codes"))
    totals = coded.groupBy("key").agg(F.sum("error").alias("label_error"), F.count("*").alias("number"))
    return join_values(coded, totals, "key", "number").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings: 16 parts with 64 entries each."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
