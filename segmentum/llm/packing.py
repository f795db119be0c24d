"""Pack tokenized documents into training sequences with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.encoding import byte_encoder
from segmentum.llm.memory import releases_memory
from segmentum.sources.storage import materialise, scratch_path

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Tokens that one task packs at a time; each such shard wastes at most about
#: one sequence in two thousand.
SHARD_TOKENS = 4_000_000
#: Fillings tried for a sequence, and steps of the search for each sequence.
FILLINGS, STEPS = 3, 4
#: Equally long pieces among which one is sought that a sequence does not hold yet.
CHOICE = 50


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each size, largest first, into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for size in sorted(sizes, reverse=True):
        fitting = rooms >> size
        if fitting:
            room = size + _lowest(fitting)
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(size)
        else:
            room, number = capacity, len(bins)
            bins.append([size])
        room -= size
        if room:
            by_room.setdefault(room, []).append(number)
            rooms |= 1 << room
    return bins


class _Stock:
    """How many items of each size are left, also as bits to search quickly."""

    def __init__(self, sizes: list[int], capacity: int):
        self.capacity, self.count = capacity, [0] * (capacity + 1)
        self.bits = self.mirrored = 0
        self.left = 0
        self.add(sizes)

    def add(self, sizes: list[int]) -> None:
        for size in sizes:
            self.count[size] += 1
            self.left += 1
            self.bits |= 1 << size
            self.mirrored |= 1 << (self.capacity - size)

    def take(self, sizes: list[int]) -> None:
        for size in sizes:
            self.count[size] -= 1
            self.left -= 1
            if not self.count[size]:
                self.bits ^= 1 << size
                self.mirrored ^= 1 << (self.capacity - size)

    def _pair(self, room: int) -> list[int]:
        """Two items that fill the room exactly, the larger one largest."""
        both = self.bits & (self.mirrored >> (self.capacity - room)) & ((1 << room) - 1)
        while both:
            size = both.bit_length() - 1
            if size * 2 != room or self.count[size] > 1:
                return [size, room - size]
            both ^= 1 << size
        return []

    def fillings(self, room: int) -> list[list[int]]:
        """Ways to fill the room, those that no other one dominates first.

        One item that fits exactly dominates everything else: whatever stood in
        its place could go where the item goes.  After it come exact pairs and
        triples with large items, then the closest that best fit finds.
        """
        if not room:
            return [[]]
        if self.bits >> room & 1:
            return [[room]]
        found = [pair] if (pair := self._pair(room)) else []
        sizes = self.bits & ((1 << room) - 1)
        tries = 0
        while sizes and len(found) < FILLINGS and tries < 4 * FILLINGS:
            size = sizes.bit_length() - 1
            sizes ^= 1 << size
            tries += 1
            self.take([size])
            if pair := self._pair(room - size):
                found.append([size, *pair])
            self.add([size])
        if not found:
            closest: list[int] = []
            while small := self.bits & ((1 << (room + 1)) - 1):
                closest.append(small.bit_length() - 1)
                self.take(closest[-1:])
                room -= closest[-1]
            self.add(closest)
            found = [closest]
        return found


def complete_bins(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack sizes into few bins by bin completion.

    A branch-and-bound search fills one bin after the other around the largest
    item left.  Best fit gives the first solution.  A branch ends once its
    waste leaves no way to use fewer bins than the best solution so far, and
    the search ends at the lower bound or after a number of steps in
    proportion to the bins.
    """
    best = best_fit(sizes, capacity)
    total = sum(sizes)
    bound = max(-(-total // capacity), sum(2 * x > capacity for x in sizes))
    steps = STEPS * len(best)
    stock, bins, wastes, choices = _Stock(sizes, capacity), [], [0], []
    while len(best) > bound and steps:
        steps -= 1
        if not stock.left:
            best = list(bins)
        allowed = (len(best) - 1) * capacity - total
        if stock.left and len(choices) == len(bins):
            largest = stock.bits.bit_length() - 1
            stock.take([largest])
            choices.append([[largest, *x] for x in reversed(stock.fillings(capacity - largest))])
            stock.add([largest])
        # Take the next filling that does not waste too much, or go back.
        while choices and len(choices) > len(bins):
            if not choices[-1]:
                choices.pop()
                if not bins:
                    return best
                stock.add(bins.pop())
                wastes.pop()
                continue
            filling = choices[-1].pop()
            waste = wastes[-1] + capacity - sum(filling)
            # The last bin may stay open, its room is no waste yet.
            if waste <= allowed:
                stock.take(filling)
                bins.append(filling)
                wastes.append(waste)
        if not stock.left and len(bins) >= len(best):
            choices.append([])
    return best


@releases_memory
def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids into pieces; only the first may be short."""
    encoder, end = byte_encoder(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.slice(begin, 500)
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                ids += end
                start, stop = 0, (len(ids) // 4 - 1) % length + 1
                for piece in range(-(-len(ids) // (4 * length))):
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
                    start, stop = stop, stop + length
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def _pack(table: pa.Table, length: int) -> pa.Table:
    """Place all pieces of a shard."""
    sizes = table["length"].to_numpy()
    rows: dict[int, list[int]] = {}
    for row in np.argsort(table["place"].to_numpy(), kind="stable").tolist():
        rows.setdefault(int(sizes[row]), []).append(row)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fillings = complete_bins(sizes.tolist(), length)
    # Equal documents are equally long and so are placed one after the other; in
    # random order their sequences lie apart.  A sequence takes two of them only
    # if no other document is as long.
    crcs = table["ids_crc32"].to_numpy()
    for number, filling in zip(np.random.default_rng(0).permutation(len(fillings)).tolist(), fillings, strict=True):
        at, held = 0, set()
        for size in filling:
            stock = rows[size]
            place = next((i for i in range(-1, -1 - min(len(stock), CHOICE), -1) if crcs[stock[i]] not in held), -1)
            row = stock.pop(place)
            held.add(crcs[row])
            sequence[row], offset[row] = number, at
            at += size
    if len(sizes):
        sequence += table["shard"][0].as_py() << 32
    return (table.drop(["shard", "place"]).append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offset)))


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID, with_ids: bool = False, in_order: bool = False) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most `length`.

    Takes `doc_id` and `text`; other columns are ignored.  `tokenizer` is the
    path of a byte-level tokenizer file of the `tokenizers` library, at the same
    place on all machines.  Each document's ids are followed by `end_id`.  Only
    documents longer than a sequence are cut.  Returns a row for each piece:
    `doc_id`, `piece`, `start` (ids of the document before it), `length`,
    `ids_crc32` (of its ids as little-endian unsigned 32-bit integers), `ids`
    (those bytes, null unless `with_ids`), `sequence_id` and `offset` (its place
    in that sequence, without gaps).

    With `in_order`, sequences keep to the order of the rows: each run of about
    four million tokens is packed by itself.  Otherwise rows are dealt at random.

    Null texts count as empty and take one token.  Repeated rows and rows
    without an id are packed like any other.
    """
    spark = documents.sparkSession
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = materialise(
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(lambda x: _pieces(x, tokenizer, length, end_id, with_ids), schema),
        scratch_path(spark, "pieces"))
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(tokens / SHARD_TOKENS))
    place = F.xxhash64("doc_id", "piece", "ids_crc32")
    shard = F.pmod("place", F.lit(shards))
    if in_order:
        # Rows of one file are numbered in order; the number of the file comes first.
        row = F.monotonically_increasing_id()
        rows = max(1, pieces.count() // shards)
        shard = F.shiftright(row, 33) * 4096 + F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / rows)
    return (pieces.withColumn("place", place).withColumn("shard", shard)
            .groupBy("shard").applyInArrow(lambda x: _pack(x, length), schema + ", sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus packed into sequences of 2,048 tokens of the byte-level tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer).drop("ids")
