"""Token ids of a corpus in grammar-compressed files that allow random access.

The files are Parquet tables of shards.  A shard holds the ids of about a
million tokens of consecutive documents as symbols of a grammar: frequent pairs
of symbols were replaced by new symbols, again and again (Re-Pair).  The rules
and the number of ids that each one stands for are stored with it, so that any
range of ids can be decoded on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentum.llm.encoding import part_encoder
from segmentum.llm.memory import releases_memory
from segmentum.sources.storage import scratch_path

END_ID = 1
SHARD_TOKENS = 1_000_000
#: Rounds of replacement, rules added in a round, and the least count of a pair.
ROUNDS, ROUND_RULES, LEAST_COUNT = 8, 1500, 40
COUNTER_BITS = 20
SHARD_SCHEMA = ("part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "terminals long, rules binary, rule_lengths binary, symbols binary, symbol_bytes int")


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs to replace in one round, as arrays of left and right symbols.

    Pairs are first counted by hash, which can only overrate them; those in full
    enough cells are then counted exactly.  No symbol is on the left of one
    chosen pair and on the right of another, so occurrences never overlap.
    """
    left, right = symbols[:-1], symbols[1:]
    cell = (left * 0x9E3779B1 + right * 0x85EBCA6B) >> 7 & ((1 << COUNTER_BITS) - 1)
    counts = np.bincount(cell, minlength=1 << COUNTER_BITS)
    full = np.sort(counts[counts >= LEAST_COUNT])
    least = full[-ROUND_RULES] if len(full) > ROUND_RULES else LEAST_COUNT
    often = counts[cell] >= least
    pairs, number = np.unique(left[often] << 32 | right[often], return_counts=True)
    lefts, rights, chosen = set(), set(), []
    for pair, count in sorted(zip(pairs.tolist(), number.tolist(), strict=True), key=lambda x: (-x[1], x[0])):
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if count >= LEAST_COUNT and a != b and a not in rights and b not in lefts:
            lefts.add(a)
            rights.add(b)
            chosen.append(pair)
    chosen = np.array(chosen, np.int64)
    return chosen >> 32, chosen & 0xFFFFFFFF


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: number of terminals, rules (n, 2), their lengths, and symbols."""
    symbols = ids.astype(np.int64)
    terminals = int(symbols.max(initial=-1)) + 1
    rules, lengths = np.zeros((0, 2), np.int64), np.ones(terminals, np.int64)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        left, right = _frequent_pairs(symbols)
        if not len(left):
            break
        known = len(lengths)
        order = np.argsort(left << 32 | right)
        left, right = left[order], right[order]
        is_left, is_right = np.zeros(known, bool), np.zeros(known, bool)
        is_left[left], is_right[right] = True, True
        at = np.flatnonzero(is_left[symbols[:-1]] & is_right[symbols[1:]])
        pair, keys = symbols[at] << 32 | symbols[at + 1], left << 32 | right
        rule = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        hit = keys[rule] == pair
        symbols[at[hit]] = known + rule[hit]
        symbols = np.delete(symbols, at[hit] + 1)
        rules = np.concatenate([rules, np.stack([left, right], 1)])
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
    return terminals, rules, lengths[terminals:], symbols


def expand(terminals: int, rules: np.ndarray, rule_lengths: np.ndarray, symbols: np.ndarray,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from `start` up to `stop` of what `compress` returned.

    Only the symbols that cover the range are decoded; their place follows from
    the lengths of the rules.
    """
    lengths = np.concatenate([np.ones(terminals, np.int64), rule_lengths])
    ends = np.cumsum(lengths[symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else min(stop or 0, int(ends[-1]) if len(ends) else 0)
    if start >= stop:
        return np.zeros(0, np.int64)
    low, high = np.searchsorted(ends, [start, stop - 1], "right")
    skipped = int(ends[low] - lengths[symbols[low]])
    symbols = symbols[low:high + 1]
    while (symbols >= terminals).any():
        width = 1 + (symbols >= terminals)
        at = np.cumsum(width) - width
        longer = np.empty(int(width.sum()), np.int64)
        longer[at] = symbols
        pairs = rules[symbols[width == 2] - terminals]
        longer[at[width == 2]], longer[at[width == 2] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = longer
    return symbols[start - skipped:stop - skipped]


@releases_memory
def _shards(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode documents in order and compress them shard by shard."""
    encoder, end = part_encoder(path), np.array([end_id], "<u4").tobytes()
    part, first = TaskContext.get().partitionId(), 0

    def shard(doc_ids: list[int], held: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        terminals, rules, rule_lengths, symbols = compress(ids)
        size = 2 if terminals + len(rules) <= 1 << 16 else 4
        row = {"part": part, "first": first, "n_tokens": len(ids), "doc_ids": doc_ids,
               "lengths": [len(x) // 4 for x in held], "terminals": terminals,
               "rules": rules.astype("<u4").tobytes(), "rule_lengths": rule_lengths.astype("<u4").tobytes(),
               "symbols": symbols.astype(f"<u{size}").tobytes(), "symbol_bytes": size}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terminals", pa.int64()),
            ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary()),
            ("symbol_bytes", pa.int32())]))

    doc_ids, held, tokens = [], [], 0
    for batch in batches:
        for begin in range(0, len(batch), 500):
            some = batch.slice(begin, 500)
            for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist()), strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                tokens += len(held[-1]) // 4
                if tokens >= SHARD_TOKENS:
                    yield shard(doc_ids, held)
                    first += tokens
                    doc_ids, held, tokens = [], [], 0
    if held:
        yield shard(doc_ids, held)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts, in ascending order of `doc_id`, to a new `path`.

    Takes `doc_id` and `text`; other columns are ignored.  `tokenizer` is the
    path of a byte-pair tokenizer file of the `tokenizers` library.  Every
    document ends with `end_id`; null texts count as empty.  Null ids come
    first, and rows of equal id are in order of their texts.
    """
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(lambda x: _shards(x, tokenizer, end_id), SHARD_SCHEMA)
     .write.parquet(path))


def shard_ids(row: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from `start` up to `stop` of one row of the token files."""
    return expand(row["terminals"], np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2),
                  np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64),
                  np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}").astype(np.int64), start, stop)


@releases_memory
def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            ids = shard_ids(row).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            own = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(own), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(starts + row["first"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(x) for x in own], pa.int64()),
                 pa.array(own if with_ids else [None] * len(own), pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the token files at `path`.

    `start` counts the ids of all documents before it; `ids_crc32` covers its
    ids as little-endian unsigned 32-bit integers, which `ids` holds if wanted.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("held"))
             .select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")))
    rows = shards.mapInArrow(lambda x: _documents(x, with_ids),
                             "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    # There is one row for each task that wrote the files.
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and report each document as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).drop("ids")
