"""Log-probabilities of texts by partial matching of byte contexts.

The model is a trie of the bytes that follow each context of up to `ORDER`
bytes (PPM).  A byte that is new in a context costs an escape to the next
shorter one, where the bytes of the longer context are excluded.  Texts are
read as their words with one space between them and an end, so the
probabilities of all word sequences add up to one.

The trie covers the whole corpus and is never in one place.  Texts are held in
blocks.  Each block asks for its distinct contexts and words only; questions
and counts go to shards of the trie, and the answers come back to the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.memory import releases_memory
from segmentum.llm.words import hash_words, mix, split_words
from segmentum.sources.storage import materialise, scratch_path

#: Bytes of context.  A context and the byte after it make a 64-bit code, the
#: nearest byte first, so that a shorter context is the beginning of a longer one.
ORDER = 5
#: Contexts that share this many bytes are in one shard; shorter ones go to all.
SHARED = 3
END, SPACE = b"\n", b" "
#: Bytes that can occur: all but the white space that the texts no longer have.
ALPHABET = 256 - 4
BLOCK_BYTES = 8_000_000
#: Blocks in a file.  Parquet holds the rows of a file in memory until it has checked
#: their size, which it does not do before the hundredth, and reads them at once.
FILE_BLOCKS = 4
#: Positions of a block that are worked on together, which bounds memory.
AT_ONCE = 1_000_000
#: Blocks for each shard of the trie, most shards, and counts merged at a time.
SHARD_BLOCKS, MOST_SHARDS, MERGED = 4, 4096, 64
GRAMS, WORDS = 0, 1
END_WORD = int(hash_words([END])[0])

BLOCK_SCHEMA = ("block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, "
                "words array<long>, stream binary")
TABLE_SCHEMA = "kind int, shard int, part int, entries long, total long, distinct long, codes binary, counts binary"


def _pack(codes: np.ndarray) -> bytes:
    """Ascending codes as their differences, which compress well."""
    return np.diff(codes, prepend=np.uint64(0)).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint64), dtype=np.uint64)


@releases_memory
def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Put the words of many texts into one stream of bytes."""
    names = ["block", "doc_ids", "held_out", "sizes", "words", "stream"]
    first, number = TaskContext.get().partitionId() << 32, 0

    def block(rows):
        ids, held_out, texts, words = zip(*rows, strict=True)
        # Every text follows as many ends as a context has bytes.
        gap = END * ORDER
        columns = [pa.array([first | number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                   pa.array([held_out], pa.list_(pa.bool_())),
                   pa.array([[len(x) for x in texts]], pa.list_(pa.int64())), pa.array([words], pa.list_(pa.int64())),
                   pa.array([gap + gap.join(texts) + END], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names)

    rows, held = [], 0
    for batch in batches:
        for doc_id, held_out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"],
                                          strict=True):
            words = split_words(text.as_py())
            rows.append((doc_id, held_out, SPACE.join(words), len(words)))
            held += len(rows[-1][2]) + ORDER
            if held >= block_bytes:
                yield block(rows)
                rows, held, number = [], 0, number + 1
    if rows:
        yield block(rows)


def gram_codes(stream: bytes, sizes: np.ndarray) -> np.ndarray:
    """Code of the context and byte at each position of the texts, ends included."""
    data = np.frombuffer(stream, np.uint8)
    scored = np.stack([sizes + 1, np.full(len(sizes), ORDER - 1)], 1).ravel()[:-1]
    scored = np.repeat(np.arange(len(scored)) % 2 == 0, scored)
    codes = np.empty(int(np.count_nonzero(scored)), np.uint64)
    filled = 0
    for start in range(0, len(scored), AT_ONCE):
        wanted = scored[start:start + AT_ONCE]
        near = data[start:start + ORDER + len(wanted)].astype(np.uint64)
        found = near[ORDER:].copy()
        for back in range(1, ORDER + 1):
            found |= near[ORDER - back:len(near) - back] << np.uint64(8 * (ORDER + 1 - back))
        found = found[wanted]
        codes[filled:filled + len(found)] = found
        filled += len(found)
    return codes


def _by_shard(codes: np.ndarray, kind: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct codes by shard and code, and their shards in that order."""
    keys = codes >> np.uint64(8 * (ORDER + 1 - SHARED)) if kind == GRAMS else codes
    shard = (mix(keys) % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((codes, shard))
    return order, shard[order]


def _codes(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Codes of both kinds at all positions of a block, and how many belong to each document in turn."""
    sizes, words = np.array(row["sizes"]), np.array(row["words"])
    yield GRAMS, gram_codes(row["stream"], sizes), sizes + 1
    yield WORDS, np.insert(hash_words(row["stream"].split()), np.cumsum(words), np.uint64(END_WORD)), words + 1


@releases_memory
def _ask(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Distinct codes of each block with their counts in the training texts."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            training = ~np.array(row["held_out"], bool)
            for kind, codes, held in _codes(row):
                own = codes[np.repeat(training, held)]
                codes.sort()
                own.sort()
                codes = codes[np.append(True, codes[1:] != codes[:-1])]
                counts = np.searchsorted(own, codes, "right") - np.searchsorted(own, codes)
                order, shard = _by_shard(codes, kind, shards)
                codes, counts = codes[order], counts[order]
                begins = np.flatnonzero(np.diff(shard, prepend=-1))
                ends = [*begins[1:].tolist(), len(codes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(begins), pa.int64()), pa.array([kind] * len(begins), pa.int32()),
                     pa.array(shard[begins]), pa.array(ends - begins),
                     pa.array([_pack(codes[a:b]) for a, b in zip(begins, ends, strict=True)], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())],
                    ["block", "kind", "shard", "entries", "codes", "counts"])


def _merge(table: pa.Table) -> pa.Table:
    """Add up the counts of equal codes."""
    codes = np.concatenate([_unpack(x.as_py()) for x in table["codes"]])
    counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["counts"]])
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    codes, counts = codes[begins], np.add.reduceat(counts, begins)
    return pa.table({
        **{x: table[x].slice(0, 1) for x in ("kind", "shard", "part")},
        "entries": pa.array([len(codes)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64()),
        "distinct": pa.array([int(np.count_nonzero(counts))], pa.int64()),
        "codes": pa.array([_pack(codes)], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})


def _shorter(codes: np.ndarray, drop: int) -> np.ndarray:
    """Codes without the farthest `drop` bytes of their contexts."""
    return codes >> np.uint64(8 * drop + 8) << np.uint64(8) | codes & np.uint64(255)


class _Level:
    """Contexts of one length with the counts of the bytes that follow them."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, place = np.unique(codes, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.codes)).astype(np.int64)
        context = self.codes >> np.uint64(8)
        self._begins = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        self._sizes = np.diff(self._begins, append=len(context))
        self.total, self.distinct = self.per_context(self.counts), self.per_context(self.counts > 0)

    def per_context(self, values: np.ndarray) -> np.ndarray:
        """Sum of values over each context, at all of its codes."""
        return np.repeat(np.add.reduceat(values.astype(np.int64), self._begins), self._sizes)


def log_chances(codes: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Natural logarithm of the probability of each code's byte after its context.

    `codes` must hold all codes that share the first `SHARED` bytes, those with
    a count of 0 included; `short` holds the codes of the next shorter contexts
    of the whole corpus with their counts.

    An escape has half a count for each byte seen in the context (method D).
    All bytes of a context are also known to the next shorter one, so what is
    excluded there depends on that one context alone.
    """
    levels = {SHARED - 1: _Level(*short)}
    for length in range(SHARED - 1):
        levels[length] = _Level(_shorter(short[0], SHARED - 1 - length), short[1])
    for length in range(SHARED, ORDER + 1):
        levels[length] = _Level(_shorter(codes, ORDER - length), counts)
    found, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    excluded = known = np.zeros(len(codes), np.int64)
    for length in range(ORDER, -1, -1):
        level = levels[length]
        at = np.searchsorted(level.codes, _shorter(codes, ORDER - length))
        total, distinct = level.total[at] - excluded, level.distinct[at] - known
        seen = level.counts[at] > 0
        # Where nothing new has been seen in the context, it has no say.
        useful = open_ & (distinct > 0)
        share = np.where(seen, 2 * level.counts[at] - 1, distinct)
        found[useful] += np.log(share[useful] / (2 * total[useful]))
        open_ &= ~seen
        if length:
            parent = levels[length - 1]
            above = parent.counts[np.searchsorted(parent.codes, _shorter(level.codes, 1))]
            excluded = level.per_context(np.where(level.counts > 0, above, 0))[at]
        known = level.distinct[at]
    found[open_] -= np.log(ALPHABET - known[open_])
    return found


def _short_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest contexts that all shards need."""
    for batch in batches:
        for codes, counts in zip(batch["codes"], batch["counts"], strict=True):
            level = _Level(_shorter(_unpack(codes.as_py()), ORDER + 1 - SHARED), np.frombuffer(counts.as_py(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(level.codes.astype(np.int64)), pa.array(level.counts)],
                                             ["code", "number"])


@releases_memory
def _answers(batches: Iterator[pa.RecordBatch], short: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What a shard answers to each code: log-probabilities, or counts of words."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            values = np.frombuffer(row["counts"], np.int64)
            if row["kind"] == GRAMS:
                values = log_chances(_unpack(row["codes"]), values, short).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["kind"]], pa.int32()), pa.array([row["shard"]], pa.int32()),
                 pa.array([row["codes"]], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                ["kind", "shard", "codes", "answers"])


def _value_type(kind: int) -> type:
    return np.float32 if kind == GRAMS else np.int64


def _look_up(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Answers to the questions of several blocks, in the order of their codes."""
    if not len(asked):
        return pa.table({"block": pa.array([], pa.int64()), "kind": pa.array([], pa.int32()),
                         "shard": pa.array([], pa.int32()), "answers": pa.array([], pa.binary())})
    values = np.frombuffer(table["answers"][0].as_py(), _value_type(table["kind"][0].as_py()))
    codes = _unpack(table["codes"][0].as_py())
    found = [values[np.searchsorted(codes, _unpack(x.as_py()))].tobytes() for x in asked["codes"]]
    return asked.select(["block", "kind", "shard"]).append_column("answers", pa.array(found, pa.binary()))


def _score(blocks: pa.Table, answers: pa.Table, shards: int, tokens: int, distinct: int) -> pa.Table:
    """Add up the answers over each document of a block."""
    row = blocks.to_pylist()[0]
    answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
    columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_())}
    for kind, codes, held in _codes(row):
        own = answers.filter(pc.equal(answers["kind"], kind))
        coded = pa.array(codes).dictionary_encode()
        order, _ = _by_shard(coded.dictionary.to_numpy(zero_copy_only=False), kind, shards)
        values = np.empty(len(order), _value_type(kind))
        values[order] = np.frombuffer(b"".join(own["answers"].to_pylist()), values.dtype)
        places = coded.indices.to_numpy(zero_copy_only=False)
        begins = np.cumsum(held) - held
        if kind == GRAMS:
            score = np.add.reduceat(values[places], begins, dtype=np.float64) / math.log(10)
            continue
        chances = np.log10((values + 1) / (tokens + distinct + 1))
        columns |= {"n_tokens": pa.array(held),
                    "n_known": pa.array(np.add.reduceat((values > 0)[places], begins, dtype=np.int64)),
                    "train_tokens": pa.array(np.full(len(score), tokens)),
                    "base_score": pa.array(np.add.reduceat(chances[places], begins)),
                    "score": pa.array(score)}
    return pa.table(columns)


def _merged_tables(asked: DataFrame, blocks: int) -> DataFrame:
    """Counts of the whole corpus by shard, merged a bounded number at a time."""
    spark, parts = asked.sparkSession, math.ceil(blocks / MERGED)
    tables = asked.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    while True:
        tables = materialise(
            tables.select("kind", "shard", "part", "codes", "counts").groupBy("kind", "shard", "part")
            .applyInArrow(_merge, TABLE_SCHEMA), scratch_path(spark, "context-counts"), compression="zstd")
        if parts == 1:
            return tables
        parts = math.ceil(parts / MERGED)
        tables = tables.withColumn("part", F.pmod("part", F.lit(parts)).cast("int"))


def score_texts(documents: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log-probability of every text under a byte-context model of the corpus.

    Takes `doc_id` and `text`; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z in lower case.  The model learns
    from all texts for which `held_out` (an expression on `doc_id`) is not true.
    Returns for each row `doc_id`, `held_out`, `n_tokens` (words and one end),
    `n_known` (those that occur in training texts), `train_tokens` (tokens of
    all training texts), `base_score` (log10 probability by single tokens with
    one added to each count) and `score` (log10 probability by the model).

    Null texts count as empty and have only their end.  Repeated rows are learnt
    and scored one by one.  Words are told apart by 64-bit hashes.  A text is
    held whole by one task, however long it is; others share blocks of about
    `block_bytes`.
    """
    spark = documents.sparkSession
    schema = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double")
    blocks = materialise(
        documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("text").cast("binary").alias("text")).mapInArrow(lambda x: _blocks(x, block_bytes), BLOCK_SCHEMA),
        scratch_path(spark, "text-blocks"), compression="zstd", maxRecordsPerFile=FILE_BLOCKS)
    count = blocks.count()
    if not count:
        return spark.createDataFrame([], schema)
    shards = min(max(16, count // SHARD_BLOCKS), MOST_SHARDS)
    asked = materialise(
        blocks.mapInArrow(lambda x: _ask(x, shards),
                          "block long, kind int, shard int, entries long, codes binary, counts binary"),
        scratch_path(spark, "contexts"), compression="zstd")
    tables = _merged_tables(asked, count)
    grams = tables.where(F.col("kind") == GRAMS)
    # At most one row for each sequence of SHARED bytes.
    short = (grams.mapInArrow(_short_codes, "code long, number long").groupBy("code").agg(F.sum("number").alias("number"))
             .toArrow())
    short = short["code"].to_numpy().astype(np.uint64), short["number"].to_numpy()
    tokens, distinct = tables.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first()

    # A shard's answers are copied for groups of blocks that ask for eight times as much.
    asked_entries = dict(asked.groupBy("kind").agg(F.sum("entries")).collect())
    held_entries = dict(tables.groupBy("kind").agg(F.sum("entries")).collect())
    copies = {k: max(1, asked_entries[k] // (8 * held_entries[k])) for k in (GRAMS, WORDS)}
    number = F.when(F.col("kind") == GRAMS, copies[GRAMS]).otherwise(copies[WORDS])
    answers = (tables.mapInArrow(lambda x: _answers(x, short), "kind int, shard int, codes binary, answers binary")
               .withColumn("copy", F.explode(F.sequence(F.lit(0), (number - 1).cast("int")))))
    found = (asked.select("block", "kind", "shard", "codes", F.pmod(F.xxhash64("block"), number).cast("int").alias("copy"))
             .groupBy("kind", "shard", "copy").cogroup(answers.groupBy("kind", "shard", "copy"))
             .applyInArrow(_look_up, "block long, kind int, shard int, answers binary"))
    return (blocks.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(lambda a, b: _score(a, b, shards, tokens, distinct), schema))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the corpus; a seventh of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
