"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads each window of a text forwards, another one
backwards; together they label every byte with a language.  The document's
probabilities are the mean over all of its bytes.  Arrays have the batch as
their last axis, so that numpy works on long runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentum.llm.memory import releases_memory

UNKNOWN = "und"
HIDDEN, WINDOW = 8, 96
#: The network learns from at most so many documents of each language, chosen
#: by a hash of their ids, and so many windows of each document.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 800, 6
BATCH, STEPS, RATE = 256, 300, 0.01
#: Windows that are labelled together.
WINDOWS_AT_ONCE = 2048
_LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def _start(languages: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Random weights: input table, recurrence and output for each direction."""
    random = np.random.default_rng(seed)
    model = {"bias": np.zeros((languages, 1))}
    for way in ("forward", "backward"):
        model[f"{way}_table"] = random.normal(0, 0.3, (3 * HIDDEN, 256))
        model[f"{way}_state"] = random.normal(0, HIDDEN ** -0.5, (3 * HIDDEN, HIDDEN))
        model[f"{way}_out"] = random.normal(0, HIDDEN ** -0.5, (languages, HIDDEN))
    return {k: v.astype(np.float32) for k, v in model.items()}


def _read(model: dict, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Each byte's logits from one direction; data is (positions, batch)."""
    table, recurrence, out = (model[f"{way}_{x}"] for x in ("table", "state", "out"))
    state = np.zeros((HIDDEN, data.shape[1]), np.float32)
    logits = np.empty((len(data), len(out), data.shape[1]), np.float32)
    for at in range(len(data)) if way == "forward" else reversed(range(len(data))):
        given, held = np.take(table, data[at], axis=1), recurrence @ state
        gates = _sigmoid(given[:2 * HIDDEN] + held[:2 * HIDDEN])
        reset, update = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(given[2 * HIDDEN:] + reset * held[2 * HIDDEN:])
        if keep is not None:
            keep.append((at, state, reset, update, new, held[2 * HIDDEN:]))
        state = new + update * (state - new)
        logits[at] = out @ state
    return logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities over the second axis."""
    power = np.exp(logits - logits.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def _gradients(model: dict, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean cross-entropy of all bytes."""
    kept = {"forward": [], "backward": []}
    logits = sum(_read(model, way, data, kept[way]) for way in kept) + model["bias"]
    error = _softmax(logits)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= np.float32(data.size)
    found = {"bias": error.sum(axis=(0, 2))[:, None]}
    for way, steps in kept.items():
        recurrence, out = model[f"{way}_state"], model[f"{way}_out"]
        d_state, d_recurrence, d_out = np.float32(0), np.zeros_like(recurrence), np.zeros_like(out)
        d_given, read = [], []
        for at, before, reset, update, new, held in reversed(steps):
            state = new + update * (before - new)
            d_out += error[at] @ state.T
            d_state = d_state + out.T @ error[at]
            d_new = d_state * (1 - update) * (1 - new * new)
            d_reset = d_new * held * reset * (1 - reset)
            d_update = d_state * (before - new) * update * (1 - update)
            d_held = np.concatenate([d_reset, d_update, d_new * reset])
            d_recurrence += d_held @ before.T
            d_state = d_state * update + recurrence.T @ d_held
            d_given.append(np.concatenate([d_reset, d_update, d_new]))
            read.append(data[at])
        d_given, read = np.concatenate(d_given, axis=1), np.concatenate(read)
        found |= {f"{way}_table": np.stack([np.bincount(read, x, 256) for x in d_given]),
                  f"{way}_state": d_recurrence, f"{way}_out": d_out}
    return found


def train(windows: np.ndarray, labels: np.ndarray, languages: int) -> dict[str, np.ndarray]:
    """Fit the network to windows (n, WINDOW) of bytes with the Adam rule."""
    model, random = _start(languages), np.random.default_rng(11)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, STEPS + 1):
        some = random.integers(0, len(windows), BATCH)
        for name, slope in _gradients(model, np.ascontiguousarray(windows[some].T), labels[some]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            move = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
            model[name] = (model[name] - RATE * move).astype(np.float32)
    return model


def _windows(text: bytes) -> np.ndarray:
    """A text's bytes in rows of WINDOW, the last one filled up with zeros."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


def document_probabilities(model: dict, texts: list[bytes]) -> np.ndarray:
    """Mean language probabilities over all bytes of each text, (texts, languages)."""
    total = np.zeros((len(texts), len(model["bias"])))
    windows = np.concatenate([np.zeros((0, WINDOW), np.uint8), *map(_windows, texts)])
    owner = np.repeat(np.arange(len(texts)), [-(-len(x) // WINDOW) for x in texts])
    for start in range(0, len(windows), WINDOWS_AT_ONCE):
        data = np.ascontiguousarray(windows[start:start + WINDOWS_AT_ONCE].T)
        chances = _softmax(_read(model, "forward", data) + _read(model, "backward", data) + model["bias"])
        chances *= (data != 0)[:, None, :]
        np.add.at(total, owner[start:start + WINDOWS_AT_ONCE], chances.sum(axis=0).T)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows spread evenly over each text."""
    for batch in batches:
        labels, found = [], []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            rows = _windows(text.as_py() or b"")
            rows = rows[np.unique(np.linspace(0, len(rows) - 1, TRAINING_WINDOWS).astype(int))] if len(rows) else rows
            found += [x.tobytes() for x in rows]
            labels += [lang] * len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(found, pa.binary())],
                                         ["lang", "window"])


@releases_memory
def _predict(batches: Iterator[pa.RecordBatch], model: dict | None, languages: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            texts = [x or "" for x in part["text"].to_pylist()]
            known = [_LETTER.search(x) is not None for x in texts]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            unread = None
            if model is None:
                unread = np.array(known, bool)
            elif any(known):
                chances = document_probabilities(model, [x.encode() if k else b"" for x, k in zip(texts, known, strict=True)])
                best = chances.argmax(axis=1)
                names = [languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                scores = np.minimum(chances.max(axis=1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["held_out"], pa.array(names, pa.string()), pa.array(scores, mask=unread)],
                ["doc_id", "held_out", "lang_pred", "score"])


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every text.

    Takes `doc_id`, `text` and `lang`; other columns are ignored.  The network
    learns the values of `lang` from documents where that is given and
    `held_out` (an expression on `doc_id`) is false.  Returns `doc_id`,
    `held_out`, `lang_pred` and `score`, the mean probability of that language
    over all bytes of the text.

    Texts that are null or have no letter get `und` and 0.  If there is nothing
    to learn from, all others get `und` and a null score.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text", "lang",
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.where("lang is not null and text is not null and not held_out").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAINING_DOCUMENTS))
    sample = (rows.select("doc_id", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
              .mapInArrow(_sample, "lang string, window binary").toArrow())
    names, windows = sample["lang"].to_pylist(), sample["window"].to_pylist()
    languages = sorted(set(names))
    model = None
    if windows:
        pairs = sorted(zip(windows, names, strict=True))
        model = train(np.frombuffer(b"".join(x for x, _ in pairs), np.uint8).reshape(-1, WINDOW),
                      np.array([languages.index(x) for _, x in pairs]), len(languages))
    return (rows.drop("lang")
            .mapInArrow(lambda x: _predict(x, model, languages),
                        "doc_id long, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the corpus; a third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
