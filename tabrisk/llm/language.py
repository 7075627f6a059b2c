"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives each position a probability
for each language, and the document gets their mean. It is trained here in numpy by
backpropagation through time, on a bounded sample of labelled documents, and applied to whole
texts in segments of a fixed length.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Training uses this many documents of each language, and so many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 250, 1500
HIDDEN = 8
SEGMENT = 128  # bytes read in one piece; longer texts are many segments
CHUNK = 2048  # segments computed together
STEPS, BATCH, CROP, RATE = 400, 192, 48, 0.02

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _start(languages: int, rng: np.random.Generator) -> Weights:
    h, w = HIDDEN, {}
    for side in "fb":
        w["x" + side] = rng.normal(0, 0.3, (256, 3 * h))
        w["h" + side] = rng.normal(0, 1 / np.sqrt(h), (h, 3 * h))
    w["out"] = rng.normal(0, 0.3, (2 * h, languages))
    w["bias"] = np.zeros(languages)
    return {k: v.astype(np.float32) for k, v in w.items()}


def _read(data: np.ndarray, x: np.ndarray, u: np.ndarray, order: Iterable[int], keep: list | None = None) -> np.ndarray:
    """States (position, row, unit) after reading `data` (position, row) in the given order."""
    h = HIDDEN
    states = np.empty((*data.shape, h), np.float32)
    state = np.zeros((data.shape[1], h), np.float32)
    for t in order:
        seen, past = x[data[t]], state @ u
        gates = _sigmoid(seen[:, : 2 * h] + past[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(seen[:, 2 * h :] + reset * past[:, 2 * h :])
        before, state = state, new + update * (state - new)
        states[t] = state
        if keep is not None:
            keep.append((t, before, past, update, reset, new))
    return states


def _back(data: np.ndarray, steps: list, u: np.ndarray, errors: np.ndarray, gx: np.ndarray, gu: np.ndarray) -> None:
    """Add the gradients of one direction, walking its steps backwards through time."""
    h = HIDDEN
    carried = np.zeros_like(errors[0])
    for t, before, past, update, reset, new in reversed(steps):
        error = errors[t] + carried
        d_new = error * (1 - update) * (1 - new * new)
        d_update = error * (before - new) * update * (1 - update)
        d_reset = d_new * past[:, 2 * h :] * reset * (1 - reset)
        d_seen = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        np.add.at(gx, data[t], d_seen)
        gu += before.T @ d_past
        carried = error * update + d_past @ u.T


def _probabilities(states: np.ndarray, w: Weights) -> np.ndarray:
    score = states @ w["out"] + w["bias"]
    score = np.exp(score - score.max(-1, keepdims=True))
    return score / score.sum(-1, keepdims=True)


def gradients(w: Weights, data: np.ndarray, answers: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions, and its gradient for each weight."""
    steps: dict[str, list] = {"f": [], "b": []}
    length = len(data)
    forward = _read(data, w["xf"], w["hf"], range(length), steps["f"])
    backward = _read(data, w["xb"], w["hb"], range(length - 1, -1, -1), steps["b"])
    states = np.concatenate([forward, backward], axis=2)
    chance = _probabilities(states, w)
    rows = np.arange(data.shape[1])
    loss = -np.log(chance[:, rows, answers] + 1e-9).mean()
    error = chance
    error[:, rows, answers] -= 1
    error /= data.size
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    flat = error.reshape(-1, error.shape[2])
    grads["out"] += states.reshape(len(flat), -1).T @ flat
    grads["bias"] += flat.sum(0)
    down = error @ w["out"].T
    _back(data, steps["f"], w["hf"], down[:, :, :HIDDEN], grads["xf"], grads["hf"])
    _back(data, steps["b"], w["hb"], down[:, :, HIDDEN:], grads["xb"], grads["hb"])
    return float(loss), grads


@dataclass
class LanguageModel:
    """The languages a network has learned, in the order of its outputs, and its weights."""

    languages: list[str]
    weights: Weights | None = None

    def segment_sums(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities added up over the positions of each segment (row of bytes)."""
        w, length = self.weights, data.shape[1]
        turned = np.ascontiguousarray(data.T)
        # Backwards, each segment is read from its own end: shift short ones to the right.
        shifted = turned
        short = np.flatnonzero(lengths < length)
        if len(short):
            shifted = turned.copy()
            for i in short:
                shifted[:, i] = np.roll(turned[:, i], length - lengths[i])
        forward = _read(turned, w["xf"], w["hf"], range(length))
        backward = _read(shifted, w["xb"], w["hb"], range(length - 1, -1, -1))
        for i in short:
            backward[:, i] = np.roll(backward[:, i], lengths[i] - length, axis=0)
        chance = _probabilities(np.concatenate([forward, backward], axis=2), w)
        for i in short:
            chance[lengths[i] :, i] = 0
        return chance.sum(0)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for each text; `und` and 0 without any letter."""
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        totals = np.zeros((len(texts), max(1, len(self.languages))))
        if self.weights is None:
            totals[:, 0] = 1
        else:
            owners = np.repeat(np.arange(len(texts)), [-(-len(d) // SEGMENT) for d in data])
            pieces = (d[a : a + SEGMENT] for d in data for a in range(0, len(d), SEGMENT))
            for at in range(0, len(owners), CHUNK):
                own = owners[at : at + CHUNK]
                part = [next(pieces) for _ in own]
                block = np.frombuffer(b"".join(p.ljust(SEGMENT, b" ") for p in part), np.uint8)
                sums = self.segment_sums(block.reshape(-1, SEGMENT), np.array([len(p) for p in part]))
                np.add.at(totals, own, sums)
        out = []
        for text, total in zip(texts, totals):
            if not self.languages or not any(map(str.isalpha, text or "")):
                out.append((UNKNOWN, 0.0))
            else:
                best = int(total.argmax())
                out.append((self.languages[best], float(min(1.0, total[best] / total.sum()))))
        return out


def train(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit the network on texts with their languages; every language gets the same weight."""
    names = sorted(set(languages))
    if len(names) < 2:
        return LanguageModel(names)
    rng = np.random.default_rng(seed)
    # Capital letters have other bytes, so each text is also learned in capitals, less often.
    by_name = [[t.encode() for t, n in zip(texts, languages) if n == name and t] for name in names]
    capitals = [[t.upper().encode() for t, n in zip(texts, languages) if n == name and t] for name in names]
    w = _start(len(names), rng)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, STEPS + 1):
        answers = np.arange(BATCH) % len(names)
        rows = []
        for answer in answers:
            pool = (capitals if rng.random() < 0.15 else by_name)[answer]
            text = pool[rng.integers(len(pool))]
            at = rng.integers(max(1, len(text) - CROP + 1))
            rows.append(text[at : at + CROP].ljust(CROP, b" "))
        data = np.frombuffer(b"".join(rows), np.uint8).reshape(BATCH, CROP).T
        _, grads = gradients(w, data, answers)
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(names, w)


def fit_languages(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Train on a sample of the labelled documents: a fixed number of each language, by hashed key.

    From a long text the sample takes one passage, at a place that the hash picks.
    """
    hashed = F.xxhash64(F.col(key), F.lit("language"))
    known = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(label).alias("name"), hashed.alias("hash"), F.col(text).alias("text")
    )
    room = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)
    passage = F.substring("text", (F.pmod("hash", room) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    order = Window.partitionBy("name").orderBy("hash", "passage")
    rows = (
        known.select("name", "hash", passage.alias("passage"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLE_DOCS)
        .orderBy("name", "rank")
        .collect()
    )
    return train([r.passage for r in rows], [r["name"] for r in rows])


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def run(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(batch.tolist()), columns=["lang_pred", "score"])

    return run(text)


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document; one in four, by checksum of the key, is never learned from.

    Null texts and texts without letters are `und` with score 0. Repeated rows stay repeated,
    documents without a key are predicted but not learned from, other columns play no part.
    """
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_languages(docs.where(part != 2))
    return docs.select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), language_column(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
