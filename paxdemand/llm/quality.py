"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features come from the line and its neighbours;
neighbouring lines tend to share a label. A document's quality is the mean
probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paxdemand.llm.labels import held_out, training_rows
from paxdemand.llm.words import slices

#: Byte classes, each a bit: letter, upper case, digit, sentence mark, other mark, white space.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] |= 2
_CLASS[48:58] = 4
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 8
_CLASS[[c for c in range(33, 127) if not _CLASS[c]]] = 16
_CLASS[[32, *range(9, 14)]] = 32

#: Features of one line; a line also has those of the line before and after.
N_OWN = 9


@dataclass
class Lines:
    """Lines of a batch of texts in order: features, length in bytes, first line of each text."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def _own_features(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    kind = _CLASS[data]
    ends = start + length

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[ends] - total[start]

    letters, upper, digits, marks, odd = (per_line(kind & bit != 0) for bit in (1, 2, 4, 8, 16))
    # Words by start and end; equal neighbours show in equal lengths and byte sums.
    inner = kind != 32
    edges = np.diff(np.concatenate(([0], inner.astype(np.int8), [0])))
    begins, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.concatenate(([0], np.cumsum(data, dtype=np.int64)))
    squares = np.concatenate(([0], np.cumsum(data.astype(np.int64) ** 2)))
    signs = np.stack([stops - begins, sums[stops] - sums[begins], squares[stops] - squares[begins]])
    again = np.zeros(len(data), bool)
    if len(begins) > 1:
        again[begins[1:][(signs[:, 1:] == signs[:, :-1]).all(axis=0)]] = True
    first_bytes = np.zeros(len(data), bool)
    first_bytes[begins] = True
    words, repeats = np.maximum(1, per_line(first_bytes)), per_line(again)
    size = np.maximum(1, length)
    long_words = np.minimum(letters / words, 30) / 10
    bars = per_line(data == 124) / words
    return np.stack(
        [upper / np.maximum(1, letters), odd / size * 4, repeats / words, bars, digits / size, marks / size * 4,
         long_words, np.log1p(length) / 8, length == 0], axis=1,
    )


def line_features(texts: pa.Array) -> Lines:
    """Split texts into lines; a text without any is one empty line."""
    bodies = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"\n".join(bodies) + b"\n", np.uint8)
    stops = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], stops[:-1] + 1))
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies)) + 1
    first = np.searchsorted(starts, np.cumsum(sizes) - sizes)
    own = _own_features(data, starts, stops - starts)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first] = 0
    after[np.concatenate((first[1:], [len(own)])) - 1] = 0
    ones = np.ones((len(own), 1))
    return Lines(np.hstack([own, before, after, ones]).astype(np.float32), stops - starts, first)


def marginals(emission: np.ndarray, switch: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over every text at once, one line of each per step.

    ``emission`` has the log-odds of good per line and ``switch`` the 2x2 log
    weights of one label following another. Returns the probability of good per
    line and the expected count of each transition.
    """
    counts = np.diff(np.concatenate((first, [len(emission)])))
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    local = np.stack([np.zeros(len(emission)), emission], axis=1)
    forward, backward = np.zeros((len(emission), 2)), np.zeros((len(emission), 2))
    for t, n in enumerate(active):
        at = first[:n] + t
        forward[at] = local[at]
        if t:
            come = forward[at - 1][:, :, None] + switch
            forward[at] += np.logaddexp(come[:, 0], come[:, 1])
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        go = switch + (local[at + 1] + backward[at + 1])[:, None, :]
        backward[at] = np.logaddexp(go[:, :, 0], go[:, :, 1])
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -60, 60)))
    follows = np.ones(len(emission), bool)
    follows[first] = False
    at = np.flatnonzero(follows)
    if not len(at):
        return good, np.zeros((2, 2))
    pair = forward[at - 1][:, :, None] + switch + (local[at] + backward[at])[:, None, :]
    pair -= np.logaddexp(both[at, 0], both[at, 1])[:, None, None]
    return good, np.exp(pair).sum(axis=0)


class QualityModel:
    """Line weights and label transitions."""

    def __init__(self, weights: np.ndarray, switch: np.ndarray):
        self.weights, self.switch = weights, switch

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        lines = line_features(texts)
        good, _ = marginals(lines.features @ self.weights, self.switch, lines.first)
        weight = lines.length + 1.0
        return np.add.reduceat(good * weight, lines.first) / np.add.reduceat(weight, lines.first)


def fit_chain(lines: Lines, labels: np.ndarray, ridge: float = 1.0, steps: int = 150) -> QualityModel:
    """Maximise the likelihood of the lines' labels, which are those of their texts."""
    counts = np.diff(np.concatenate((lines.first, [len(lines.length)])))
    gold = np.repeat(labels, counts).astype(float)
    pairs = np.diag([(counts[labels == 0] - 1).sum(), (counts[labels == 1] - 1).sum()]).astype(float)
    theta = np.zeros(lines.features.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, switch = theta[:-4], theta[-4:].reshape(2, 2)
        good, expected = marginals(lines.features @ weights, switch, lines.first)
        slope = np.concatenate([lines.features.T @ (gold - good), (pairs - expected).ravel()]) - ridge * theta
        slope /= len(labels)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return QualityModel(theta[:-4], theta[-4:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 3000) -> QualityModel:
    """Fit on up to ``limit`` labelled texts that aren't held out. Without labels every text scores 0.5."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                lines = line_features(pa.array([text.as_py()], pa.string()))
                yield pa.RecordBatch.from_pydict(
                    {"features": [lines.features.tobytes()], "length": [lines.length.astype("<i8").tobytes()], "label": pa.array([label], pa.int32())}
                )

    rows = training_rows(docs, labels, "quality", limit)
    sample = rows.mapInArrow(features, "features binary, length binary, label int").collect()  # at most limit rows
    width = 3 * N_OWN + 1
    if not sample:
        return QualityModel(np.zeros(width), np.zeros((2, 2)))
    lengths = [np.frombuffer(r["length"], "<i8") for r in sample]
    counts = np.array([len(x) for x in lengths])
    table = np.vstack([np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in sample])
    lines = Lines(table, np.concatenate(lengths), np.cumsum(counts) - counts)
    return fit_chain(lines, np.array([r["label"] for r in sample]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, over its whole ``text``.

    A null or empty text is one empty line. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 500):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))], ["doc_id", "score"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``; from 0.5 it is predicted good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
