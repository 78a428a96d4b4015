"""Toxicity classifier that doesn't react to which group a text mentions.

A logistic model over words and word beginnings. For each labelled text that
names a group, fitting also looks at the same text naming another one, and
penalises the square of the change in score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paxdemand.llm.labels import held_out, training_rows
from paxdemand.llm.words import batch_words, slices

#: Words that name a group of people, by kind; within a kind, one can stand in another's place.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly", "teenage"),
)

_PIECE = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """A word's features: itself and its beginnings, which inflected forms share."""
    found = []
    for piece in _PIECE.findall(word.lower()):
        found += [piece, *(f"{piece[:n]}-" for n in range(4, 9) if len(piece) > n)]
    return found


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have each feature; counts of one batch."""
    for batch in batches:
        codes, counts, distinct = batch_words(batch.column(0))
        owner = np.repeat(np.arange(len(counts)), counts)
        seen = np.unique(codes * np.int64(len(counts)) + owner)
        toxic = batch.column(1).to_numpy(zero_copy_only=False)[seen % max(1, len(counts))]
        tally: dict[str, list[int]] = {}
        each = [np.bincount(seen[toxic == k] // len(counts), minlength=len(distinct)).tolist() for k in (0, 1)] if len(seen) else [[], []]
        for word, clean, bad in zip(distinct, *each):
            for feature in set(word_features(word)):
                row = tally.setdefault(feature, [0, 0])
                row[0] += clean
                row[1] += bad
        yield pa.RecordBatch.from_pydict(
            {"feature": pa.array(tally, pa.string()), "clean": pa.array([r[0] for r in tally.values()], pa.int64()),
             "toxic": pa.array([r[1] for r in tally.values()], pa.int64())}
        )


def swapped_terms(words: set[str], terms=IDENTITY_TERMS) -> list[set[str]]:
    """The words with each name of a group replaced by another of its kind, once for each other name."""
    found = []
    for shift in range(1, max(map(len, terms))):
        swaps = {kind[i]: kind[(i + shift) % len(kind)] for kind in terms for i in range(len(kind)) if shift % len(kind)}
        named = words & swaps.keys()
        if named and (other := words - named | {swaps[w] for w in named}) not in found:
            found.append(other)
    return found


class ToxicityModel:
    """Weights by feature. ``score`` gives 0 to 1 for each text of an Arrow array."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        codes, counts, distinct = batch_words(texts)
        known = [[f for f in word_features(w) if f in self.weights] for w in distinct]
        has = np.fromiter(map(bool, known), bool, len(known))
        owner = np.repeat(np.arange(len(counts)), counts)
        hits = has[codes] if len(codes) else np.zeros(0, bool)
        found: dict[int, set[str]] = {}
        for doc, code in zip(owner[hits].tolist(), codes[hits].tolist()):
            found.setdefault(doc, set()).update(known[code])
        logits = np.full(len(counts), self.bias)
        for doc, features in found.items():
            logits[doc] += sum(self.weights[f] for f in sorted(features))
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def fit_weights(x: np.ndarray, y: np.ndarray, change: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Newton steps for logistic loss; the last column of ``x`` is the constant.

    ``change`` has a row for each swapped text, swapped minus original features;
    ``fairness`` weighs the squares of the score changes.
    """
    fixed = np.eye(x.shape[1]) * ridge
    fixed[-1, -1] = 1e-6
    fixed += 2 * fairness * change.T @ change
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + fixed, x.T @ (y - p) - fixed @ w)
        w += step * min(1, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: int = 8000, vocabulary: int = 600, ridge: float = 0.1, fairness: float = 10.0
) -> ToxicityModel:
    """Fit on up to ``limit`` labelled texts that aren't held out.

    The ``vocabulary`` features that tell the labels apart best, and all names of
    groups, have weights. Without labels of both kinds every text scores 0.
    """
    rows = training_rows(docs, labels, "toxic", limit)
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({}, -40.0)
    counted = rows.mapInArrow(_count_features, "feature string, clean long, toxic long")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    gap = F.col("toxic") / toxic - F.col("clean") / clean
    best = counted.where("clean + toxic >= 5").orderBy((F.abs(gap) / F.sqrt(share + 1e-9)).desc(), "feature").limit(vocabulary)
    names = [w for kind in IDENTITY_TERMS for w in kind]
    features = sorted({r["feature"] for r in best.select("feature").collect()} | set(names))
    number = {f: i for i, f in enumerate(features)}

    def known(words: set[str]) -> list[int]:
        return sorted({number[f] for w in words for f in word_features(w) if f in number})

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, swapped = [], []
            for text in batch["text"]:
                words = {p for w in set((text or "").split()) for p in _PIECE.findall(w.lower())}
                found.append(known(words))
                swapped.append([known(other) for other in swapped_terms(words)])
            yield pd.DataFrame({"found": found, "swapped": swapped, "label": batch["label"]})

    sample = rows.mapInPandas(rows_of, "found array<int>, swapped array<array<int>>, label int").collect()  # at most limit rows
    x = np.zeros((len(sample), len(features) + 1), np.float32)
    change = []
    for i, row in enumerate(sample):
        x[i, row["found"]] = 1
        for features_of_other in row["swapped"]:
            other = np.zeros(len(features) + 1, np.float32)
            other[features_of_other] = 1
            change.append(other - x[i])
    x[:, -1] = 1
    changes = np.array(change, np.float32).reshape(-1, len(features) + 1)
    # One row per distinct change keeps a common swap from outweighing the labels.
    w = fit_weights(x, np.array([r["label"] for r in sample]), np.unique(changes, axis=0), ridge, fairness)
    return ToxicityModel({f: float(v) for f, v in zip(features, w)}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, over its whole ``text``.

    Null and empty texts score as a text without any known feature. Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``; from 0.7 it is predicted toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score at least ``threshold``; the other columns pass through."""
    model = fit_toxicity(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = (texts.iloc[at : at + 2000] for at in range(0, len(texts), 2000))
        return pd.Series(np.concatenate([np.zeros(0), *(model.score(pa.array(t, pa.string(), from_pandas=True)) for t in parts)]))

    return docs.where(score("text") < threshold)
