"""A quality classifier that needs no labelled rows.

Overlapping heuristic labellers look at each text and vote or abstain. How reliable they are
is estimated from their agreement over all documents (see votes.py), which gives each
document a probability of being good. These probabilities then train a linear scorer on
hashed byte trigrams and measures of the text. The scorer generalises what the labellers found:
it judges every document by all of its text instead of by a few thresholds.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents
from changelake.llm.votes import VoteModel, count_votes, fit_votes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRIGRAM_BITS = 12
TRIGRAMS = 1 << TRIGRAM_BITS
#: Documents that train the scorer, about; each sends one small vector to the driver.
TRAINING_ROWS = 4000
KEEP_PROBABILITY = 0.5
STEPS = 400

_KINDS = np.zeros((256, 4))
_KINDS[[ord(c) for c in string.punctuation], 0] = 1
_KINDS[[ord(c) for c in string.ascii_uppercase], 1] = 1
_KINDS[[ord(c) for c in string.digits], 2] = 1
_KINDS[[ord(c) for c in string.whitespace], 3] = 1
_IS_MARK, _IS_BLANK = _KINDS[:, 0] == 1, _KINDS[:, 3] == 1

#: The labellers: a measure, the values from which and up to which it votes bad, and between which it votes good.
LABELLERS = (
    ("marks", (-1, 0.11), (0.008, 0.05)),
    ("capitals", (-1, 0.3), (0.0, 0.1)),
    ("digits", (-1, 0.25), (0.0, 0.08)),
    ("word_size", (2, 16), (3.5, 11)),
    ("variety", (0.15, 2), (0.3, 1.1)),
    ("word_ends", (-1, 0.4), (0.04, 0.25)),
    ("doubles", (-1, 0.2), (-1, 0.05)),
)


def measure(raw: bytes) -> np.ndarray:
    """One value for each labeller: shares of marks, capitals and digits, bytes in a word, share of different
    words, share of words that end with a mark, and share of words equal to the one before."""
    words = raw.split()
    n, chars = max(1, len(words)), max(1, len(raw))
    codes = np.frombuffer(raw, np.uint8)
    marks, capitals, digits, blanks = np.bincount(codes, minlength=256) @ _KINDS
    ends = np.count_nonzero(_IS_MARK[codes[:-1]] & _IS_BLANK[codes[1:]])
    solid = max(1, chars - blanks)
    doubles = sum(map(bytes.__eq__, words[1:], words))
    return np.array([marks / solid, capitals / solid, digits / solid, solid / n, len(set(words)) / n, ends / n, doubles / n])


def votes_of(values: np.ndarray) -> list[int]:
    def vote(x: float, bad: tuple[float, float], good: tuple[float, float]) -> int:
        return -1 if x <= bad[0] or x >= bad[1] else int(good[0] <= x <= good[1])

    return [vote(x, bad, good) for x, (_, bad, good) in zip(values, LABELLERS, strict=True)]


def trigrams(raw: bytes) -> np.ndarray:
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    mixed = (b[:-2] * 0x9E3779B1) ^ (b[1:-1] * 0x85EBCA77) ^ (b[2:] * 0xC2B2AE3D) if len(b) > 2 else b[:0]
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIGRAM_BITS)


def side_features(votes: list[int]) -> np.ndarray:
    """One-hot votes: the measures as the linear scorer sees them."""
    return np.array([v == x for v in votes for x in (-1, 0, 1)], np.float32)


@dataclass(frozen=True)
class Scorer:
    """weights: of each trigram's share of the text, then of the side features, then the bias."""

    weights: np.ndarray

    def probability(self, raw: bytes) -> float:
        found = trigrams(raw)
        score = self.weights[found].sum() / max(1, len(found)) * SCALE
        score += self.weights[TRIGRAMS:-1] @ side_features(votes_of(measure(raw))) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(score, -500, 500))))


#: Trigram shares are small numbers; this brings them near the side features.
SCALE = 30.0


def train(x: np.ndarray, good: np.ndarray) -> Scorer:
    """Logistic regression on probabilities as labels, both classes weighing alike, by Adam steps. x: from ``training_matrix``."""
    weight = good / max(1e-9, good.sum()) + (1 - good) / max(1e-9, (1 - good).sum())
    weight /= max(1e-9, weight.sum())
    weight, good = weight.astype(np.float32), good.astype(np.float32)
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        g = x.T @ (weight * (p - good)) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Scorer(w)


def training_sample(texts: DataFrame, share: float) -> DataFrame:
    """About ``share`` of the rows (key, text). Copies of a text under other keys are chosen each for itself."""
    return texts.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")


def fit(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS, key: str = "doc_id") -> Scorer:
    """Train on ``docs``: the labellers' votes are counted over all of them, the scorer sees about ``rows``.

    The sample depends on the keys and texts alone. Texts without a word are left out.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length(F.trim("text")) > 0)
    names = [name for name, _, _ in LABELLERS]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([votes_of(measure(t.as_py().encode())) for t in batch.column(0)], np.int32).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=names)

    counts = count_votes(texts.select("text").mapInArrow(vote, ", ".join(f"{n} int" for n in names)), names)
    model = fit_votes(counts, len(names))
    share = min(1.0, rows / max(1, sum(counts.values())))
    vectors = training_sample(texts, share).mapInArrow(lambda b: training_vectors(b, model), "places binary, features binary, good double").toArrow()
    if not vectors.num_rows:
        return Scorer(np.zeros(TRIGRAMS + 3 * len(names) + 1))
    return train(training_matrix(vectors, TRIGRAMS + 3 * len(names)), vectors["good"].to_numpy())


def training_matrix(vectors: pa.Table, size: int) -> np.ndarray:
    """A row for each of ``vectors``: its ``size`` features, then 1 for the bias. Filled in place, since it is the largest thing the driver holds."""
    x = np.zeros((vectors.num_rows, size + 1), np.float32)
    x[:, -1] = 1
    for row, places, features in zip(x, vectors["places"], vectors["features"], strict=True):
        row[np.frombuffer(places.as_buffer(), np.uint16)] = np.frombuffer(features.as_buffer(), np.float32)
    return x


def training_vectors(batches: Iterator[pa.RecordBatch], model: VoteModel) -> Iterator[pa.RecordBatch]:
    """Each text's features other than 0 with their places, and its probability of being good."""
    for batch in batches:
        places, features, good = [], [], []
        for t in batch.column(0):
            raw = t.as_py().encode()
            found, votes = trigrams(raw), votes_of(measure(raw))
            shares = np.bincount(found, minlength=TRIGRAMS) * (SCALE / max(1, len(found)))
            whole = np.concatenate([shares, side_features(votes)]).astype(np.float32)
            found = np.flatnonzero(whole)
            places.append(found.astype(np.uint16).tobytes())
            features.append(whole[found].tobytes())
            good.append(model.good(tuple(votes)))
        columns = [pa.array(places, pa.binary()), pa.array(features, pa.binary()), pa.array(good, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["places", "features", "good"])


def score_documents(docs: DataFrame, scorer: Scorer, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with ``name``, each row's probability of being good; 0 for a null text or one without a word."""
    columns = [c for c in docs.columns if c != name]
    kept = docs.select(*columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = ((t.as_py() or "").encode() for t in batch.column(columns.index(text)))
            found = pa.array([scorer.probability(r) if r.strip() else 0.0 for r in raws], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*columns, name])

    return kept.mapInArrow(score, kept.withColumn(name, F.lit(0.0).cast("double")).schema)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, trained on them, takes for good; columns unchanged."""
    name = "__quality"
    return score_documents(docs, fit(docs), name=name).where(F.col(name) >= KEEP_PROBABILITY).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether it stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = score_documents(docs, fit(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= KEEP_PROBABILITY).alias("kept"))
