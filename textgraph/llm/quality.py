"""Score text quality without hand-made labels.

Several simple labellers vote good, bad or nothing on each text. Texts can be bad in as many
ways as there are labellers; expectation-maximisation finds, from how the votes agree over all
documents, how likely each labeller votes what on good texts and on each kind of bad ones.
The resulting probabilities are the training labels of a linear scorer over hashed
character trigrams, which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENT, GOOD, BAD = 0, 1, 2
LABELLERS = 6
FEATURES = 1024
TRAINING_ROWS = 10_000  # upper bound, roughly, of the texts that the scorer is fitted on
SCORES = "doc_id bigint, score double, keep boolean, votes array<int>"
MARKS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_{|}~", np.uint8))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTERS = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value <= good_below else BAD if value >= bad_above else SILENT


def label_votes(text: str | None) -> list[int]:
    """The votes of all labellers on ``text``; they are silent on texts without words."""
    words = text.split() if text else []
    if not words:
        return [SILENT] * LABELLERS
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters, length = max(1, count[LETTERS].sum()), len(words)
    return [
        _vote(count[MARKS].sum() / letters, 0.005, 0.04),          # marks that prose hardly uses
        _vote(count[UPPER].sum() / letters, 0.12, 0.5),            # capitals
        _vote((count[33] + count[63]) / length, 0.05, 0.4),        # exclamation and question marks
        SILENT if length < 30 else _vote(np.mean([len(w) > 3 for w in words]), 0.75, 0.93),  # prose has many short words
        _vote(sum(not w[-1].isalnum() and w[-1] not in ".,;:!?)'\"" for w in words) / length, 0.02, 0.3),  # odd word ends
        SILENT if length < 50 else _vote(1 - len(set(words)) / length, 0.7, 0.9),  # the same words again and again
    ]


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, then how much of the words repeats.

    The last ten features mark the tenth in which the share of repeated words falls, for
    texts of 50 words or more. All are zero for texts under three bytes.
    """
    features = np.zeros(FEATURES + 10)
    b = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return features
    mixed = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D).astype(np.uint32)
    features[:FEATURES] = np.sqrt(np.bincount((mixed ^ (mixed >> 15)) & (FEATURES - 1), minlength=FEATURES) / len(mixed))
    words = text.split()
    if len(words) >= 50:
        features[FEATURES + int(10 * (1 - len(set(words)) / len(words)))] = 1
    return features


def estimate_labellers(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns and how often each occurs.

    Returns the vote chances ``[kind of text, labeller, vote]``, where kind 0 is good text
    and kind ``i`` the one that labeller ``i - 1`` objects to, and each pattern's
    probability of being good.
    """
    labellers = np.arange(votes.shape[1])
    # Any text may be good; one of a bad kind has the vote that the kind is named for.
    possible = np.hstack([np.ones((len(votes), 1)), votes == BAD])
    # The start: a text nobody objects to is good, others are of the kinds objected to.
    kinds = np.hstack([~(votes == BAD).any(axis=1, keepdims=True), votes == BAD]).astype(float)
    kinds /= kinds.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = kinds * times[:, None]
        chances = np.stack([weight.T @ (votes == vote) + 0.1 for vote in (SILENT, GOOD, BAD)], axis=2)
        chances /= chances.sum(axis=2, keepdims=True)
        logs = np.log(weight.sum(axis=0) + 0.1) + np.log(chances[:, labellers, votes]).sum(axis=2).T
        kinds = possible * np.exp(logs - np.where(possible > 0, logs, -np.inf).max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return chances, kinds[:, 0]


@dataclass
class QualityModel:
    """Weights of the linear scorer, and each labeller's estimated vote chances."""
    weights: np.ndarray
    bias: float
    chances: np.ndarray

    def score(self, text: str | None) -> float:
        """Chance of good quality; 0 for texts without words."""
        if not text or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-(text_features(text) @ self.weights + self.bias))))


def _fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Nesterov's gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x) + 1e-6 * ahead
        w, last = ahead - 2 * slope, w
        ahead = w + k / (k + 3) * (w - last)
    return w[:-1], float(w[-1])


def fit_quality_model(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``docs`` (``doc_id, text``) without labels.

    Vote patterns are counted over all rows; there are at most ``3 ** LABELLERS`` of them.
    The scorer is fitted on about ``training_rows`` rows picked by a hash of their id, or of
    their text where the id is null. Repeated rows are picked together.
    """
    def count(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([label_votes(t.as_py()) for t in batch.column(0)], pa.list_(pa.int32()))], ["votes"])

    def describe(batches):
        import pyarrow as pa
        for batch in batches:
            texts = [t.as_py() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([label_votes(t) for t in texts], pa.list_(pa.int32())),
                 pa.array([text_features(t).astype(np.float32).tobytes() for t in texts], pa.binary())], ["votes", "features"])

    patterns = docs.select("text").mapInArrow(count, "votes array<int>").groupBy("votes").agg(F.count("*").alias("n")).collect()
    if not patterns:
        return QualityModel(np.zeros(FEATURES + 10), 0.0, np.full((LABELLERS + 1, LABELLERS, 3), 1 / 3))
    patterns.sort(key=lambda r: r["votes"])
    votes, times = np.array([r["votes"] for r in patterns]), np.array([r["n"] for r in patterns], float)
    chances, good = estimate_labellers(votes, times)
    known = {tuple(v): g for v, g in zip(votes.tolist(), good)}
    last = min(2 ** 63 - 1, int(training_rows / times.sum() * 2 ** 64) - 2 ** 63)
    picked = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"))  # over the whole range of a bigint
    sample = docs.where(picked <= last).select("text").mapInArrow(
        describe, "votes array<int>, features binary").collect()
    sample = [r for r in sample if any(r["votes"])]
    if not sample:
        return QualityModel(np.zeros(FEATURES + 10), 0.0, chances)
    x = np.array([np.frombuffer(r["features"], np.float32) for r in sample], float)
    return QualityModel(*_fit_linear(x, np.array([known[tuple(r["votes"])] for r in sample])), chances)


def score_quality(docs: DataFrame, model: QualityModel, keep_from: float = 0.5) -> DataFrame:
    """``doc_id, score, keep, votes`` for every row of ``docs``; texts without words score 0."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            scores = np.array([model.score(t) for t in texts], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(scores >= keep_from),
                 pa.array([label_votes(t) for t in texts], pa.list_(pa.int32()))], ["doc_id", "score", "keep", "votes"])

    return docs.select("doc_id", "text").mapInArrow(run, SCORES)
