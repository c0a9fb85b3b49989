"""Quality classifier learned from positives and unlabelled text.

Labels of bad text are rare and soon dated.  This classifier takes trusted good
documents and a sample of unlabelled ones, estimates which part of the latter is
good, and minimises the non-negative unbiased risk: the risk that labelled data
would give, written with these two samples and kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Documents fitted on at most: trusted ones and unlabelled ones.
TRUSTED, UNLABELLED = 5_000, 8_000
#: Bins for pairs of neighbouring bytes.
PAIRS = 512
STEPS, RATE, DECAY = 400, 0.03, 1e-4


def features(text: str | None) -> np.ndarray:
    """Measures of the whole text: bytes, byte pairs, and how much of it is said again."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out = np.zeros(256 + PAIRS + 5, np.float32)
    if not len(data):
        return out
    out[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
    if len(data) > 1:
        pairs = (data[:-1].astype(np.int32) * 157 + data[1:]) % PAIRS
        out[256:-5] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / len(pairs))
    words, lines = text.split(), [line for line in text.split("\n") if line]
    windows = list(zip(words, words[1:], words[2:]))
    out[-5] = np.log1p(len(words))
    out[-4] = len(data) / (len(words) + 1) / 10
    out[-3] = 1 - len(set(words)) / max(len(words), 1)
    out[-2] = 1 - len(set(windows)) / max(len(windows), 1)
    out[-1] = 1 - len(set(lines)) / max(len(lines), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(gradient, size: int) -> np.ndarray:
    """Weights after Adam steps along ``gradient``."""
    weights, mean, square = (np.zeros(size, np.float32) for _ in range(3))
    for step in range(1, STEPS + 1):
        slope = gradient(weights) + DECAY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The part of the unlabelled rows that is good.

    A classifier of trusted against unlabelled rows learns one half of each.  Where
    only good rows of the other half score high, the unlabelled share there over
    the trusted share is the prior; elsewhere this ratio is larger.
    """
    t, u = trusted[::2], unlabelled[::2]
    weights = _descend(
        lambda w: t.T @ (_sigmoid(t @ w) - 1) / len(t) + u.T @ _sigmoid(u @ w) / len(u), trusted.shape[1]
    )
    good, mixed = trusted[1::2] @ weights, unlabelled[1::2] @ weights
    ratios = [np.mean(mixed >= cut) / np.mean(good >= cut) for cut in np.quantile(good, np.linspace(0.02, 0.7, 35))]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of the classifier; the last weight is the constant."""
    both = np.concatenate([trusted, unlabelled])
    centre, scale = both.mean(0), both.std(0) + 1e-3
    t, u = (np.column_stack([(x - centre) / scale, np.ones(len(x), np.float32)]) for x in (trusted, unlabelled))
    prior = estimated_prior(t, u)

    def gradient(w: np.ndarray) -> np.ndarray:
        good, mixed = _sigmoid(t @ w), _sigmoid(u @ w)
        bad_risk = np.mean(-np.log(1 - mixed + 1e-7)) - prior * np.mean(-np.log(1 - good + 1e-7))
        bad_slope = u.T @ mixed / len(u) - prior * (t.T @ good) / len(t)
        if bad_risk < 0:
            return -bad_slope
        return prior * (t.T @ (good - 1)) / len(t) + bad_slope

    return centre, scale, _descend(gradient, t.shape[1])


def _sampled(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of up to ``most`` documents of ``ids``, chosen by hash."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(x.as_py()).tobytes() for x in batch.column(0)], pa.binary())], names=["f"])

    rows = texts.mapInArrow(run, "f binary").limit(2 * most).collect()
    return np.array([np.frombuffer(row["f"], np.float32) for row in rows]).reshape(len(rows), 256 + PAIRS + 5)


def quality_scores(docs: DataFrame, trusted: DataFrame, learnable: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``score``, the chance that ``text`` is good.

    ``trusted`` and ``learnable`` hold the doc_id of good documents and of those that
    may serve as unlabelled text.  Every whole text gets a score; NULL counts as
    empty.  Without rows to learn from, each score is 0.5.
    """
    good, mixed = _sampled(docs, trusted, TRUSTED), _sampled(docs, learnable, UNLABELLED)
    learned = fit(good, mixed) if len(good) > 1 and len(mixed) > 1 else None

    def score(text: str | None) -> float:
        if learned is None:
            return 0.5
        centre, scale, weights = learned
        return float(_sigmoid((features(text) - centre) / scale @ weights[:-1] + weights[-1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], "score"])

    kept = docs.select(*keep)
    schema = ", ".join([*[f"`{k}` {v}" for k, v in kept.dtypes], "score double"])
    return docs.select(*keep, F.col("text").alias("whole text")).mapInArrow(run, schema)
