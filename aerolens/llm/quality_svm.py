"""Text quality by a linear classifier on naive-Bayes features.

A text is the set of its n-grams: its words, and runs of three word shapes (``Aa.``, ``a###``), in which a
word equal to the one before it reads ``=``. Each n-gram is scaled by the log ratio of its frequencies in
good and bad texts, counted over all labelled documents. A support vector machine on the scaled vectors is
fitted by dual coordinate descent (Wang and Manning 2012; Hsieh et al. 2008), and its margins are turned
into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import hash_sample, map_batches
from aerolens.session import ship_package

BUCKETS = 1 << 18  # n-grams are hashed; the model's size doesn't depend on the corpus
SAMPLE_ROWS = 10_000  # labelled texts the machine is fitted on, at most
KEEP_ABOVE = 0.3
_RUNS = re.compile(rb"([a-z\x80-\xff]+)|([A-Z]+)|([0-9]+)")
_CACHE_WORDS = 500_000


class _Words(dict):
    """Bucket and shape of words seen so far, emptied when full so that memory stays bounded."""

    def __missing__(self, word: bytes) -> tuple[int, bytes]:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        shape = zlib.crc32(_RUNS.sub(lambda m: b"aA0"[m.lastindex - 1 : m.lastindex], word)).to_bytes(4)  # short, however long the word
        self[word] = found = (zlib.crc32(word) % BUCKETS, shape)
        return found


_WORDS, _SHAPES = _Words(), {}


def text_features(text: bytes | None) -> np.ndarray:
    """The distinct hashed n-grams of a text."""
    words = (text or b"").split()
    known = [_WORDS[w] for w in words]
    shapes = [b"="] * len(words)
    for i, (_bucket, shape) in enumerate(known):
        if not i or words[i] != words[i - 1]:
            shapes[i] = shape
    if len(_SHAPES) >= _CACHE_WORDS:
        _SHAPES.clear()
    found = {b for b, _ in known}
    for gram in set(zip(shapes, shapes[1:], shapes[2:], strict=False)):
        if gram not in _SHAPES:
            _SHAPES[gram] = zlib.crc32(b" ".join(gram), 1) % BUCKETS
        found.add(_SHAPES[gram])
    return np.fromiter(found, np.int64, len(found))


@dataclass(frozen=True)
class Classifier:
    weights: np.ndarray  # per bucket, the log ratio included
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        """Probability that a text is good."""
        margin = self.weights[features].sum() / np.sqrt(max(len(features), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def dual_descent(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared norm plus ``cost`` times the hinge losses; ``y`` is +1 or -1.

    One dual variable per row is solved exactly at a time, the weights following it.
    """
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norm = np.array([v @ v + 1 for v in values])
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slack = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slack / norm[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps on softened labels."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margin, np.ones_like(margin)])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (p - target) + 1e-3 * curve)
        curve = curve - step
        if np.abs(step).max() < 1e-8:
            break
    return float(max(curve[0], 0)), float(curve[1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per bucket and label of one task."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[good, text_features(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "bad", "good"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn from labelled documents: ``doc_id`` and ``text``; ``doc_id`` and ``quality`` (1 good, 0 bad).

    Frequencies are counted over all of them; the machine is fitted on at most ``sample_rows``, chosen by a
    hash of the id. Rows with a null id or label are ignored. Without both labels every text scores the share
    of good ones (a half without any).
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("good"))
    # Labels grow with the corpus, so the join is a merge at every size.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known.hint("merge"), "doc_id")
    counted = map_batches(texts.select("text", "good"), _count, "bucket long, bad long, good long").groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    table = counted.toPandas()  # at most BUCKETS rows
    counts = np.zeros((2, BUCKETS))
    counts[:, table["bucket"]] = table[["bad", "good"]].to_numpy().T
    share = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratio = np.log(share[1] / share[0])

    features = F.arrow_udf(lambda t: pa.array([text_features(x) for x in t.cast(pa.binary()).to_pylist()], pa.list_(pa.int64())), "array<long>")
    picked = hash_sample(known, sample_rows, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample_rows)
    # The picked rows are bounded by sample_rows, so they can be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "good", features(F.coalesce("text", F.lit(""))).alias("f"))
    rows = sorted(sample.toPandas().itertuples(index=False), key=lambda r: (r.doc_id, r.good, len(r.f)))
    good = np.array([r.good == 1 for r in rows], bool)
    if good.all() or not good.any():
        p = (good.sum() + 1) / (len(good) + 2)
        return Classifier(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(p / (1 - p))))
    weights, bias = dual_descent([r.f for r in rows], ratio, np.where(good, 1.0, -1.0))
    model = Classifier(weights, bias, 1.0, 0.0)
    margin = np.array([model.weights[r.f].sum() / np.sqrt(max(len(r.f), 1)) + bias for r in rows])
    return Classifier(weights, bias, *calibrate(margin, good))


def quality_score(text: Column, model: Classifier) -> Column:
    """Score of a text column between 0 and 1; a null text is an empty one."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text_features(t)) for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return of(text)


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Per row ``doc_id``, ``score`` and ``predicted``, 1 from ``KEEP_ABOVE`` on. Every row is scored by its text alone."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).select("doc_id", "score", (F.col("score") >= KEEP_ABOVE).cast("int").alias("predicted"))
