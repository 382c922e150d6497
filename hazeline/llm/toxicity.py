"""Severity of toxic language by ordinal regression on words.

The labels say only whether a text is toxic.  Toxic texts are graded by how
much of the text is made of words that tell them from clean ones.  One set of
word weights serves all grades: the cumulative-link model

    P(grade >= k) = sigmoid(weights . features - threshold_k)

has only the thresholds per grade.  The sum of these chances is the expected
severity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
GRADES = 3
#: Labelled texts that the model is fitted on, at most.
SAMPLE = 12_000
#: Words and word beginnings that get a weight, at most.
FEATURES = 3000
#: Words a worker remembers before it starts anew.
REMEMBERED = 300_000


def features_of(word: str) -> list[str]:
    """A word and the beginnings it extends, so that inflected forms share a weight."""
    return [word, *(word[:k] + "+" for k in range(4, min(9, len(word))))]


class WordFeatures(dict):
    """Numbers of the weighted features of each word."""

    def __init__(self, names: list[str]):
        self.number = {name: k for k, name in enumerate(names)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = tuple(self.number[f] for f in features_of(word) if f in self.number)
        return found

    def counts(self, text: str | None) -> tuple[Counter, int, int]:
        """How often each feature occurs, the number of words with one, and of all words."""
        words = WORD.findall(text.lower()) if text else []
        found: Counter = Counter()
        marked = 0
        for word, n in Counter(words).items():
            if own := self[word]:
                marked += n
                for k in own:
                    found[k] += n
        return found, marked, len(words)


def telling_features(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Features that toxic texts have far more often than clean ones."""
    hits: Counter = Counter()
    for text in (t for t, x in zip(texts, toxic, strict=True) if x):
        hits.update({f for w in set(WORD.findall(text.lower())) for f in features_of(w)})
    hits = Counter({f: n for f, n in hits.items() if n >= 5})
    clean: Counter = Counter()
    for text in (t for t, x in zip(texts, toxic, strict=True) if not x):
        clean.update(hits.keys() & set(chain.from_iterable(map(features_of, set(WORD.findall(text.lower()))))))
    many, few = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
    ratio = {f: np.log((n + 0.5) / many) - np.log((clean[f] + 0.5) / few) for f, n in hits.items()}
    chosen = sorted((f for f in ratio if ratio[f] > 1.5), key=lambda f: (-hits[f] * ratio[f], f))
    return sorted(chosen[:FEATURES])


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, features: int, levels: int, steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that make the grades most likely (Adam on sparse rows)."""
    n = len(grades)
    size = features + levels
    # The first threshold, then the logarithms of the gaps above it.
    state = np.zeros(size)
    first, second = np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        weights, raw = state[:features], state[features:]
        gaps = np.exp(raw[1:])
        thresholds = raw[0] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, values * weights[columns], n)
        reach = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        reach = np.hstack((np.ones((n, 1)), reach, np.zeros((n, 1))))
        above, below = reach[np.arange(n), grades], reach[np.arange(n), grades + 1]
        chance = np.maximum(above - below, 1e-12)
        slope = np.zeros((n, levels + 2))
        slope[np.arange(n), grades] += above * (1 - above) / chance
        slope[np.arange(n), grades + 1] -= below * (1 - below) / chance
        by_threshold = slope[:, 1:-1].mean(axis=0)
        by_raw = np.cumsum(by_threshold[::-1])[::-1]
        by_raw[1:] *= gaps
        gradient = np.concatenate((np.bincount(columns, values * (above + below - 1)[rows], features) / n + 1e-4 * weights, by_raw))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        state = state - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return state[:features], state[features] + np.concatenate(([0.0], np.cumsum(np.exp(state[features + 1 :]))))


def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from all rows of ``text, toxic``: a row per feature, and a nameless row per threshold."""
    texts, flags = [], []
    for batch in batches:
        texts += [t or "" for t in batch.column(0).to_pylist()]
        flags += batch.column(1).to_pylist()
    toxic = np.array(flags, bool)
    if not toxic.any() or toxic.all() or not (names := telling_features(texts, toxic)):
        return
    words = WordFeatures(names)
    counted = [words.counts(t) for t in texts]
    share = np.array([marked / max(1, total) for _, marked, total in counted])
    cuts = np.quantile(share[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(cuts, share, side="left"), 0)
    # Grades that no text has would leave a threshold open.
    present, grades = np.unique(grades, return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(c) for c, _, _ in counted])
    columns = np.array([k for c, _, _ in counted for k in c], np.int64)
    values = np.log1p(np.array([v for c, _, _ in counted for v in c.values()], float))
    weights, thresholds = fit_ordinal(rows, columns, values, grades, len(names), len(present) - 1)
    yield pa.RecordBatch.from_arrays([pa.array(names + [None] * len(thresholds), pa.string()), pa.array(np.concatenate((weights, thresholds)))], names=["feature", "value"])


def score_texts(names: list[str], weights: np.ndarray, thresholds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures(names)
        for batch in batches:
            score = np.zeros(len(batch))
            for row, text in enumerate(batch.column(1)):
                found = words.counts(text.as_py())[0]
                score[row] = sum(weights[k] * np.log1p(n) for k, n in found.items())
            reach = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array((reach >= 0.5).sum(axis=1).astype(np.int32)), pa.array(reach.sum(axis=1)), pa.array((reach[:, :1] >= 0.5).any(axis=1)),
            ], names=["doc_id", "grade", "expected_severity", "toxic"])

    return run


def toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """Grade every text: ``doc_id, grade, expected_severity, toxic``.

    ``grade`` is 0 for clean text and rises with severity; ``toxic`` is true from
    grade 1 on.  The model is fitted on at most ``sample`` labelled texts, chosen
    by a hash of their id.  Rows without a label value are not used.  If labels
    are missing or all equal, every text gets grade 0.  Null and empty texts are
    clean.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    marks = labels.select(F.col(id_column).cast("long").alias("doc_id"), (F.col(label_column) > 0).alias("toxic")).dropna()
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample's bound makes it safe to broadcast and to gather in one task.
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    model = labelled.repartition(1).mapInArrow(fit_sample, "feature string, value double").collect()
    names = [r.feature for r in model if r.feature is not None]
    weights = np.array([r.value for r in model if r.feature is not None])
    thresholds = np.array([r.value for r in model if r.feature is None])
    return docs.mapInArrow(score_texts(names, weights, thresholds), "doc_id long, grade int, expected_severity double, toxic boolean")
