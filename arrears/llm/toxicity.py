"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Labels say whether a text is toxic; the fit grades the toxic ones by how many of the words that set toxic
texts apart they hold: 0 clean, 1 toxic, 2 toxic with more of these words than the median. One weight
vector serves both thresholds: ``P(grade <= k) = sigmoid(threshold_k - score)``, where the score sums the
weights of a text's distinct words and of their first letters. The output is the expected grade.

The fit runs on a bounded sample of labelled rows; every document is scored over its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.tables import documents, read

#: Most labelled rows in the fit; a third of them at most are toxic ones. They are drawn by a hash of the id.
SAMPLE_ROWS = 6000
#: Features kept for the fit, those that tell toxic texts from others best.
MOST_FEATURES = 4096
#: First letters of a word that are features besides the word itself.
PREFIXES = (4, 5)
#: Texts of this expected grade or more are rejected.
REJECT_FROM = 0.3
#: Words whose weight a task remembers.
KNOWN_WORDS = 1 << 20

WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[int]:
    return [crc32(word.encode()), *(crc32(f"{word[:n]}-".encode()) for n in PREFIXES if len(word) >= n)]


class SeverityModel(NamedTuple):
    """Feature weights and the ascending thresholds between grades."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the probability to lie above."""
        return sum((1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds), np.zeros(len(score)))


class WordScores(dict):
    """The weight a word adds to a text's score, worked out when first asked for."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = score = sum(self.weights.get(f, 0.0) for f in _features(word))
        return score

    def of_text(self, text: str | None) -> float:
        return sum(map(self.__getitem__, set(WORD.findall(text.lower())))) if text else 0.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 5e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model with an L1 penalty, by accelerated proximal gradient.

    ``row`` and ``column`` list the cells of a sparse count matrix; a cell may be listed repeatedly.
    """
    n, levels = len(grades), int(grades.max()) + 1
    times = lambda w: np.bincount(row, w[column], n)
    back = lambda g: np.bincount(column, g[row], n_features)
    v = np.ones(n_features)
    for _ in range(20):
        v = back(times(v))
        norm = np.linalg.norm(v)
        v /= norm or 1
    step = n / max(norm, 1.0)
    w = ahead = np.zeros(n_features)
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=levels))[:-1] / n, 0.01, 0.99)
    cuts = cuts_ahead = np.maximum.accumulate(np.log(shares / (1 - shares)) + 0.1 * np.arange(levels - 1))
    momentum = 1.0
    for _ in range(steps):
        edges = np.concatenate(([-np.inf], cuts_ahead, [np.inf]))
        score = times(ahead)
        above, below = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        likely = np.maximum(above - below, 1e-9)
        slope = back(1 - above - below) / n
        pull = np.bincount(grades, above * (1 - above) / likely, levels)[:-1] - np.bincount(grades, below * (1 - below) / likely, levels)[1:]
        new = ahead - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_cuts = np.maximum.accumulate(cuts_ahead + pull / n)
        momentum, last = (1 + np.sqrt(1 + 4 * momentum**2)) / 2, momentum
        ahead, cuts_ahead = new + (last - 1) / momentum * (new - w), np.maximum.accumulate(new_cuts + (last - 1) / momentum * (new_cuts - cuts))
        w, cuts = new, new_cuts
    return w, cuts


def training_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``toxic, text`` of at most ``rows`` labelled documents, a third of them at most toxic, drawn by a hash of the id."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter("id is not null and toxic is not null")
    draw = lambda toxic, n: known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(n)
    drawn = draw(1, rows // 3).union(draw(0, rows - rows // 3))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(drawn), "id").select("toxic", "text")  # at most ``rows`` ids


def fit_severity(sample: DataFrame) -> SeverityModel:
    """Fit on ``toxic, text`` rows. Without rows of both kinds, every text gets severity 0."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(WORD.findall((t or "").lower()))) for t in batch.column(1).to_pylist()]
            found = [np.array([f for w in ws for f in _features(w)], np.uint32).tobytes() for ws in words]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["toxic", "features"])

    rows = sample.mapInArrow(extract, "toxic int, features binary").toPandas()
    rows = rows.sort_values(["toxic", "features"])  # the same fit whatever order the tasks end in
    toxic = rows["toxic"].to_numpy(np.int64)
    if not len(rows) or toxic.min() == toxic.max():
        return SeverityModel({}, ())
    lists = [np.frombuffer(f, np.uint32) for f in rows.pop("features")]
    row, feature = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists]), np.concatenate(lists)
    names = np.unique(feature)
    column = np.searchsorted(names, feature).astype(np.int32)
    has, has_toxic = np.zeros(len(names)), np.zeros(len(names))
    for features, is_toxic in zip(lists, toxic):
        own = np.searchsorted(names, np.unique(features))
        has[own] += 1
        has_toxic[own] += is_toxic
    del lists, feature
    n, n_toxic = len(rows), toxic.sum()
    expected = has * n_toxic / n
    strength = (has_toxic - expected) / np.sqrt(np.maximum(expected * (1 - has / n), 1e-9))
    kept = np.argsort(-np.abs(strength), kind="stable")[:MOST_FEATURES]
    markers = (strength > 4) & (has_toxic >= 0.9 * has)

    amount = np.bincount(row, markers[column], n)
    grades = toxic * (1 + (amount > np.median(amount[toxic == 1])))
    place = np.full(len(names), -1)
    place[kept] = np.arange(len(kept))
    used = place[column] >= 0
    weights, cuts = fit_ordinal(row[used], place[column[used]], grades, len(kept))
    return SeverityModel({int(names[k]): float(w) for k, w in zip(kept, weights) if w}, tuple(map(float, cuts)))


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected grade of a whole text. A null or empty text, or one without words, has severity 0."""

    @F.pandas_udf("double")
    def expected_grade(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordScores(model.weights)
        floor = model.severity(np.zeros(1))[0]
        for texts in batches:
            scores = np.fromiter(map(words.of_text, texts), float, len(texts))
            yield pd.Series(np.maximum(model.severity(scores) - floor, 0.0) if len(texts) else scores)

    return expected_grade(text)


def fit_from_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> SeverityModel:
    return fit_severity(training_sample(docs, labels, id_column, text_column, label_column))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity (0 to 2) of every document of the folder, and whether it is rejected as toxic."""
    docs = documents(spark, folder)
    model = fit_from_labels(docs, read(spark, folder, "labels"))
    graded = docs.select("doc_id", severity(F.col("text"), model).alias("severity"))
    return graded.withColumn("rejected", F.col("severity") >= REJECT_FROM)
