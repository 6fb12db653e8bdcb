"""Grade how toxic documents are with ordinal regression on a few telling terms.

The model sums the weights of the telling terms that a text holds. Every
grade has a threshold of its own on that sum, but all share the weights: the
chance of at least grade k is the logistic function of sum minus threshold k.
The expected severity is the sum of these chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.llm.words import slices, texts

MAX_LABELLED = 20_000
MIN_DOCUMENTS = 3
MIN_LIFT = 20.0
STEMS = (4, 5, 6)
#: A flagged document is graded 1, 2 or 3: it holds at least so many telling terms.
GRADE_STEPS = (3, 8)

_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: bytes, gate: frozenset[str] | None = None) -> set[str]:
    """Words of a text in lower case, and the beginnings of longer words, marked with ``*``.

    ``gate`` holds the first letters of the terms that matter.
    """
    words = set(_WORD.findall(text.decode("utf-8", "replace").lower()))
    if gate is not None:
        words = {w for w in words if w[: STEMS[0]] in gate}
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEMS))


@dataclass(frozen=True)
class SeverityModel:
    """Weights by term and ascending thresholds, one for each grade above 0."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: bytes, gate: frozenset[str]) -> tuple[float, float]:
        """Expected grade of a text, and the chance that its grade is above 0."""
        total = sum(self.weights.get(t, 0.0) for t in terms_of(text, gate)) if gate else 0.0
        chances = 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - total, -50, 50)))
        return float(chances.sum()), float(chances[0])

    def gate(self) -> frozenset[str]:
        return frozenset(t.rstrip("*")[: STEMS[0]] for t in self.weights)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for text, flagged in zip(texts(batch), batch.column("flagged").to_pylist(), strict=True):
            found[flagged].update(terms_of(text))
        terms = list(found[0] | found[1])
        counts = [pa.array([found[flag][t] for t in terms], pa.int64()) for flag in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "n", "others"])


def telling_terms(sample: DataFrame) -> list[str]:
    """Terms far more frequent in flagged than in other texts.

    Few flagged texts are enough for a term, so that languages with few of
    them have terms too; the regression's penalty keeps chance terms light.
    """
    size = {r.flagged: r["count"] for r in sample.groupBy("flagged").count().collect()}
    if True not in size:
        return []
    counts = sample.select("text", "flagged").mapInArrow(_count_terms, "term string, n long, others long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))
    lift = (F.col("n") + 0.5) / (F.col("others") + 0.5) * ((size.get(False, 0) + 1) / (size[True] + 1))
    telling = counts.where((F.col("n") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT))
    return [r.term for r in telling.orderBy("term").collect()]


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, steps: int = 600, penalty: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make ``grades`` likely; (rows, columns) are the entries equal to 1."""
    top, n = int(grades.max(initial=1)), len(grades)
    weights, thresholds = np.zeros(n_columns), np.linspace(1.0, 2.0, top)
    first, second = np.zeros(n_columns + top), np.zeros(n_columns + top)
    for step in range(1, steps + 1):
        total = np.bincount(rows, weights[columns], n)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, beyond = (1 / (1 + np.exp(np.clip(bounds[grades + k] - total, -50, 50))) for k in (0, 1))
        chance = np.maximum(above - beyond, 1e-12)
        slope = np.bincount(columns, (1 - above - beyond)[rows], n_columns) / n - penalty * weights
        shift = np.bincount(grades, -above * (1 - above) / chance, top + 2)[1 : top + 1]
        shift = (shift + np.bincount(grades + 1, beyond * (1 - beyond) / chance, top + 2)[1 : top + 1]) / n
        gradient = np.concatenate([slope, shift])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights = weights + move[:n_columns]
        thresholds = np.maximum.accumulate(thresholds + move[n_columns:] + 1e-3 * np.arange(top)) - 1e-3 * np.arange(top)
    return weights, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Learn from labelled documents; ``labels`` has ``doc_id`` and ``toxic``, a flag or a grade.

    At most ``max_labelled`` labelled documents are used, drawn by a hash of
    ``doc_id``. Where ``toxic`` is only 0 or 1, flagged documents are graded by
    the number of telling terms. Without flagged documents nothing is toxic.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
    sample = sample.select("text", "toxic", (F.col("toxic") > 0).alias("flagged")).checkpoint()
    terms = telling_terms(sample)
    if not terms:
        return SeverityModel({}, (50.0,))
    place = {t: i for i, t in enumerate(terms)}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = [sorted(place[t] for t in place.keys() & terms_of(text)) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(held, pa.list_(pa.int32()))], ["grade", "terms"])

    data = sample.select("toxic", "text").mapInArrow(encode, "grade int, terms array<int>").collect()
    grades = np.array([max(0, r.grade) for r in data])
    held = np.array([len(r.terms) for r in data])
    if grades.max() == 1:
        grades = grades + (grades > 0) * sum((held >= step).astype(int) for step in GRADE_STEPS)
        grades = np.unique(grades, return_inverse=True)[1]
    rows = np.repeat(np.arange(len(data)), held)
    weights, thresholds = fit_ordinal(rows, np.array([t for r in data for t in r.terms], int), grades, len(terms))
    return SeverityModel(dict(zip(terms, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade) and ``toxic_chance`` (chance of a grade above 0).

    Earlier columns of these names are replaced. Null and empty texts hold no
    term and get the model's lowest severity.
    """
    docs = docs.drop("severity", "toxic_chance")
    gate = model.gate()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([model.severity(text, gate) for text in texts(batch)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(found[:, 1])], [*batch.schema.names, "severity", "toxic_chance"])

    added = StructType().add("severity", "double").add("toxic_chance", "double")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added.fields]))
