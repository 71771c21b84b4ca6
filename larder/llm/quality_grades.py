"""Quality grades: an ordinal model of graded ratings.

One score per text is shared by all grades; ordered thresholds cut it into
grades (a cumulative-link model), so that the probability of grade ``k`` or
better falls as ``k`` rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text_model import (Examples, Terms, minimise, sigmoid, spread, term_rows, text_scores,
                                   training_sample)
from larder.llm.textblock import TextBlock, map_blocks

PENALTY = 3e-4
KEEP_GRADE = 1
KEEP_FROM = 0.5
TERMS = Terms(word_grams=(1,), byte_grams=(4,))


@dataclass(frozen=True)
class GradeModel:
    """Weights of hashed terms, and the threshold below each grade from 1 on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, block: TextBlock) -> np.ndarray:
        """Probability of each grade from 1 on, or better, per text."""
        return sigmoid(text_scores(block, TERMS, self.weights)[:, None] - self.thresholds)


def label_grade(labels: DataFrame) -> Column:
    """Grade of a label row: 0 poor, 1 good but toxic, 2 good; null if a needed label is."""
    return (F.when(labels["quality"] == 0, 0)
            .when((labels["quality"] == 1) & labels["toxic"].isNotNull(), F.when(labels["toxic"] == 1, 1).otherwise(2)))


def fit(documents: DataFrame, labels: DataFrame, grade: Column, n_grades: int = 3, doc_id: str = "doc_id",
        text: str = "text", **sample) -> GradeModel:
    """Fit the shared weights and the thresholds to grades 0 to ``n_grades`` - 1.

    Without ratings every text is taken for good; with ratings of one grade only,
    the thresholds alone tell.
    """
    rows, grades = term_rows(training_sample(documents, labels, grade, doc_id, text, **sample), TERMS)
    above = np.array([((grades >= k).sum() + 1) / (len(grades) + 2) for k in range(1, n_grades)])
    if not len(rows):
        return GradeModel(np.zeros(1 << TERMS.bits, np.float32), np.arange(n_grades - 1) - 3.0)
    first = -np.log(above / (1 - above))
    x, m = Examples(rows, TERMS.bits), n_grades - 1
    reach = grades[:, None] >= np.arange(1, n_grades)

    def cuts(z: np.ndarray) -> np.ndarray:
        """Ordered thresholds: the first, then positive steps given by their logarithms."""
        return np.cumsum(np.append(z[0], np.exp(np.clip(z[1:], -20, 20))))

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        """Minus the mean log-probability of the given grades."""
        tail = sigmoid((x.scores(w[:-m]))[:, None] - cuts(w[-m:]))
        edges = np.column_stack((np.ones(x.n), tail, np.zeros(x.n)))
        own = grades.astype(int)
        i = np.arange(x.n)
        chance = np.maximum(edges[i, own] - edges[i, own + 1], 1e-12)
        steep = edges * (1 - edges)
        by_cut = np.zeros((x.n, m + 2))
        by_cut[i, own] = -steep[i, own] / chance
        by_cut[i, own + 1] = steep[i, own + 1] / chance
        by_cut = by_cut[:, 1:-1]
        cut = -by_cut.mean(axis=0)
        steps = np.array([cut[k:].sum() for k in range(m)]) * np.append(1, np.exp(np.clip(w[-m:][1:], -20, 20)))
        return (-np.mean(np.log(chance)) + PENALTY / 2 * (w[:-m] @ w[:-m]),
                np.concatenate((x.gradient(by_cut.sum(axis=1)) / x.n + PENALTY * w[:-m], steps)))

    start = np.append(first[0], np.log(np.maximum(np.diff(first), 0.05)))
    w = minimise(loss, np.concatenate((np.zeros(len(x.known)), start))) if reach.any() and not reach.all() \
        else np.concatenate((np.zeros(len(x.known)), start))
    return GradeModel(spread(w[:-m], x.known, TERMS.bits), cuts(w[-m:]))


def grade_quality(documents: DataFrame, model: GradeModel, keep: list[str] | None = None, text: str = "text",
                  keep_grade: int = KEEP_GRADE, keep_from: float = KEEP_FROM) -> DataFrame:
    """Expected grade, probability of ``keep_grade`` or better, and selection of every row.

    Columns: those named in ``keep`` (``doc_id`` unless given), ``expected_grade``,
    ``tail_probability`` and ``selected``. One pass without a shuffle. A null text
    counts as empty; repeated rows are graded each.
    """
    def compute(block: TextBlock) -> dict:
        tails = model.tails(block)
        return {"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, keep_grade - 1]}

    return (map_blocks(documents, text, keep or ["doc_id"], "expected_grade double, tail_probability double", compute)
            .withColumn("selected", F.col("tail_probability") >= keep_from))
