"""Toxicity scores that do not depend on which group a text mentions.

A logistic regression on hashed words and byte n-grams is trained on labelled
texts together with counterfactual copies, in which every identity term is
replaced by another of its kind. A penalty on the score difference between a
text and its copy keeps the terms themselves from carrying weight.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_model import (Examples, Terms, calibrate, minimise, sigmoid, spread, term_rows,
                                   text_scores, training_sample)
from larder.llm.textblock import TextBlock, map_blocks

# Terms that name a group of people, by kind; each is swapped with the next of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
PENALTY = 1e-4
SWAP_PENALTY = 0.1
TOXIC_FROM = 0.3
TERMS = Terms(word_grams=(1,), byte_grams=(5,), shares=False)

_NEXT = {a: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, a in enumerate(kind)}
_ANY = rf"(?i)\b({'|'.join(_NEXT)})\b"


def swap_identity_terms(text: str) -> str:
    """The text with every identity term replaced by the next of its kind."""
    return re.sub(_ANY, lambda m: _NEXT[m[0].lower()], text)


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic", **sample) -> np.ndarray:
    """One weight per hashed term, the last the offset, from labels 0 and 1.

    Every fifth sampled text serves to calibrate the scores as probabilities.
    Without labels of both kinds every text gets their smoothed share as its score.
    """
    taken = training_sample(documents, labels, labels[label], doc_id, text, **sample)
    rows, toxic = term_rows(taken, TERMS)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    prior = np.log(share / (1 - share))
    if not 0 < toxic.sum() < len(toxic):
        return np.append(np.zeros(1 << TERMS.bits, np.float32), prior)
    mentions = [r["text"] for r in taken.where(F.col("text").rlike(_ANY)).orderBy("place", "copy").select("text").collect()]
    pairs = [_terms(t) for m in mentions for t in (m, swap_identity_terms(m))]
    held = np.arange(len(rows)) % 5 == 4
    x = Examples([r for r, h in zip(rows, held) if not h], TERMS.bits)
    y = toxic[~held]
    swapped = Examples(pairs, TERMS.bits, x.known)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        s = x.scores(w[:-1]) + w[-1]
        off = sigmoid(s) - y
        value = np.mean(np.logaddexp(0, s) - y * s) + PENALTY / 2 * (w[:-1] @ w[:-1])
        slope = x.gradient(off) / x.n + PENALTY * w[:-1]
        if pairs:
            both = swapped.scores(w[:-1])
            change = (both[::2] - both[1::2]) / len(mentions)
            value += SWAP_PENALTY / 2 * len(mentions) * (change @ change)
            slope += SWAP_PENALTY * swapped.gradient(np.column_stack((change, -change)).ravel())
        return value, np.append(slope, off.mean())

    w = minimise(loss, np.append(np.zeros(len(x.known)), prior))
    unseen = Examples([r for r, h in zip(rows, held) if h], TERMS.bits, x.known)
    slope, offset = calibrate(unseen.scores(w[:-1]) + w[-1], toxic[held]) if unseen.n else (1.0, 0.0)
    return np.append(slope * spread(w[:-1], x.known, TERMS.bits), slope * w[-1] + offset)


def _terms(text: str) -> np.ndarray:
    return TERMS.of(TextBlock.of([text]))[1]


def score_toxicity(documents: DataFrame, weights: np.ndarray, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic`` of every row, in one pass without a shuffle.

    A null or empty text gets the score of a text without terms. Repeated rows
    are scored each; null ids stay null.
    """
    def compute(block: TextBlock) -> dict:
        return {"score": sigmoid(text_scores(block, TERMS, weights[:-1]) + weights[-1])}

    return (map_blocks(documents, text, [doc_id], "score double", compute)
            .withColumn("toxic", F.col("score") >= TOXIC_FROM))
