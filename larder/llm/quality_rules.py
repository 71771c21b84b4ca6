"""Quality rules: countable defects of a text, and a calibrated classifier for the rest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_model import (Examples, Terms, calibrate, minimise, sigmoid, spread, term_rows,
                                   text_scores, training_sample)
from larder.llm.textblock import SPACE_WORD, TextBlock, grams, map_blocks

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
KEEP_FROM = 0.5
PENALTY = 3e-4
TERMS = Terms(word_grams=(1, 2), byte_grams=(4,))

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed terms, and the line that turns their sum into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, block: TextBlock) -> np.ndarray:
        return sigmoid(self.slope * text_scores(block, TERMS, self.weights) + self.offset)


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", **sample) -> QualityModel:
    """Logistic regression on ``label`` (1: good), calibrated on every fifth sampled text.

    Without labels of both kinds every text gets their smoothed share as its probability.
    """
    rows, good = term_rows(training_sample(documents, labels, labels[label], doc_id, text, **sample), TERMS)
    share = (good.sum() + 1) / (len(good) + 2)
    prior = float(np.log(share / (1 - share)))
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(1 << TERMS.bits, np.float32), 1.0, 3.0 if not len(good) else prior)
    held = np.arange(len(rows)) % 5 == 4
    x = Examples([r for r, h in zip(rows, held) if not h], TERMS.bits)
    y = good[~held]

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        s = x.scores(w[:-1]) + w[-1]
        off = sigmoid(s) - y
        return (np.mean(np.logaddexp(0, s) - y * s) + PENALTY / 2 * (w[:-1] @ w[:-1]),
                np.append(x.gradient(off) / x.n + PENALTY * w[:-1], off.mean()))

    w = minimise(loss, np.append(np.zeros(len(x.known)), prior))
    unseen = Examples([r for r, h in zip(rows, held) if h], TERMS.bits, x.known)
    slope, offset = calibrate(unseen.scores(w[:-1]) + w[-1], good[held]) if unseen.n else (1.0, 0.0)
    return QualityModel(spread(w[:-1], x.known, TERMS.bits), slope, slope * w[-1] + offset)


def text_defects(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines, words in repeated windows."""
    start, end, owner = block.words(SPACE_WORD)
    words = block.hashes(start, end)
    characters = np.concatenate(([0], np.cumsum(SPACE_WORD[block.data] & (block.data & 0xC0 != 0x80))))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[block.data])))

    line_byte = np.ones(256, bool)
    line_byte[0x0A] = False
    line_start, line_end, line_owner = block.words(line_byte)
    filled = characters[line_end] > characters[line_start]
    lines, line_owner = block.hashes(line_start[filled], line_end[filled]), line_owner[filled]
    distinct = np.unique(_of_text(lines, line_owner), return_index=True)[1]

    windows, first = grams(words, owner, REPEAT_WORDS)
    windows = _of_text(windows, owner[first])
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows) + 1, bool)
    twice[:-1][order[1:][same]] = True
    twice[:-1][order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first[twice[:-1]], 1)
    np.add.at(change, first[twice[:-1]] + REPEAT_WORDS, -1)
    repeated = np.cumsum(change)[:-1] > 0
    return {"n_words": block.count(owner),
            "word_chars": characters[block.bounds[1:]] - characters[block.bounds[:-1]],
            "n_symbols": symbols[block.bounds[1:]] - symbols[block.bounds[:-1]],
            "n_dup_lines": block.count(line_owner) - block.count(line_owner[distinct]),
            "n_repeat_words": block.count(owner[repeated])}


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    return hashes ^ (owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def apply_rules(documents: DataFrame, model: QualityModel, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Defect counts and verdict of every row of ``documents``, in one pass without a shuffle.

    Columns: ``doc_id``, the counts of ``text_defects``, ``base_failed`` (too few
    words, or too many in repeated windows), ``quality`` (probability that the text
    is good) and ``kept``. Words are runs of non-space characters. A null text
    counts as empty; repeated rows are judged each; null ids stay null.
    """
    def compute(block: TextBlock) -> dict:
        return text_defects(block) | {"quality": model.probability(block)}

    found = map_blocks(documents, text, [doc_id], "n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, quality double", compute)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (found.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))
