"""Linear text models over hashed terms: features, training sample, fitting, scoring.

A text's features are the distinct hashes of its lower-case words, word n-grams
and byte n-grams, and four bucketed shares (repeated words, capitals, marks,
length). A model is one weight per hash. It is fitted on the driver from a
sample of labelled rows of at most ``TRAINING_ROWS`` texts, chosen by the hash
of their id, and applied to every text in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import Steps
from larder.llm.textblock import ALNUM_WORD, TextBlock, grams, map_blocks

TRAINING_ROWS = 6000
MIN_TEXTS = 3  # terms of fewer training texts get no weight
ENTRIES_AT_ONCE = 1 << 18
_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_MARK = ~ALNUM_WORD
_MARK[[0x20, *range(0x09, 0x0E)]] = False


@dataclass(frozen=True)
class Terms:
    """Which terms a model sees: word n-grams and byte n-grams (at most 8 bytes) by length."""

    word_grams: tuple[int, ...] = (1, 2)
    byte_grams: tuple[int, ...] = (4,)
    shares: bool = True
    bits: int = 20

    def of(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Text index and term of every distinct term, ordered by text."""
        low, keys = block.lowered(), []
        start, end, owner = low.words(ALNUM_WORD)
        words = low.hashes(start, end)
        down = np.uint64(64 - self.bits)
        at = lambda owners, hashes: (owners.astype(np.uint64) << np.uint64(self.bits)) | (hashes >> down)
        for n in self.word_grams:
            h, first = (words, slice(None)) if n == 1 else grams(words, owner, n)
            keys.append(at(owner[first], h))
        for n in self.byte_grams:
            keys.append(at(*_byte_grams(low, n)))
        if self.shares:
            n_words = np.maximum(low.count(owner), 1)
            again = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
            size = np.maximum(np.diff(block.bounds), 1)
            by_byte = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[block.data])))[block.bounds])
            for k, share in enumerate((10 * low.count(again) / n_words, 10 * by_byte(_CAPITAL) / size,
                                       20 * by_byte(_MARK) / size, np.log2(n_words))):
                code = np.ceil(share).astype(np.uint64) + np.uint64(100 * (k + 1))
                keys.append(at(np.arange(block.n), code * np.uint64(0x9E3779B97F4A7C15)))
        found = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        found = found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
        return ((found >> np.uint64(self.bits)).astype(np.int64),
                (found & np.uint64((1 << self.bits) - 1)).astype(np.int64))


def _byte_grams(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    size = len(block.data)
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = block.data
    eight = np.ndarray((size,), "<u8", padded, strides=(1,))
    whole = np.ones(size, bool)
    for k in range(1, n):
        whole[np.maximum(block.bounds[1:] - k, 0)[block.bounds[1:] > 0]] = False
    position = np.flatnonzero(whole)
    h = (eight[position] & np.uint64((1 << 8 * n) - 1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.repeat(np.arange(block.n), np.diff(block.bounds))[position], (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


class Examples:
    """Training texts as rows of distinct terms; rare terms are left out.

    Sums go over ``ENTRIES_AT_ONCE`` terms at a time, so that fitting takes little
    more memory than the terms themselves.
    """

    def __init__(self, rows: list[np.ndarray], bits: int, known: np.ndarray | None = None):
        if known is None:
            texts = np.zeros(1 << bits, np.int32)
            for row in rows:
                texts[row] += 1
            known = np.flatnonzero(texts >= MIN_TEXTS)
        slot = np.full(1 << bits, -1, np.int32)
        slot[known] = np.arange(len(known))
        self.known, self.n = known, len(rows)
        self.ends = np.cumsum([0, *(np.count_nonzero(slot[row] >= 0) for row in rows)])
        self.column = np.empty(self.ends[-1], np.int32)
        for row, start, end in zip(rows, self.ends, self.ends[1:]):
            columns = slot[row]
            self.column[start:end] = columns[columns >= 0]

    def _parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Some whole rows at a time, with the row (from the first of them) and column of each of their terms."""
        at = 0
        while at < self.n:
            to = max(at + 1, int(np.searchsorted(self.ends, self.ends[at] + ENTRIES_AT_ONCE, side="right")) - 1)
            yield (slice(at, to), np.repeat(np.arange(to - at), np.diff(self.ends[at:to + 1])),
                   self.column[self.ends[at]:self.ends[to]].astype(np.int64))
            at = to

    def scores(self, weights: np.ndarray) -> np.ndarray:
        found = np.zeros(self.n)
        for rows, row, column in self._parts():
            found[rows] = np.bincount(row, weights[column], rows.stop - rows.start)
        return found

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.known))
        for rows, row, column in self._parts():
            np.add.at(found, column, slopes[rows][row])
        return found


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray,
             steps: int = 50, memory: int = 8) -> np.ndarray:
    """Minimum of a smooth convex ``loss`` (value and gradient) by limited-memory BFGS."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        way, used = slope.copy(), []
        for s, y, r in reversed(past):
            used.append(a := r * (s @ way))
            way -= a * y
        if past:
            s, y, r = past[-1]
            way /= r * (y @ y)
        for (s, y, r), a in zip(past, reversed(used)):
            way += s * (a - r * (y @ way))
        length, descent = (1.0 if past else 1 / max(1e-12, np.linalg.norm(way))), slope @ way
        while True:
            new_value, new_slope = loss(x - length * way)
            if new_value <= value - 1e-4 * length * descent or length < 1e-10:
                break
            length /= 2
        s, y = -length * way, new_slope - slope
        if length < 1e-10 or value - new_value < 1e-4 * value:
            return x + s if new_value < value else x
        x, value, slope = x + s, new_value, new_slope
        if s @ y > 1e-12:
            past = [*past[1 - memory:], (s, y, 1 / (s @ y))]
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(scores: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores of unseen texts into probabilities.

    Smoothed targets keep them finite when the texts are separated perfectly.
    """
    target = np.where(positive == 1, 1 - 1 / (positive.sum() + 2), 1 / ((1 - positive).sum() + 2))

    def loss(ab: np.ndarray) -> tuple[float, np.ndarray]:
        z = ab[0] * scores + ab[1]
        off = sigmoid(z) - target
        return np.mean(np.logaddexp(0, z) - target * z), np.array([np.mean(off * scores), off.mean()])

    slope, offset = minimise(loss, np.array([1.0, 0.0]))
    return float(slope), float(offset)


def training_sample(documents: DataFrame, labels: DataFrame, label: Column, doc_id: str, text: str,
                    limit: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, chosen by the hash of their id.

    Rows without an id or a label are not labelled. The chosen ids are at most
    ``limit`` rows, which bounds the broadcast. The sample is written once; its columns
    ``place`` and ``copy`` put it in an order that does not depend on partitions.
    """
    chosen = (labels.select(labels[doc_id].alias("__id"), label.alias("label"))
              .where("__id IS NOT NULL AND label IS NOT NULL").distinct()
              .orderBy(F.xxhash64("__id"), "__id", "label").limit(limit))
    texts = documents.select(documents[doc_id].alias("__id"), documents[text].alias("text"))
    return Steps(documents, "training").keep(texts.join(F.broadcast(chosen), "__id").select(
        F.xxhash64("__id").alias("place"), F.xxhash64("text").alias("copy"), "text", "label"))


def term_rows(sample: DataFrame, terms: Terms) -> tuple[list[np.ndarray], np.ndarray]:
    """Terms and label of each sampled text, in order, brought to the driver."""
    def compute(block: TextBlock) -> dict:
        owner, term = terms.of(block)
        ends = np.concatenate(([0], np.cumsum(block.count(owner)))).astype(np.int32)
        return {"terms": pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32)))}

    order = ["place", "copy", "label"]
    found = map_blocks(sample, "text", order, "terms array<int>", compute).toArrow()
    rows = [row for part in found.column("terms").chunks  # parts of what was received, not copies
            for row in np.split(part.flatten().to_numpy(), np.cumsum(part.value_lengths().to_numpy())[:-1])[:len(part)]]
    in_order = pc.sort_indices(found.select(order), [(c, "ascending") for c in order]).to_numpy()
    return [rows[i] for i in in_order], found.column("label").to_numpy()[in_order].astype(float)


def text_scores(block: TextBlock, terms: Terms, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's distinct terms."""
    owner, term = terms.of(block)
    return np.bincount(owner, weights[term], block.n)


def spread(weights: np.ndarray, known: np.ndarray, bits: int) -> np.ndarray:
    """Weights of the known terms as a table over all terms."""
    table = np.zeros(1 << bits, np.float32)
    table[known] = weights
    return table
