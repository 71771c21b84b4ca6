"""Token counts under a unigram tokenizer, computed once per shared prefix.

A text is cut at white space into pre-tokens (a run of other characters with
the one space before it, or further white space). Distinct pre-tokens enter a
trie. Each node holds the best log-probability of any way to write its path with
vocabulary pieces, and how many pieces that takes, so pre-tokens that begin alike
share the work. Those of more than ``TRIE_BYTES`` bytes, such as sentences written
without spaces, hardly do: they are scored one by one, from the pieces in them.
"""

from __future__ import annotations

import base64
import math

import numpy as np
from pyspark.sql import DataFrame

from larder.llm.textblock import SPACE_WORD, TextBlock, map_blocks

TRIE_BYTES = 64
PIECES_AT_A_TIME = 1 << 16  # pieces found in long pre-tokens that are Python objects at a time


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a rank file (base64 piece and rank per line) with a log-probability each.

    Rank files hold no frequencies; by Zipf's law the piece of rank r is as
    likely as 1/r. Single bytes, whose ranks say nothing, come last.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    ordered = sorted(ranks, key=lambda piece: (len(piece) == 1, ranks[piece]))
    total = math.log(sum(1 / r for r in range(1, len(ordered) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(ordered, 1)}


class Vocabulary:
    """Log-probabilities of pieces, found by length and hash."""

    def __init__(self, pieces: dict[bytes, float]):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == n]
            edges = n * np.arange(len(own) + 1)
            codes = TextBlock(np.frombuffer(b"".join(own), np.uint8), edges).hashes(edges[:-1], edges[1:])
            order = np.argsort(codes)
            # Most strings are no piece; a table of the leading hash bits tells so at once.
            likely = np.zeros(1 << 18, bool)
            likely[codes >> np.uint64(46)] = True
            self.by_length[n] = likely, codes[order], np.array([pieces[p] for p in own])[order]

    def score(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Log-probability of each hashed string of ``n`` bytes; minus infinity if it is no piece."""
        likely, known, values = self.by_length[n]
        out = np.full(len(codes), -np.inf)
        some = np.flatnonzero(likely[codes >> np.uint64(46)])
        slot = np.minimum(np.searchsorted(known, codes[some]), len(known) - 1)
        out[some] = np.where(known[slot] == codes[some], values[slot], -np.inf)
        return out


def terminal_counts(block: TextBlock, start: np.ndarray, end: np.ndarray,
                    vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces in the likeliest writing of each pre-token, and its log-probability.

    The trie grows by one level at a time: the nodes of a level are the distinct
    prefixes of that many bytes, and each is scored once, from the scores of the
    shorter prefixes on its path, for all pre-tokens that pass through it.
    """
    order = np.argsort(start - end, kind="stable")  # longest first: each level takes the first so many
    start, length = start[order], (end - start)[order]
    scores, counts = [np.zeros(len(start))], [np.zeros(len(start), np.int64)]
    best, pieces = np.zeros(len(start)), np.zeros(len(start), np.int64)
    for depth in range(1, int(length[0]) + 1 if len(start) else 1):
        alive = int(np.searchsorted(-length, -depth, side="right"))
        at = start[:alive]
        _, one, node = np.unique(block.hashes(at, at + depth), return_index=True, return_inverse=True)
        top, count = np.full(len(one), -np.inf), np.zeros(len(one), np.int64)
        for n in vocabulary.by_length:
            if n > depth:
                break
            new = scores[depth - n][one] + vocabulary.score(block.hashes(at[one] + depth - n, at[one] + depth), n)
            better = new > top
            top[better], count[better] = new[better], counts[depth - n][one[better]] + 1
        scores.append(top[node])
        counts.append(count[node])
        best[:alive], pieces[:alive] = scores[-1], counts[-1]
    back = np.argsort(order)
    return pieces[back], best[back]


def long_counts(block: TextBlock, start: np.ndarray, end: np.ndarray,
                vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``terminal_counts``, in time that grows with the bytes only.

    All pieces in the pre-tokens are found first. In order of their ends, each then
    continues the likeliest writing up to its start.
    """
    length = end - start
    base = np.cumsum(length + 1) - (length + 1)  # a slot for each place between bytes, the edges included
    slot = np.repeat(base - np.cumsum(length) + length, length) + np.arange(length.sum())
    at, left = slot + np.repeat(start - base, length), np.repeat(base + length, length) - slot
    found = []
    for n in vocabulary.by_length:
        fits = np.flatnonzero(left >= n)
        values = vocabulary.score(block.hashes(at[fits], at[fits] + n), n)
        hit = np.flatnonzero(values > -np.inf)
        found.append((slot[fits[hit]] + n, np.full(len(hit), n), values[hit]))
    to, size, value = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(to, kind="stable")
    best, pieces = np.full(int((length + 1).sum()), -np.inf), [0] * int((length + 1).sum())
    best[base] = 0
    best = best.tolist()
    for k in range(0, len(order), PIECES_AT_A_TIME):
        part = order[k:k + PIECES_AT_A_TIME]
        for b, n, v in zip(to[part].tolist(), size[part].tolist(), value[part].tolist()):
            if best[b - n] + v > best[b]:
                best[b], pieces[b] = best[b - n] + v, pieces[b - n] + 1
    return np.array(pieces)[base + length], np.array(best)[base + length]


def pre_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every pre-token; together they cover every text."""
    size = len(block.data)
    word = SPACE_WORD[block.data]
    begins = np.zeros(size + 1, bool)
    begins[block.bounds] = True
    word_start = word & ~np.concatenate(([False], word[:-1])) | word & begins[:-1]
    after_space = word_start[1:] & (block.data[:-1] == 0x20) & ~begins[1:-1]
    begins[:-1] |= word_start & ~np.concatenate(([False], after_space)) if size else False
    begins[:-2] |= after_space
    begins[1:-1] |= word[:-1] & ~word[1:]
    edges = np.flatnonzero(begins)
    return edges[:-1], edges[1:]


def count_tokens(documents: DataFrame, pieces: dict[bytes, float], doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability`` of every row.

    One pass without a shuffle. A null or empty text has no tokens; repeated rows
    are counted each; null ids stay null.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(pieces))  # bounded by the vocabulary

    def compute(block: TextBlock) -> dict:
        start, end = pre_tokens(block)
        _, one, which = np.unique(block.hashes(start, end), return_index=True, return_inverse=True)
        counts, scores = np.zeros(len(one), np.int64), np.zeros(len(one))
        long = (end - start)[one] > TRIE_BYTES
        for own, score in ((~long, terminal_counts), (long, long_counts)):
            if own.any():
                counts[own], scores[own] = score(block, start[one[own]], end[one[own]], vocabulary.value)
        owner = block.owner(start)
        return {"n_pretokens": block.count(owner),
                "n_tokens": np.bincount(owner, counts[which], block.n).astype(np.int64),
                "log_probability": np.bincount(owner, scores[which], block.n)}

    return map_blocks(documents, text, [doc_id], "n_pretokens long, n_tokens long, log_probability double", compute)
