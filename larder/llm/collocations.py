"""Phrases whose words stand together more often than their own counts explain.

Counts are read from a suffix tree of the words of each language, cut at a depth
of three words and never built as a whole:

1. Words are counted. A suffix ends before its first rare word, for no phrase that
   holds one can be frequent.
2. Word prefixes are divided into groups whose suffixes fit a memory budget: hash
   ranges of first words are packed together, and a range over the budget is
   divided by second words.
3. Every group's suffixes are sorted, which lays out its subtrees leaf by leaf. The
   count of a phrase is the total of the leaves below it. Groups need nothing from
   each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import Steps, sum_up
from larder.llm.textblock import TextBlock, blocks, mix

MIN_COUNT = 10
INSIDE_PERCENT = 50
TOP = 2000
GROUP_SUFFIXES = 4_000_000
RANGE_BITS = 12
RARE_BITS = 24
SHARES = 64  # of a language's phrases, ranked apart before the best are ranked together

_WORD = np.ones(256, bool)
_WORD[[0x20, 0x09, *range(0x0A, 0x0E), *b".,;:!?"]] = False
_BREAK = np.zeros(256, bool)
_BREAK[[*range(0x0A, 0x0E), *b".,;:!?"]] = True


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Code, start, end, text and piece of every word, block by block; codes differ by language."""
    for rows, block in blocks(batch.column(1)):
        low = block.lowered()
        start, end, owner = low.words(_WORD)
        language = next(blocks(batch.column(0).slice(rows.start, rows.stop - rows.start)))[1]
        salt = mix(language.hashes(language.bounds[:-1], language.bounds[1:]) + np.uint64(1))
        codes = mix(low.hashes(start, end) + salt[owner])
        piece = np.cumsum(_BREAK[low.data])[start] + owner if len(start) else start
        yield rows.start, low, codes, start, end, owner, piece


def _strings(block: TextBlock, start: np.ndarray, end: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(block.data[at])).cast(pa.string())


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``code``, ``word`` and count ``n`` of every word of ``texts`` (``lang``, ``text``)."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for first, low, codes, start, end, owner, _ in _words(batch):
                found, at, n = np.unique(codes, return_index=True, return_counts=True)
                yield pa.table({"lang": batch.column(0).take(pa.array(owner[at] + first)), "code": found.view(np.int64),
                                "word": _strings(low, start[at], end[at]), "n": n})

    counted = texts.mapInArrow(lambda batches: sum_up(parts(batches), ["lang", "code", "word"]),
                               "lang string, code long, word string, n long")
    return counted.groupBy("lang", "code", "word").agg(F.sum("n").alias("n"))


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """One bit for each possible ``RARE_BITS``-bit end of a word's code, set if a frequent word has it."""
    end = F.col("code").bitwiseAND((1 << RARE_BITS) - 1)
    rows = (frequent.groupBy(F.shiftright(end, 5).cast("int").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(code & 31 AS INT))")).alias("bits")).toArrow())
    bits = np.zeros(1 << RARE_BITS - 5, np.uint32)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little")


def prefix_groups(totals: dict[int, int], budget: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First group and number of groups of every range of first words, and how many groups there are.

    ``totals`` has the suffixes of each range. Ranges share a group as long as they
    fit; one over the budget gets groups of its own, by second words.
    """
    first, parts = np.zeros(1 << RANGE_BITS, np.int64), np.ones(1 << RANGE_BITS, np.int64)
    group, load = 0, 0
    for k in range(1 << RANGE_BITS):
        size = totals.get(k, 0)
        if load and load + size > budget:
            group, load = group + 1, 0
        first[k], parts[k] = group, max(1, -(-size // budget))
        load += size
        if parts[k] > 1:
            group, load = group + int(parts[k]), 0
    return first, parts, group + 1


def _suffixes(texts: DataFrame, frequent: np.ndarray, first: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Every suffix of two or three frequent words (``w3`` is 0 where it has two), counted in part."""
    shared = texts.sparkSession.sparkContext.broadcast((np.packbits(frequent), first, parts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        packed, first, parts = shared.value
        known = np.unpackbits(packed).view(bool)
        for batch in batches:
            for _, _, codes, _, _, _, piece in _words(batch):
                often = known[(codes & np.uint64((1 << RARE_BITS) - 1)).astype(np.int64)]
                pair = np.append((piece[1:] == piece[:-1]) & often[1:] & often[:-1], [False, False])
                at = np.flatnonzero(pair)
                third = np.where(pair[at + 1], codes[np.minimum(at + 2, len(codes) - 1)], np.uint64(0))
                one, two = codes[at], codes[at + 1]
                _, where, n = np.unique(mix(mix(one) + two * np.uint64(3)) + third, return_index=True, return_counts=True)
                one, two, third = one[where], two[where], third[where]
                prefix = (one >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
                group = first[prefix] + (mix(two) >> np.uint64(8)).astype(np.int64) % parts[prefix]
                yield pa.table({"group": group.astype(np.int32), "w1": one.view(np.int64), "w2": two.view(np.int64),
                                "w3": third.view(np.int64), "n": n})

    return texts.mapInArrow(lambda batches: sum_up(cut(batches), ["group", "w1", "w2", "w3"]),
                            "group int, w1 long, w2 long, w3 long, n long")


class _Node:
    """Adds up the leaves below each node of one depth, as they come in order."""

    def __init__(self, depth: int):
        self.depth, self.key, self.total = depth, None, 0

    def add(self, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes that are complete by now, and their totals."""
        words = words[:, :self.depth]
        starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
        nodes, totals = words[starts], np.add.reduceat(n, starts)
        if self.key is not None:
            if (nodes[0] == self.key).all():
                totals[0] += self.total
            else:
                nodes, totals = np.vstack((self.key, nodes)), np.append(self.total, totals)
        self.key, self.total = nodes[-1], totals[-1]
        return nodes[:-1], totals[:-1]

    def end(self) -> tuple[np.ndarray, np.ndarray]:
        return self.key[None, :], np.array([self.total])


def _read_subtrees(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depths = _Node(2), _Node(3)

        def out(nodes: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
            often = totals >= min_count
            if nodes.shape[1] == 3:
                often &= nodes[:, 2] != 0
            words = nodes[often]
            third = pa.array(words[:, 2]) if words.shape[1] == 3 else pa.nulls(len(words), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(words[:, 0]), pa.array(words[:, 1]), third,
                                               pa.array(totals[often])], names=["w1", "w2", "w3", "a"])

        for batch in batches:
            if batch.num_rows:
                words = np.column_stack([batch.column(c).to_numpy() for c in range(3)])
                for depth in depths:
                    yield out(*depth.add(words, batch.column(3).to_numpy()))
        for depth in depths:
            if depth.key is not None:
                yield out(*depth.end())
    return run


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact up to counts of 10^15."""
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 inside_percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how closely they cohere.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; words
    are what blanks and tabs separate. A phrase counts if it occurs ``min_count`` times
    within pieces. Of the ways to cut it in two, that of the lowest score tells: its count
    squared over the product of its parts' counts, in millionths. A phrase is left out if a
    longer frequent one around it has ``inside_percent`` of its count or more.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its
    parts), ``n`` (all words of the language) and ``score``. Equal scores go by count, then by
    phrase. Null texts have no words, a null language is ``und``, and repeated rows count each.
    """
    steps = Steps(documents, "collocations")
    texts = documents.select(F.coalesce(documents[lang].cast("string"), F.lit("und")).alias("lang"),
                             documents[text].cast("string").alias("text"))
    words = steps.keep(count_words(texts))
    frequent = words.where(F.col("n") >= min_count)
    ranges = frequent.groupBy(F.shiftrightunsigned("code", 64 - RANGE_BITS).alias("range")).agg(F.sum("n").alias("n"))
    totals = {r["range"]: r["n"] for r in ranges.collect()}
    tasks = int(steps.spark.conf.get("spark.sql.shuffle.partitions"))
    first, parts, groups = prefix_groups(totals, min(GROUP_SUFFIXES, 1 + sum(totals.values()) // tasks))
    suffixes = _suffixes(texts, _frequent_bits(frequent), first, parts)
    nodes = steps.keep(suffixes.repartitionById(groups, F.col("group")).select("w1", "w2", "w3", "n")
                       .sortWithinPartitions("w1", "w2", "w3")
                       .mapInArrow(_read_subtrees(min_count), "w1 long, w2 long, w3 long, a long"))

    one = frequent.select(F.col("code").alias("w1"), "lang", F.col("word").alias("word1"), F.col("n").alias("n1"))
    two = frequent.select(F.col("code").alias("w2"), F.col("word").alias("word2"), F.col("n").alias("n2"))
    pairs = steps.keep(nodes.where("w3 IS NULL").drop("w3").join(one, "w1").join(two, "w2"))
    head = pairs.withColumnRenamed("a", "head")
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"),
                        F.col("word2").alias("word3"), F.col("n2").alias("n3"))
    triples = steps.keep(nodes.where("w3 IS NOT NULL").join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]))

    around = (triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a"))
              .groupBy("w1", "w2").agg(F.max("a").alias("around")))
    short = (pairs.join(around, ["w1", "w2"], "left")
             .where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
             .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"),
                     F.col("n2").alias("r"), _score("a", "n1", "n2").alias("score")))
    early, late = _score("a", "n1", "tail"), _score("a", "head", "n3")
    long = triples.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                          F.when(early <= late, F.col("n1")).otherwise(F.col("head")).alias("l"),
                          F.when(early <= late, F.col("tail")).otherwise(F.col("n3")).alias("r"),
                          F.least(early, late).alias("score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    ahead = (short.union(long).withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best)))
             .where(F.col("rank") <= top))
    ranked = (ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
              .where(F.col("rank") <= top))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
