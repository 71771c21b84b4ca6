"""Batches of texts as flat UTF-8 byte arrays.

Operators that must look at every word or byte of a corpus run inside
``mapInArrow`` on these arrays: words are runs of bytes, and the hash of any
span is a difference of prefix sums, so no Python code runs per word.

A block holds about ``BLOCK_BYTES`` of text, or one longer text; working memory
is some 60 bytes per byte of the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 19
COPIED_TEXTS = 2048  # of a batch, at a time
TEXTS_AT_ONCE = 1000  # sent to Python in one batch

_MULTIPLIER = 0x9E3779B97F4A7C15 & ~7 | 3
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Byte classes: white space separates words of running text; everything but
# ASCII digits, ASCII letters and non-ASCII bytes separates normalised words.
SPACE_WORD = np.ones(256, bool)
SPACE_WORD[[0x20, *range(0x09, 0x0E)]] = False
ALNUM_WORD = np.zeros(256, bool)
ALNUM_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[name] = have = np.multiply.accumulate(table)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class TextBlock:
    """Some texts: ``data`` their bytes one after the other, ``bounds`` where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1
        self._prefix: np.ndarray | None = None

    @classmethod
    def of(cls, texts: list[str]) -> "TextBlock":
        return next(blocks(pa.array(texts, pa.string())))[1]

    def lowered(self) -> "TextBlock":
        """The same texts with A-Z in lower case."""
        return TextBlock(LOWER[self.data], self.bounds)

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every maximal run of ``word_bytes`` within a text."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        return start, end, self.owner(start)

    def codes(self) -> np.ndarray:
        """An odd random number for each different item of ``data``."""
        return _BYTE_CODES[self.data]

    def owner(self, position: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, position, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes in every block."""
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self.codes() * _power_table("up", _MULTIPLIER, len(self.data)),
                      out=self._prefix[1:])
        return mix((self._prefix[end] - self._prefix[start])
                   * _power_table("down", _INVERSE, len(self.data) + 1)[start])

    def count(self, owner: np.ndarray) -> np.ndarray:
        """How many items each text owns."""
        return np.bincount(owner, minlength=self.n)


class WordBlock(TextBlock):
    """The texts of a block as sequences of words: ``data`` holds their hashes, and positions count words.

    In scripts written without spaces (Chinese, Japanese, Thai, Lao, Burmese, Khmer)
    every character counts as a word.
    """

    def __init__(self, block: TextBlock):
        data, size = block.data, len(block.data)
        start, end, _ = block.words(SPACE_WORD)
        after = np.append(data[1:], np.uint8(0))
        alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
                               | (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >= 0x9E) & (after <= 0x9F))
                               | (data == 0xF0) & (after >= 0xA0))
        behind = alone + np.where(data[alone] == 0xF0, 4, 3)
        behind = behind[behind < size]
        begins = np.zeros(size, bool)
        begins[start] = begins[alone] = True
        begins[behind[SPACE_WORD[data[behind]]]] = True
        self.starts = np.flatnonzero(begins)
        self.ends = np.minimum(end[np.searchsorted(start, self.starts, side="right") - 1],
                               np.append(self.starts[1:], size)) if len(start) else end
        super().__init__(block.hashes(self.starts, self.ends), np.searchsorted(self.starts, block.bounds))
        self._bytes = block.bounds

    def codes(self) -> np.ndarray:
        return self.data | np.uint64(1)

    def in_bytes(self, runs: list[list[dict] | None]) -> list[list[dict]]:
        """Each text's runs of words (start and end) as runs of its bytes."""
        return [[{"start": int(self.starts[first + run["start"]] - base), "end": int(self.ends[first + run["end"] - 1] - base)}
                 for run in own or ()] for own, first, base in zip(runs, self.bounds.tolist(), self._bytes.tolist())]


def grams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words of one text, and the index of each first word."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:m] == owner[n - 1:])
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9FB21C651E98DF25) + hashes[first + k]
    return mix(out), first


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[slice, TextBlock]]:
    """The texts (null: empty) in blocks, each with the rows that it covers."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    for first in range(0, len(texts), COPIED_TEXTS):
        some = pc.fill_null(texts.slice(first, COPIED_TEXTS).cast(pa.large_string()), "")
        _, offsets, data = some.buffers()
        offsets = np.frombuffer(offsets, np.int64)[some.offset:some.offset + len(some) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(some):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
            yield slice(first + at, first + to), TextBlock(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after its session is told to send Python at most ``TEXTS_AT_ONCE`` rows at once.

    Spark's usual batch of 10,000 rows suits numbers. With texts it takes a hundred
    megabytes or more on either side, for every task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= TEXTS_AT_ONCE:
        df.sparkSession.conf.set(name, TEXTS_AT_ONCE)
    return df


def map_blocks(df: DataFrame, text: str, keep: list[str], schema: str,
               compute: Callable[..., dict], given: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: the columns ``keep`` and those that ``compute`` returns.

    ``compute`` gets a block and returns a value per text for each further column
    of ``schema`` (a DDL string of those columns alone). Columns ``given`` are passed
    to it as further arguments, as Arrow arrays, and not returned.
    """
    from pyspark.sql.types import StructType

    added = StructType.fromDDL(schema)
    given = given or []
    own = dict(df.dtypes)[text] == "string" and text in keep  # then it needs to be sent once only
    source = df.select(*[df[c] for c in keep], *([] if own else [df[text].cast("string").alias("__text")]), *[df[c] for c in given])
    kept = StructType(source.schema.fields[:len(keep)])
    at, more = (keep.index(text), len(keep)) if own else (len(keep), len(keep) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        kinds = {f.name: to_arrow_type(f.dataType) for f in added.fields}
        for batch in batches:
            for rows, block in blocks(batch.column(at)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                values = compute(block, *[part.column(more + i) for i in range(len(given))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))]
                    + [v if isinstance(v := values[c], pa.Array) else pa.array(v, kind)
                       for c, kind in kinds.items()],
                    names=[*keep, *kinds])
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return in_small_batches(source).mapInArrow(run, StructType(kept.fields + added.fields))
