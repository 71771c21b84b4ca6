"""Short fingerprints by which edited copies of a text are recognised.

A text is known by its terms of middling document frequency (I-Match): common words
say nothing about it, and the rarest are often misspelt. Its distinct terms are put
in order and hashed over several randomised parts of that lexicon. An edit changes
the hashes of the parts that hold a changed term, and leaves the others.

Long texts would have a changed term in every part of one fixed size, and short texts
none at all. So each random order of the lexicon gives a nest of parts, every one
half the last, and a text is hashed over the smallest that holds a term of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.llm.tables import sum_up
from larder.llm.textblock import ALNUM_WORD, TextBlock, blocks, mix

MIN_IDF = 3.0  # natural logarithm: a term of the lexicon stands in one document of twenty at most
MAX_TERMS = 1_000_000
PARTS = 32
_CODE_BITS = 44  # of a term; the number of its text in the block stands above them
_DIGITS = 4  # hexadecimal digits of each part's hash

_ORDERS = np.random.default_rng(12).integers(1, 1 << 63, PARTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text index and code of every text's distinct lower-case words, in order."""
    low = block.lowered()
    start, end, owner = low.words(ALNUM_WORD)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(_CODE_BITS))
                   | (low.hashes(start, end) >> np.uint64(64 - _CODE_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> np.uint64(_CODE_BITS)).astype(np.int64), keys & np.uint64((1 << _CODE_BITS) - 1)


def build_lexicon(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Codes of the terms in the chosen band of inverse document frequency, over all documents.

    A term belongs to it from ``MIN_IDF`` up to where it makes up a ``MAX_TERMS``-th of
    all documents' distinct terms. So there are ``MAX_TERMS`` of them at most, however
    large the corpus. A term of a single document is never one.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                code, n = np.unique(terms(block)[1], return_counts=True)
                yield pa.table({"code": code.view(np.int64), "n": n})

    counted = (documents.select(documents[text].cast("string"))
               .mapInArrow(lambda batches: sum_up(parts(batches), ["code"]), "code long, n long")
               .groupBy("code").agg(F.sum("n").alias("n")).where("n > 1").persist())
    size, every = documents.count(), counted.agg(F.sum("n")).first()[0] or 0
    band = counted.where((F.col("n") <= size * float(np.exp(-MIN_IDF))) & (F.col("n") * MAX_TERMS >= every))
    codes = band.select("code").toArrow().column("code").to_numpy()
    counted.unpersist()
    return np.sort(codes.view(np.uint64))


def hashes(block: TextBlock, lexicon: np.ndarray) -> np.ndarray:
    """A row for each text: the hash of its terms in each part of the lexicon; zeros without terms."""
    owner, code = terms(block)
    found = np.zeros((block.n, PARTS), np.uint16)
    if not len(code):
        return found
    known = np.zeros(len(code), bool)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, code), len(lexicon) - 1)] == code
    some = np.bincount(owner, known, block.n) > 0
    chosen = known | ~some[owner]  # a text without such terms is known by all it has
    owner, code = owner[chosen], code[chosen]
    size = np.bincount(owner, minlength=block.n)
    texts = np.flatnonzero(size)
    starts, size, mixed = (np.cumsum(size) - size)[texts], size[texts], mix(code + np.uint64(1))
    for part, order in enumerate(_ORDERS):
        place = mixed * order
        bits = np.frexp(np.minimum.reduceat(place, starts).astype(float))[1]
        below = np.where(bits > 63, np.uint64(2**64 - 1), (np.uint64(1) << np.minimum(bits, 63).astype(np.uint64)) - np.uint64(1))
        inside = np.where(place <= np.repeat(below, size), mixed, np.uint64(0))
        found[texts, part] = mix(np.add.reduceat(inside, starts)) >> np.uint64(48)
    return found


def add_fingerprints(rows: DataFrame, lexicon: np.ndarray, texts: dict[str, str] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row, and a fingerprint of each of its texts.

    ``texts`` names the column of each text and that of its fingerprint (``text`` and
    ``fingerprint`` unless given). Equal texts have equal fingerprints. A text without
    words, null and empty included, has one of zeros. Repeated rows get one each.
    """
    texts, keep = texts or {"text": "fingerprint"}, keep or ["doc_id"]
    source = rows.select(*[rows[c] for c in keep], *[rows[c].cast("string").alias(f"__{i}") for i, c in enumerate(texts)])
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)  # ``MAX_TERMS`` numbers at most
    names = [*keep, *texts.values()]

    def written(column: pa.Array) -> pa.Array:
        digits = "".join(hashes(block, shared.value).astype(">u2").tobytes().hex() for _, block in blocks(column))
        width = PARTS * _DIGITS
        return pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *map(written, batch.columns[len(keep):])], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[:len(keep)],
                                              *[StructField(c, StringType()) for c in texts.values()]]))


def likeness(a: Column, b: Column) -> Column:
    """Share of the parts in which two fingerprints agree, from 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.substring(a, i * _DIGITS + 1, F.lit(_DIGITS))
                    == F.substring(b, i * _DIGITS + 1, F.lit(_DIGITS)))
    return F.size(same) / F.lit(PARTS)
