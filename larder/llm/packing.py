"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized where they lie. Only rows that say how long each piece
is need to move: they are dealt evenly over tasks, whatever their document or
source, and each task packs its pieces online. It keeps a fixed number of
sequences open, in a bitset keyed by free space: the lowest set bit at or above
a piece's length is the best fit. Beyond that number the fullest closes first.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm.textblock import in_small_batches

CAPACITY = 1024
OPEN_SEQUENCES = 8192
DOCUMENTS_PER_TASK = 100_000
TOKENIZE_TEXTS = 256  # texts tokenized at a time, which bounds the ids in memory
# How byte-level rank vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def special_tokens(rank_file: str) -> dict[str, int]:
    """Strings that are one token wherever they stand, and the id of each.

    Rank files don't list them; the tokenizer file of the same name (``.json``) does.
    """
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


_Batches = Iterator[pa.RecordBatch]


def cut_pieces(documents: DataFrame, rank_file: str, end_token: int, doc_id: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY, extra: list[str] | None = None, pack_too: bool = False) -> DataFrame:
    """Token ids of every row's text, followed by ``end_token``, in pieces of at most ``capacity``.

    ``rank_file`` lists a byte-level vocabulary (base64 piece and rank per line); its
    special tokens are recognised inside texts.
    A longer document is cut into full pieces, the first holding what is over.
    Columns: ``doc_id``, those in ``extra``, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``tokens`` (its ids, 4 little-endian bytes each).
    A null text counts as empty and gives one piece, the end token. Repeated rows
    give pieces each; null ids stay null.

    With ``pack_too`` each task packs its pieces at once, as ``pack`` does. No tokens move
    then, and a sequence or two of each partition stay unfilled.
    """
    keep = [doc_id, *(extra or [])]
    special = special_tokens(rank_file)
    with open(rank_file, "rb") as lines, open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as whole:
        files = documents.sparkSession.sparkContext.broadcast((lines.read(), whole.read()))  # bounded by the vocabulary

    def cut(batches: _Batches) -> _Batches:
        import tiktoken
        ranks, whole = files.value

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # its pattern matcher gives up on a million blanks in a row
                from tokenizers import Tokenizer
                return Tokenizer.from_str(whole).encode(text, add_special_tokens=False).ids

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=special, mergeable_ranks={
            base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())})
        for batch in batches:
            for at in range(0, batch.num_rows, TOKENIZE_TEXTS):
                part = batch.slice(at, TOKENIZE_TEXTS)
                row, piece, start, length, tokens = [], [], [], [], []
                for i, text in enumerate(part.column(len(keep)).to_pylist()):
                    ids = np.array(encode(text or "") + [end_token], "<u4")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) < capacity:
                        edges = [0, len(ids)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        row.append(i), piece.append(k), start.append(a), length.append(b - a)
                        tokens.append(ids[a:b].tobytes())
                whole = part.take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [whole.column(i) for i in range(len(keep))]
                    + [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                       pa.array(tokens, pa.binary())], names=[*keep, "piece", "start", "length", "tokens"])

    source = documents.select(*[documents[c] for c in keep], documents[text].cast("string").alias("__text"))
    schema = StructType(source.schema.fields[:-1] + StructType.fromDDL(
        "piece int, start long, length long, tokens binary").fields)
    if pack_too:
        at = len(keep) + 2
        return in_small_batches(source).mapInArrow(lambda batches: _place(cut(batches), at, capacity, OPEN_SEQUENCES), _placed(schema))
    return in_small_batches(source).mapInArrow(cut, schema)


class OpenSequences:
    """At most ``limit`` unfinished sequences, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits, self.open, self.opened = 0, 0, 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of the next piece."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - free


def _place(batches: _Batches, length: int, capacity: int, open_sequences: int) -> _Batches:
    """The batches of one task with two more columns, the sequence and offset of each piece."""
    from pyspark import TaskContext
    base = TaskContext.get().partitionId() << 40
    sequences = OpenSequences(capacity, open_sequences)
    for batch in batches:
        placed = np.array([sequences.place(n) for n in batch.column(length).to_pylist()], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])],
                                         names=[*batch.schema.names, "sequence_id", "offset"])


def _placed(pieces: StructType) -> StructType:
    return StructType([*pieces.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])


def pack(pieces: DataFrame, tasks: int, length: str = "length", capacity: int = CAPACITY,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; other columns pass through.

    Offsets of a sequence leave no gap from 0 on. Lengths lie between 1 and
    ``capacity``. Every task packs its own sequences, so the result is whole
    whichever attempt of a task counts.
    """
    pieces = pieces.drop("sequence_id", "offset")
    at = pieces.columns.index(length)
    return pieces.repartition(tasks).mapInArrow(lambda batches: _place(batches, at, capacity, open_sequences), _placed(pieces.schema))


def packing_tasks(documents: DataFrame) -> int:
    """Tasks to pack a table's pieces with: one for every ``DOCUMENTS_PER_TASK`` rows."""
    return 1 + documents.select(F.lit(1)).count() // DOCUMENTS_PER_TASK
