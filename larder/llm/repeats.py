"""Exact repeats: removes the text that stands anywhere else in the corpus too.

Texts are sequences of units, bytes or words. In sorted order of all suffixes,
every string of ``length`` units that occurs twice starts two neighbours. Sorting
every suffix would move hundreds of times the corpus, so most are settled in
groups first:

1. Windows of ``length`` units are grouped by the place of their least hashed
   passage, which copies share. A group whose units all occur elsewhere is
   removed; one whose common passage occurs nowhere else stays.
2. The rest, where copies begin, end or differ, is settled likewise in groups of
   at most ``step`` windows.
3. What is then left are suffixes. Sampled splitters range-partition them by their
   leading tokens, as they stand in the text. Every bucket is put in order by a
   multikey quicksort: suffixes that begin alike are told apart by the next token,
   and in the end by a hash of the rest of their first ``length`` units. Neighbours
   are compared, also across the boundaries of buckets.

A group of copies sends on one member only, and no step gathers a group in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import Steps, hinted, merged
from larder.llm.textblock import TextBlock, WordBlock, map_blocks


@dataclass(frozen=True)
class Window:
    """The shortest repeat that is removed, and the sizes by which windows are grouped."""

    length: int
    passage: int
    step: int
    words: bool = False

    def units(self, block: TextBlock) -> TextBlock:
        return WordBlock(block) if self.words else block

    def tokens(self, block: TextBlock, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two tokens that lead the suffixes ``at`` some units (words, or eight bytes each), and a hash of the rest."""
        width = 1 if self.words else 8
        units = block.data if self.words else np.ndarray((max(0, len(block.data) - 7),), ">u8", block.data.tobytes(), strides=(1,))
        return units[at], units[at + width], block.hashes(at + 2 * width, at + self.length)


BYTES_400 = Window(length=400, passage=81, step=16)
OVER_50_WORDS = Window(length=51, passage=11, step=4, words=True)
_PLACE_BITS = 24  # the rest of the hash ranks passages; equal ranks go by place

HOT_GROUPS = 50_000
BUCKET_ROWS = 2_000_000
TOKENS = ["lead", "next", "rest"]

_RANGES = "array<struct<first:int,last:int,anchor:int,core:long,span:long>>"


def _lists(owner: np.ndarray, n: int, **columns: np.ndarray) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n)))).astype(np.int32)
    values = [pa.array(v.astype(np.uint64).view(np.int64) if v.dtype.kind == "u" else v.astype(np.int32)) for v in columns.values()]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(values, list(columns)))


def anchored_windows(block: TextBlock, window: Window) -> dict:
    """All windows of each text, in runs that share their least passage (the anchor)."""
    block = window.units(block)
    size, length, passage = len(block.data), window.length, window.passage
    if size < length:
        return {"ranges": pa.array([[]] * block.n, pa.list_(pa.struct(
            [(c, pa.int32()) for c in ("first", "last", "anchor")] + [(c, pa.int64()) for c in ("core", "span")])))}
    at = np.arange(size - passage + 1)
    passages = block.hashes(at, at + passage)
    bits = np.uint64(max(_PLACE_BITS, size.bit_length()))
    least, reach = (passages >> bits << bits) | at.astype(np.uint64), 1
    across = length - passage + 1
    while 2 * reach <= across:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if across > reach:
        least = np.minimum(least[:reach - across], least[across - reach:])
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    short = np.zeros(size + 1, np.int64)  # windows that would run into the next text
    np.add.at(short, np.maximum(block.bounds[1:] - length + 1, block.bounds[:-1]), 1)
    np.add.at(short, block.bounds[1:], -1)
    anchor[np.cumsum(short)[:len(anchor)] > 0] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[anchor[first] >= 0], last[anchor[first] >= 0]
    owner, anchor = block.owner(first), anchor[first]
    base = block.bounds[owner]
    return {"ranges": _lists(owner, block.n, first=first - base, last=last - base, anchor=anchor - base,
                             core=passages[anchor], span=block.hashes(first, last + length))}


def split_windows(block: TextBlock, ranges: pa.Array, step: int, window: Window) -> dict:
    """Runs of windows cut into runs of at most ``step``, at fixed distances from their anchor."""
    block, length = window.units(block), window.length
    lengths = ranges.value_lengths().to_numpy()
    first, last, anchor = (ranges.flatten().field(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
    owner = np.repeat(np.arange(block.n), lengths)
    near, far = (anchor - last) // step, (anchor - first) // step
    parts = far - near + 1
    which = np.repeat(np.arange(len(first)), parts)
    back = far[which] - (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
    owner, anchor, base = owner[which], anchor[which], block.bounds[owner[which]]
    begin, end = anchor - (back + 1) * step + 1, anchor - back * step
    first, last = np.maximum(begin, first[which]), np.minimum(end, last[which])
    core = block.hashes(base + end, base + begin + length)
    span = block.hashes(base + first, base + last + length)
    return {"ranges": _lists(owner, block.n, first=first, last=last, anchor=anchor, core=core, span=span)}


def single_suffixes(block: TextBlock, ranges: pa.Array, window: Window) -> dict:
    """The suffix at every window of the given runs: its place and its tokens."""
    block = window.units(block)
    first, last = (ranges.flatten().field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
    size = last - first + 1
    owner = np.repeat(np.repeat(np.arange(block.n), ranges.value_lengths().to_numpy()), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - first, size)
    tokens = window.tokens(block, block.bounds[owner] + place)
    return {"suffixes": _lists(owner, block.n, first=place, **dict(zip(TOKENS, tokens)))}


def _settle(runs: DataFrame, length: int, steps: Steps) -> tuple[DataFrame, DataFrame]:
    """Spans to remove, and the runs of windows that are still open.

    A run is removed if its units occur twice. It is open if its common passage
    also occurs with other units around it; of equal runs one is passed on.
    """
    spans = steps.keep(runs.groupBy("core", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last", "anchor")).alias("one")))
    # A group that holds a large share of all runs would meet in one task. There are few of those.
    large = F.col("n") * HOT_GROUPS > (spans.agg(F.sum("n")).first()[0] or 0)
    hot = F.broadcast(spans.where((F.col("n") > 1) & large).select("core", "span"))  # HOT_GROUPS rows at most
    found = runs.join(hot, ["core", "span"]).union(runs.join(hot, ["core", "span"], "left_anti").join(
        spans.where((F.col("n") > 1) & ~large).select("core", "span"), ["core", "span"]))
    removed = found.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    varied = spans.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    return removed, spans.join(varied, "core").select("one.*")


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Row numbers in order of their tokens. Only rows that are equal so far are sorted by the next token."""
    order = np.argsort(tokens[0])
    new = np.append(True, tokens[0][order][1:] != tokens[0][order][:-1])
    for token in tokens[1:]:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        run, rows = np.cumsum(new)[tied], order[tied]
        order[tied] = rows[np.lexsort((token[rows], run))]
        new[1:] |= token[order][1:] != token[order][:-1]
    return order


def repeated_suffixes(suffixes: DataFrame, steps: Steps) -> DataFrame:
    """``key`` and ``first`` of the suffixes (a written table) whose tokens another has too."""
    buckets = max(int(steps.spark.conf.get("spark.sql.shuffle.partitions")), suffixes.count() // BUCKET_ROWS + 1)
    # Place in the text is the last of the splitters' columns, so equal suffixes may fill several buckets.
    dealt = suffixes.select(*TOKENS, "key", "first").repartitionByRange(buckets, *TOKENS, "key", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(some) if (some := [b for b in batches if b.num_rows]) else None
        if bucket is None:
            return
        tokens = [bucket.column(c).to_numpy() for c in TOKENS]
        order = multikey_order(tokens)
        same = np.all([t[order][1:] == t[order][:-1] for t in tokens], axis=0)
        again = np.append(False, same) | np.append(same, False)
        edge = np.zeros(len(order), bool)
        edge[[0, -1]] = True
        chosen = again | edge
        yield from (bucket.take(pa.array(order[chosen])).append_column("again", pa.array(again[chosen]))
                    .append_column("edge", pa.array(edge[chosen])).to_batches())

    marked = steps.keep(dealt.mapInArrow(run, "lead long, next long, rest long, key long, first int, again boolean, edge boolean"))
    across = marked.where("edge").groupBy(*TOKENS).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*TOKENS)
    return (marked.where("again").select("key", "first")
            .union(marked.where("edge AND NOT again").join(across, TOKENS).select("key", "first")))


def cut_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                characters: bool = False, window: Window = BYTES_400) -> DataFrame:
    """Every row without the bytes covered by a string of ``window``'s length that also starts elsewhere.

    Elsewhere is any other place in any row, the same one included. Strings are
    judged on the given texts, and none crosses from one row to another. Columns:
    those in ``keep`` (``doc_id`` unless given), ``n_bytes``, ``n_removed``,
    ``removed`` (start and end of each removed run) and ``kept``, the other bytes in
    order; with ``characters`` a string without the rest of cut characters. A null
    text counts as empty. Of repeated rows, each is a repeat of the others.
    """
    steps = Steps(documents, "repeats")
    source = documents.withColumns({"__key": F.xxhash64(documents[doc_id], documents[text]), "__text": documents[text]})
    found = steps.keep(map_blocks(source, "__text", ["__key"], f"ranges {_RANGES}",
                                  lambda block: anchored_windows(block, window))
                       .select(F.col("__key").alias("key"), F.inline("ranges")))
    removed, open_runs = _settle(found, window.length, steps)
    spans = [removed]

    def again(runs: DataFrame, compute: Callable[..., dict], kind: str) -> DataFrame:
        """What ``compute`` finds in the texts of the open runs. Of repeated rows, which have one key, one is enough."""
        per_text = steps.keep(runs.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("__ranges")))
        texts = source.join(hinted(per_text, F.size("__ranges")), source["__key"] == per_text["key"])
        return steps.keep(map_blocks(texts, "__text", ["__key"], kind, compute, ["__ranges"])
                          .select(F.col("__key").alias("key"), F.inline(kind.split(" ")[0])).distinct())

    found = again(open_runs, lambda block, ranges: split_windows(block, ranges, window.step, window), f"ranges {_RANGES}")
    removed, open_runs = _settle(found, window.length, steps)
    spans.append(removed)
    found = again(open_runs, lambda block, ranges: single_suffixes(block, ranges, window),
                  "suffixes array<struct<first:int,lead:long,next:long,rest:long>>")
    spans.append(repeated_suffixes(found, steps).select(
        "key", F.col("first").alias("start"), (F.col("first") + window.length).alias("end")))
    every = spans[0].union(spans[1]).union(spans[2])
    cuts = steps.keep(every.groupBy("key").agg(merged(F.collect_list(F.struct("start", "end"))).alias("__cuts")))
    marked = source.join(hinted(cuts, F.size("__cuts")), source["__key"] == cuts["key"], "left")
    kind = "string" if characters else "binary"

    def cut(block: TextBlock, cuts: pa.Array) -> dict:
        data, runs, kept, lost = block.data.tobytes(), cuts.to_pylist(), [], []
        if window.words:
            runs = WordBlock(block).in_bytes(runs)
        for k, own in enumerate(runs):
            begin, end = int(block.bounds[k]), int(block.bounds[k + 1])
            edges = [0, *(x for run in own or () for x in (run["start"], run["end"])), end - begin]
            rest = b"".join(data[begin + a:begin + b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(rest.decode("utf-8", "ignore") if characters else rest)
            lost.append(end - begin - len(rest))
        return {"n_bytes": np.diff(block.bounds), "n_removed": lost, "removed": [r or [] for r in runs], "kept": kept}

    return map_blocks(marked, "__text", keep or [doc_id],
                      f"n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept {kind}",
                      cut, ["__cuts"])
