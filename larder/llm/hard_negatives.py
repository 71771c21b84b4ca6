"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

All vectors are stored once along a Hilbert curve, in pages, so that neighbours in space
share a page. The least and greatest value of every dimension (a zone map) bound the
score that any vector of a page can have with an anchor. An anchor asks only the pages
that can answer, and within a page only the blocks that can.

Pages hold a bounded number of vectors. The anchors that ask a page stream past it, so
neither the anchors nor the vectors are ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import Steps

PAGE_ROWS = 65_536
BLOCK_ROWS = 512
ZONES = 8192  # of neighbouring pages; their zone maps are sent to every task
ANCHORS_AT_ONCE = 256
CURVE_BITS = 4
LARGEST = 1 << 26  # of a coordinate, so that scores fit 64 bits in 2,000 dimensions

POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each row on a Hilbert curve through cells of ``CURVE_BITS`` bits a dimension, as bytes.

    ``points`` holds small unsigned numbers. The curve is computed by undoing its
    rotations and reflections from the largest cells down, then Gray coding.
    """
    x = points.T.astype(np.uint32).copy()
    bits = [np.uint32(1 << b) for b in range(CURVE_BITS - 1, 0, -1)]
    for bit in bits:
        low = bit - np.uint32(1)
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low).astype(np.uint32)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in bits:
        flip ^= np.where(x[-1] & bit, bit - np.uint32(1), np.uint32(0))
    x ^= flip
    planes = np.stack([(x >> np.uint32(b)) & np.uint32(1) for b in range(CURVE_BITS - 1, -1, -1)])
    return np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A binary column of equally long rows of 32-bit numbers, as a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1).astype(float)


def place_on_curve(vectors: DataFrame, dimensions: int, pages: int) -> DataFrame:
    """``id``, ``label``, ``vector`` (32-bit numbers) and ``page`` of every row of ``vectors``, in curve order."""
    span = 4 * 256 / max(1, dimensions) ** 0.5  # most coordinates of a vector of length 256 lie within it

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2).to_pylist()
            points = np.zeros((len(lists), dimensions), "<i4")
            for k, own in enumerate(lists):
                points[k, :len(own)] = own
            cells = np.clip((points / span + 1) * (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells) if len(lists) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([p.tobytes() for p in points], pa.binary()),
                                              pa.array([k.tobytes() for k in keys], pa.binary())], names=["id", "label", "vector", "place"])

    placed = vectors.mapInArrow(run, "id long, label long, vector binary, place binary")
    return (placed.repartitionByRange(pages, "place", "id").sortWithinPartitions("place", "id")
            .select("id", "label", "vector", "place", F.spark_partition_id().alias("page")))


def zone_maps(placed: DataFrame) -> tuple[np.ndarray, ...]:
    """First and last page of every zone, and the least and greatest vector around its rows."""
    def bounds(rows: DataFrame, by: str) -> DataFrame:
        def run(table: pa.Table) -> pa.Table:
            low, high = (_matrix(table.column(c).combine_chunks()) for c in ("low", "high"))
            return pa.table({"first": [min(table.column("first").to_pylist())], "last": [max(table.column("last").to_pylist())],
                             "low": [low.min(axis=0).astype("<i4").tobytes()], "high": [high.max(axis=0).astype("<i4").tobytes()]})
        return rows.groupBy(F.expr(by)).applyInArrow(run, "first long, last long, low binary, high binary")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, page[1:] != page[:-1])) if len(page) else []
            for a, b in zip(starts, [*starts[1:], len(page)]):
                rows = _matrix(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_pydict({"first": [int(page[a])], "last": [int(page[a])], "low": [rows.min(axis=0).astype("<i4").tobytes()],
                                                  "high": [rows.max(axis=0).astype("<i4").tobytes()]})

    parts = placed.select("page", "vector").mapInArrow(of_batches, "first long, last long, low binary, high binary")
    pages = (placed.agg(F.max("page")).first()[0] or 0) + 1
    found = bounds(parts, f"first div {-(-pages // ZONES)}").toArrow()
    return (found.column("first").to_numpy(), found.column("last").to_numpy(),
            *(_matrix(found.column(c).combine_chunks()) if len(found) else np.zeros((0, 1)) for c in ("low", "high")))


def _reachable(anchors: np.ndarray, least: np.ndarray, most: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a vector between ``low`` and ``high`` can score between ``least`` and ``most``: anchors by boxes."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return (up @ high.T + down @ low.T >= least[:, None]) & (up @ low.T + down @ high.T <= most[:, None])


def _ask(asking: DataFrame, zones: tuple[np.ndarray, ...]) -> DataFrame:
    """Each row of ``asking`` once for every page that its windows can reach."""
    shared = asking.sparkSession.sparkContext.broadcast(zones)  # ``ZONES`` rows at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, low, high = shared.value
        for batch in batches:
            if batch.num_rows:
                lows, highs = (np.array(batch.column(c).to_pylist(), float) for c in ("lows", "highs"))
                reach = _reachable(_matrix(batch.column("vector")), lows.min(axis=1), highs.max(axis=1), low, high)
                pages = [[p for z in np.flatnonzero(row) for p in range(first[z], last[z] + 1)] for row in reach]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pages, pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "pages"])

    columns = ", ".join(f"{c} {kind}" for c, kind in asking.dtypes)
    return asking.mapInArrow(run, f"{columns}, pages array<int>").select("*", F.explode("pages").alias("page")).drop("pages")


class _Page:
    """The vectors of one page, in blocks along the curve."""

    def __init__(self, parts: list[pa.RecordBatch]):
        whole = pa.Table.from_batches(parts)
        self.id, self.label = whole.column("id").to_numpy(), whole.column("label").to_numpy()
        self.vectors = _matrix(whole.column("vector").combine_chunks())
        self.starts = np.arange(0, len(self.id), BLOCK_ROWS)
        self.low, self.high = (f.reduceat(self.vectors, self.starts, axis=0) for f in (np.minimum, np.maximum))

    def answer(self, batch: pa.RecordBatch, k: int, same: bool) -> pa.Table:
        """The first ``k`` rows of the page in each window of each anchor."""
        anchor, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        lows, highs = (np.array(batch.column(c).to_pylist(), float) for c in ("lows", "highs"))
        vectors = _matrix(batch.column("vector"))
        reach = _reachable(vectors, lows.min(axis=1), highs.max(axis=1), self.low, self.high)
        worst = lows.copy()      # a row must score as much to be among the first k
        exact = np.abs(vectors).max(initial=1) * np.abs(self.vectors).max() * vectors.shape[1] < 2**53
        best = np.zeros((0, 4), np.int64)  # window (of every anchor in turn), row, score, id
        for b, start in enumerate(self.starts):
            own = np.flatnonzero(reach[:, b])
            if not len(own):
                continue
            rows = slice(start, start + BLOCK_ROWS)
            score = vectors[own] @ self.vectors[rows].T if exact else vectors[own].astype(np.int64) @ self.vectors[rows].T.astype(np.int64)
            fits = ((label[own][:, None] == self.label[rows]) == same) & (anchor[own][:, None] != self.id[rows])
            found = [best]
            for w in range(lows.shape[1]):
                i, j = np.nonzero(fits & (score >= worst[own, w][:, None]) & (score <= highs[own, w][:, None]))
                found.append(np.column_stack((own[i] * lows.shape[1] + w, start + j, score[i, j], self.id[start + j])).astype(np.int64))
            best = np.vstack(found)
            best = best[np.lexsort((best[:, 3], -best[:, 2], best[:, 0]))]
            first = np.flatnonzero(np.diff(best[:, 0], prepend=-1))
            rank = np.arange(len(best)) - np.repeat(first, np.diff(np.append(first, len(best))))
            best, last = best[rank < k], best[rank == k - 1]
            worst[last[:, 0] // lows.shape[1], last[:, 0] % lows.shape[1]] = last[:, 2]
        return pa.table({"anchor": anchor[best[:, 0] // lows.shape[1]], "window": best[:, 0] % lows.shape[1],
                         "id": best[:, 3], "score": best[:, 2]})


def _answers(k: int, same: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, page, number = [], None, None
        for batch in batches:
            numbers, asks = batch.column("page").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(numbers * 2 + asks)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if not asks[a]:
                    parts, page, number = [*(parts if numbers[a] == number else []), part], None, numbers[a]
                    continue
                page = page or _Page(parts)
                for at in range(0, part.num_rows, ANCHORS_AT_ONCE):
                    yield from page.answer(part.slice(at, ANCHORS_AT_ONCE), k, same).to_batches()
    return run


def first_in_windows(placed: DataFrame, asking: DataFrame, k: int, same: bool) -> DataFrame:
    """For every window of every row of ``asking``, the ``k`` rows of highest score in it, the row itself aside.

    ``asking`` has ``id``, ``label``, ``vector``, ``page`` (to ask) and the bounds of its
    windows, ``lows`` and ``highs``, the same number in every row. Rows that answer have the
    same label, or another. Columns: ``anchor``, ``window`` (from 0), ``id``, ``score``,
    ``rank``; equal scores go by id.
    """
    none = F.lit(None).cast("array<double>")
    rows = placed.select("page", F.lit(False).alias("asks"), "id", "label", "vector", none.alias("lows"), none.alias("highs"), "place")
    asks = asking.select("page", F.lit(True).alias("asks"), "id", "label", "vector", "lows", "highs", F.lit(None).cast("binary").alias("place"))
    pages = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (rows.union(asks).repartition(pages, "page").sortWithinPartitions("page", "asks", "place", "id").drop("place")
             .mapInArrow(_answers(k, same), "anchor long, window long, id long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label",
                        vector: str = "vector", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For every anchor and each of its first positives, the closest rows of other labels that are no closer.

    ``vector`` holds whole numbers; the score of two rows is their inner product, a shorter
    vector being filled up with zeros. An anchor's positives are the ``positives`` rows of
    its label with the highest scores. The negatives of one are the first ``negatives`` rows
    of other labels that score at most as much as it does, and ``least_percent`` of that at
    least. Equal scores go by id.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id, a label or a vector, or with a null or a number
    beyond ``LARGEST`` in it, take no part. Ids are unique.
    """
    steps = Steps(vectors, "hard-negatives")
    numbers = vectors[vector].cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    whole = (vectors.where(vectors[row_id].isNotNull() & vectors[label].isNotNull() & usable)
             .select(vectors[row_id].cast("long").alias("id"), vectors[label].cast("long").alias("label"),
                     numbers.cast("array<int>").alias("vector"), is_anchor.alias("anchor")))
    size = whole.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("dimensions")).first()
    pages = max(int(steps.spark.conf.get("spark.sql.shuffle.partitions")), size["rows"] // PAGE_ROWS + 1)
    placed = steps.keep(place_on_curve(whole.select("id", "label", "vector"), size["dimensions"] or 1, pages))
    zones = zone_maps(placed)

    chosen = whole.where("anchor").select("id")
    window = lambda low, high: {"lows": F.array(low.cast("double")), "highs": F.array(high.cast("double"))}
    anchors = steps.keep(placed.join(chosen, "id", "left_semi").withColumns(window(F.lit("-Infinity"), F.lit("Infinity"))))
    # The worst of the first rows on the anchor's own page bounds what others must score.
    near = (first_in_windows(placed, anchors, positives, same=True).where(F.col("rank") == positives)
            .select(F.col("anchor").alias("id"), F.col("score").alias("least")))
    asking = anchors.join(near, "id", "left").withColumns(window(F.coalesce("least", F.lit("-Infinity").cast("double")), F.lit("Infinity")))
    asking = asking.select("id", "label", "vector", "lows", "highs")
    found = steps.keep(first_in_windows(placed, _ask(asking, zones), positives, same=True))

    least = -F.floor(-F.col("score") * least_percent / 100)
    none = F.struct(F.lit("Infinity").cast("double").alias("low"), F.lit("-Infinity").cast("double").alias("high"))
    windows = (found.groupBy("anchor").agg(F.collect_list(F.struct("rank", least.cast("double").alias("low"), F.col("score").cast("double").alias("high"))).alias("some"))
               .select(F.col("anchor").alias("id"), F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda r: F.coalesce(
                   F.get(F.filter("some", lambda s: s["rank"] == r), F.lit(0)).dropFields("rank"), none)).alias("w")))
    asking = anchors.select("id", "label", "vector").join(windows.select("id", F.col("w.low").alias("lows"), F.col("w.high").alias("highs")), "id")
    negative = first_in_windows(placed, _ask(asking, zones), negatives, same=False)
    positive = found.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (negative.join(positive, ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
