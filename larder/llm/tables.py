"""Tables that a job writes between its steps, and joins with texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import run_dir

SMALL_ROWS = 500_000
HELD_ROWS = 1_000_000  # rows that a task sums up before it passes them on


class Steps:
    """A new folder in the cluster's shared storage for the tables of one run.

    Written tables cut the lineage, so a lost executor costs no earlier step. The
    result of a run reads them, which is why they stay until the folder's owner
    clears it.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark, self.folder, self.n = df.sparkSession, run_dir(df.sparkSession, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, written and read back."""
        self.n += 1
        df.write.parquet(path := f"{self.folder}/{self.n}")
        return self.spark.read.schema(df.schema).parquet(path)


def hinted(small: DataFrame, entries: Column | None = None) -> DataFrame:
    """``small``, a written table, marked for broadcast if it has at most ``SMALL_ROWS`` short rows.

    A join with it then leaves the texts on the other side where they are; a larger
    table is joined by a shuffle. ``entries`` counts a row that holds an array.
    """
    size = small.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return F.broadcast(small) if size <= SMALL_ROWS else small


def _summed(rows: pa.Table, by: list[str]) -> pa.Table:
    return rows.group_by(by, use_threads=False).aggregate([("n", "sum")]).rename_columns([*by, "n"])


def sum_up(parts: Iterator[pa.Table], by: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of a task's ``parts``, those equal in ``by`` summed up (column ``n``) as far as ``HELD_ROWS`` reach.

    This spares the shuffle most of the rows; the sums of all tasks are added up after it.
    """
    held: list[pa.Table] = []
    for part in parts:
        held.append(part)
        if sum(p.num_rows for p in held) > HELD_ROWS:
            held = [_summed(pa.concat_tables(held), by)]
            if held[0].num_rows > HELD_ROWS // 2:
                yield from held.pop().to_batches(max_chunksize=50_000)
    if held:
        yield from _summed(pa.concat_tables(held), by).to_batches(max_chunksize=50_000)


def merged(spans: Column) -> Column:
    """Spans (start and end, ints) in order, those that overlap or touch joined to one."""
    last = lambda runs: F.element_at(runs, -1)
    return F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"),
        lambda runs, s: F.when(
            (F.size(runs) > 0) & (last(runs)["end"] >= s["start"]),
            F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(F.struct(
                last(runs)["start"].alias("start"), F.greatest(last(runs)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(runs, F.array(s))))
