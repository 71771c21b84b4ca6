"""Load cursors and the batched scans that advance them.

A cursor is one row of the ``cursors`` table: a workflow key and its settings
as JSON text. A load reads the cursor, scans the next bounded batch of its
source after it, writes the batch's rows, and only then stores the new
cursor, so a load that fails in between is repeated harmlessly by the next
run (the data write is an upsert).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.merge import upsert
from larder.operators.store import TableStore

CURSORS = "cursors"
RUNS = "load_runs"  # the cursor that each run left, kept for monitoring


def _all_cursors(store: TableStore) -> dict[str, dict]:
    """The cursor table (a few rows, one per workflow key), read once per store."""
    cache = store.__dict__.setdefault("_cursor_cache", None)
    if cache is None:
        rows = store.read(CURSORS, schemas.CURSORS).collect()
        cache = {r["workflow_key"]: json.loads(r["workflow_settings"]) for r in rows}
        store.__dict__["_cursor_cache"] = cache
    return cache


def read_cursor(store: TableStore, workflow_key: str) -> dict:
    """Settings of a workflow key, or an empty dict when it has none yet."""
    with store.lock:
        return dict(_all_cursors(store).get(workflow_key, {}))


def write_cursor(store: TableStore, workflow_key: str, settings: dict) -> None:
    """Upsert one workflow key's settings into the cursor table."""
    text = json.dumps(settings, sort_keys=True, default=str)
    with store.lock:
        if _all_cursors(store).get(workflow_key) == json.loads(text):
            return
        batch = store.spark.createDataFrame([(workflow_key, text)], schemas.CURSORS)
        store.write(CURSORS, upsert(store.read(CURSORS, schemas.CURSORS), batch, "workflow_key"))
        _all_cursors(store)[workflow_key] = json.loads(text)


def write_run_cursors(store: TableStore, workflow_key: str, runs: list[dict]) -> None:
    """Store the cursor after each of several runs that have just been staged; the last one is in force."""
    rows = [(workflow_key, json.dumps(settings, sort_keys=True, default=str)) for settings in runs]
    with store.lock:
        store.upsert(RUNS, store.spark.createDataFrame(rows, schemas.CURSORS).coalesce(1), ["workflow_key", "workflow_settings"])
    write_cursor(store, workflow_key, runs[-1])


def after_ts(source: DataFrame, cursor_ts: dt.datetime, cursor_id: str,
             ts_col: str = "update_ts", id_col: str = "_id") -> DataFrame:
    """Rows after a (ts, id) cursor: ts > t, or ts = t and id > k (byte order)."""
    t = F.lit(cursor_ts).cast("timestamp_ntz")
    return source.where((F.col(ts_col) > t) | ((F.col(ts_col) == t) & (F.col(id_col) > F.lit(cursor_id))))


def up_to_ts(source: DataFrame, last_ts: dt.datetime, last_id: str, ts_col: str = "update_ts", id_col: str = "_id") -> DataFrame:
    """Rows that are not after a (ts, id) cursor."""
    t = F.lit(last_ts).cast("timestamp_ntz")
    beyond = (F.col(ts_col) == t) & (F.col(id_col) > F.lit(last_id))
    return source.where((F.col(ts_col) <= t) & ~F.coalesce(beyond, F.lit(False)))


class OrderedRows:
    """Rows written once in the order of some columns, from which any stretch can be read alone.

    A row's position is its place in its file after all rows of earlier files, so numbering
    takes no further shuffle. With ``distinct``, rows equal in these columns count once.
    """

    def __init__(self, store: TableStore, name: str, rows: DataFrame, order: list[str], distinct: bool = False):
        ranged = rows.repartitionByRange(*order)
        ranged = ranged.dropDuplicates(order) if distinct else ranged
        self.rows = store.snapshot(name, ranged.select(*rows.columns).sortWithinPartitions(*order))
        self.order = order
        files = self.rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(F.struct(*order)).alias("first")).collect()
        self.files, self.count = [], 0  # name, first position and end of every file
        for f in sorted(files, key=lambda f: tuple(f["first"])):
            self.files.append((f["file"], self.count, self.count + f["rows"]))
            self.count += f["rows"]

    def between(self, start: int, end: int) -> DataFrame:
        """Rows at the positions from ``start`` to before ``end``, with their ``_position``; other files aren't read."""
        files = [f for f in self.files if f[1] < end and f[2] > start]
        offsets = self.rows.sparkSession.createDataFrame(files, "_file string, _offset long, _end long")
        name = F.col("_metadata.file_name")
        rows = self.rows.where(name.isin([f[0] for f in files])).select(
            "*", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
        placed = rows.join(F.broadcast(offsets), "_file").withColumn("_position", F.col("_offset") + F.col("_row"))
        return placed.where(F.col("_position").between(start, end - 1)).select(*self.rows.columns, "_position")

    def ends(self, size: int | None) -> list[tuple[int, Row]]:
        """The stretches of ``size`` rows each (the last may be shorter): where each ends, and its last row's order columns."""
        if not self.count:
            return []
        last = F.col("_position") == self.count - 1
        found = self.between(0, self.count).where(last if size is None else last | (F.col("_position") % size == size - 1))
        return sorted((r["_position"] + 1, r) for r in found.select("_position", *self.order).collect())


def scan_after_id(source: DataFrame, cursor: int, limit: int | None, id_col: str = "id") -> DataFrame:
    """Rows with id above ``cursor``, the ``limit`` smallest ids, ascending."""
    after = source.where(F.col(id_col) > F.lit(cursor))
    ordered = after.orderBy(F.col(id_col).asc())
    return ordered if limit is None else ordered.limit(limit)


def scan_after_ts(source: DataFrame, cursor_ts: dt.datetime, cursor_id: str, limit: int | None,
                  ts_col: str = "update_ts", id_col: str = "_id") -> DataFrame:
    """The first ``limit`` distinct (ts, id) rows after the cursor in (ts, id) order.

    Rows equal in (ts, id) are copies and count once. The bounded key set is
    chosen first on the two key columns, then the full rows are fetched by a
    semi-join against it.
    """
    after = after_ts(source, cursor_ts, cursor_id, ts_col, id_col)
    keys = after.select(ts_col, id_col).distinct().orderBy(F.col(ts_col).asc(), F.col(id_col).asc())
    if limit is None:
        return after.dropDuplicates([ts_col, id_col]).orderBy(ts_col, id_col)
    keys = keys.limit(limit)
    batch = after.join(keys, [ts_col, id_col], "left_semi").dropDuplicates([ts_col, id_col])
    return batch.select(*source.columns).orderBy(F.col(ts_col).asc(), F.col(id_col).asc())
